"""Exact token counts at every prefix of a text.

The tokenizers in use drop white space and never merge across it, so a text's tokens
are those of its blank-separated words, one after the other. The count at the end of
word k is therefore the count at word k - 1 plus the tokens of word k. The table of
these counts answers how long a text is, where it must be cut to fit a budget, and
what any run of words costs, without encoding anything again.

A word is encoded by the tokenizer itself, once for as long as a worker remembers it.
Special strings inside a text count as the tokenizer's default has them. Null and
empty texts have no tokens. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.words import blank_separated, text_slices

#: Words in each of a worker's two memories; about 150 bytes each.
REMEMBERED_WORDS = 700_000
#: A control character, a token of its own, put between words that are encoded together.
BOUNDARY = b"\x01"

_encoders: dict[tuple, WordEncoder] = {}


class WordEncoder:
    """Something about each word's tokens, remembered by word. When the memory is full a
    new one starts, and words still in use move over from the old one."""

    def __init__(self, tokenizer_file: str, of_ids: Callable, remembered: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.of_ids, self.remembered = of_ids, remembered
        boundary = self._ids(BOUNDARY)
        self.boundary = boundary[0] if len(boundary) == 1 else None
        self.known: dict[bytes, object] = {}
        self.older: dict[bytes, object] = {}

    def __call__(self, words: list[bytes]) -> Iterator:
        distinct = set(words)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.older, self.known, new = self.known, {}, distinct
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        unknown = [w for w in new if w not in self.known]
        # Words that hold the boundary themselves are encoded one by one.
        together = [w for w in unknown if BOUNDARY not in w] if self.boundary is not None else []
        for first in range(0, len(together), 100):
            self._encode_together(together[first:first + 100])
        for word in unknown:
            if word not in self.known:
                self.known[word] = self.of_ids(self._ids(word))
        return map(self.known.__getitem__, words)

    def _ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids

    def _encode_together(self, words: list[bytes]) -> None:
        """Encode words as one text, which costs less, and part their tokens again."""
        ids, start = self._ids((b" " + BOUNDARY + b" ").join([*words, b""])), 0
        for word in words:
            end = ids.index(self.boundary, start)
            self.known[word] = self.of_ids(ids[start:end])
            start = end + 1


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def word_encoder(tokenizer_file: str, ids: bool = False, remembered: int = REMEMBERED_WORDS) -> WordEncoder:
    """This worker's encoder: from words to token counts, or to their ids as
    little-endian 32-bit numbers."""
    key = (tokenizer_file, ids, remembered)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_file, _id_bytes if ids else len, remembered)
    return _encoders[key]


def token_prefixes(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens and ``word_tokens``: for each word the number of
    tokens from the start of the text to the word's end."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for first, last in text_slices(batch.column(1)):
                part = batch.slice(first, last - first)
                texts = blank_separated(part.column(1))
                words = [w for text in texts for w in text]
                ends = np.cumsum([0, *map(len, texts)])
                total = np.concatenate(([0], np.cumsum(np.fromiter(encoder(words), np.int64, len(words)))))
                before = total[ends]
                table = total[1:] - np.repeat(before[:-1], np.diff(ends))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(np.diff(before)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(table, pa.int32()))],
                    ["doc_id", "n_bytes", "n_tokens", "word_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return (docs.select("doc_id", "text", size.alias("n_bytes"))
            .mapInArrow(counted, "doc_id bigint, n_bytes bigint, n_tokens bigint, word_tokens array<int>"))


def words_within(limit: int):
    """How many leading words of a text fit a budget of tokens, from ``word_tokens``."""
    return F.size(F.filter("word_tokens", lambda n: n <= limit))
