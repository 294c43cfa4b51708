"""Conversations as training text, with a mask of the parts to learn from.

A turn becomes ``<|turn|>role<|text|>content<|end|>``. Texts and roles cannot forge
these marks, nor those of other common chat formats: whatever looks like one gets a
backslash after its first character, one more if it has some already, so that taking
one away restores the original.

The formatted texts are assembled by columns. Lengths of marks, roles and contents
give every segment's place, and numpy copies all contents of a batch at once into one
preallocated Arrow buffer.

Turns are ordered by ``turn``, then role, then text, nulls first; repeated rows stay.
Null roles and texts are empty. A conversation is one row of the result; one of more than
PIECE_BYTES is cut between turns into several rows, which follow each other, so that no
conversation is ever held whole. Each row without a conv_id is a conversation of its own.
Further columns are ignored.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"
#: First character, backslashes so far and remainder of <|, <s>, </s>, [INST], [/INST].
_MARKS = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
LEARNED = "assistant"
#: Formatted bytes of a piece, unless a single turn has more.
PIECE_BYTES = 1 << 20


def _escaped(column) -> F.Column:
    return F.regexp_replace(F.coalesce(column, F.lit("")), _MARKS, r"$1$2\\$3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the length of each value."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)), np.diff(bounds)


def assemble(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The formatted conversations, of turns[i] turns each, and for every turn the
    place of its content in bytes from the start of the conversation, and its length."""
    role_bytes, role_sizes = _bytes(roles)
    text_bytes, text_sizes = _bytes(texts)
    n = len(roles)
    sizes = np.stack([np.full(n, len(TURN)), role_sizes, np.full(n, len(TEXT)), text_sizes, np.full(n, len(END))], 1)
    ends = np.cumsum(sizes.reshape(-1)).reshape(-1, 5)
    starts = ends - sizes
    total = int(ends[-1, -1]) if n else 0
    buffer = pa.allocate_buffer(total)
    out = np.frombuffer(buffer, np.uint8)
    for k, mark in ((0, TURN), (2, TEXT), (4, END)):
        out[starts[:, k, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for k, data, lengths in ((1, role_bytes, role_sizes), (3, text_bytes, text_sizes)):
        shift = starts[:, k] - (np.cumsum(lengths) - lengths)
        out[np.arange(len(data)) + np.repeat(shift, lengths)] = data
    last = np.cumsum(turns)
    bounds = np.concatenate(([0], ends[:, -1]))[np.concatenate(([0], last))]
    formatted = pa.Array.from_buffers(pa.large_string(), len(turns), [None, pa.py_buffer(bounds.astype(np.int64)), buffer])
    return formatted, starts[:, 3] - np.repeat(bounds[:-1], turns), text_sizes


def _pieces(batches: Iterator[pa.RecordBatch], piece_bytes: int) -> Iterator[tuple[pa.Table, list[int], list[int]]]:
    """Turns (conv_id, role, text), with the numbers of turns of the pieces that they
    make up and each piece's place in its conversation. The last piece of a batch waits
    for the next batch, as it may go on there."""
    waiting, at = None, 0
    for batch in itertools.chain(batches, [None]):
        parts = [x for x in (waiting, None if batch is None else pa.Table.from_batches([batch])) if x is not None]
        if not parts or not sum(map(len, parts)):
            continue
        rows = pa.concat_tables(parts).combine_chunks()
        sizes = sum(pc.binary_length(rows[name]).to_numpy() for name in ("role", "text")) + len(TURN + TEXT + END)
        ids = rows["conv_id"].to_pylist()
        first, size, start, counts, places, total = 0, 0, 0, [], [], 0
        for i, more in enumerate(sizes.tolist()):
            same = i > 0 and ids[i] is not None and ids[i] == ids[i - 1]
            if i and (not same or size + more > piece_bytes):
                counts.append(i - first)
                places.append(at)
                at, total = (at + size if same else 0), total + size
                first, size = i, 0
                if total > piece_bytes or len(counts) == 1000:
                    yield rows.slice(start, first - start), counts, places
                    start, counts, places, total = first, [], [], 0
            size += more
        if batch is None:
            counts.append(len(rows) - first)
            places.append(at)
            first = len(rows)
        if counts:
            yield rows.slice(start, first - start), counts, places
        waiting = rows.slice(first)


def format_conversations(turns: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """conv_id, ``formatted``, ``learned``, the byte ranges of the assistant's texts in
    it, and ``place``, the bytes of the conversation in the rows before."""
    turns = turns.select("conv_id", "turn", _escaped(F.col("role")).alias("role"), _escaped(F.col("text")).alias("text"))
    grouped = (turns.where("conv_id is not null").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counts, places in _pieces(batches, piece_bytes):
            ids, roles, texts = (rows[name].combine_chunks() for name in ("conv_id", "role", "text"))
            text, starts, sizes = assemble(roles, texts, np.array(counts))
            mine = np.asarray(roles.to_numpy(zero_copy_only=False) == LEARNED, dtype=bool)
            owner = np.repeat(np.arange(len(counts)), counts)[mine]
            spans = pa.StructArray.from_arrays([pa.array(starts[mine]), pa.array(sizes[mine])], ["start", "size"])
            bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.cumsum(counts) - counts)), text.cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans), pa.array(places, pa.int64())],
                ["conv_id", "formatted", "learned", "place"])

    kind = "conv_id bigint, formatted string, learned array<struct<start: bigint, size: bigint>>, place bigint"
    alone = turns.where("conv_id is null")
    return (grouped.select("conv_id", "role", "text").mapInArrow(formatted, kind)
            .union(alone.select("conv_id", "role", "text").mapInArrow(formatted, kind)))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = formatted.split(END.decode())[:-1]
    return [tuple(unescape(part) for part in turn.removeprefix(TURN.decode()).split(TEXT.decode(), 1)) for turn in turns]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: digests of all turns and
    of the text under the mask. conversations: as ``format_conversations`` gives them,
    the rows of each in order."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
            done.clear()
            return batch

        def close() -> None:
            done.append((conv_id, n_turns, all_turns.hexdigest(), n_learned, all_learned.hexdigest(), n_chars))

        done: list[tuple] = []
        all_turns = None
        for batch in batches:
            for next_id, text, spans, place in zip(*(c.to_pylist() for c in batch.columns)):
                if not place:
                    if all_turns:
                        close()
                    conv_id, n_turns, n_learned, n_chars = next_id, 0, 0, 0
                    all_turns, all_learned = hashlib.sha256(), hashlib.sha256()
                turns, data = read_turns(text), text.encode()
                learned = "".join(unescape(data[s["start"]:s["start"] + s["size"]].decode()) for s in spans)
                all_turns.update("".join(f"{r}\n{t}\n" for r, t in turns).encode())
                all_learned.update(learned.encode())
                n_turns, n_learned, n_chars = n_turns + len(turns), n_learned + len(learned), n_chars + len(text)
            if done:
                yield rows()
        if all_turns:
            close()
            yield rows()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return conversations.mapInArrow(digested, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                                              "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
