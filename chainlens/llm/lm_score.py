"""Log probabilities of texts under a context-mixing model learned from the corpus itself.

A text is predicted bit by bit. The CODED commonest words and the end of a text have
binary codes; their bits are predicted by counts under hashes of the words before, and by
what the same text said earlier, mixed by weights that are learned online. A word without
a code of its own costs the code of its first two bytes and then its share of the words
that start so: its discounted frequency, and for what the discount frees its spelling,
which a second model mixes in the same way from the letters before. All probabilities of texts add up to
1 at most.

Everything is learned from all training texts. The vocabulary is an exact table that
grows with the corpus. The tables of hashed counts grow with the number of words too, up
to ``slot_bits``, as each task holds them; from then on rare contexts share their counts.
The number of learning tasks depends on the corpus alone, not on the cluster. The HEAD
commonest words are broadcast, so only rare ones are shuffled, once for each text.

Null and empty texts consist of their end alone. With no training documents all
probability comes from an untrained spelling model. Every row has a result of its own,
repeated rows and rows without an id included. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.bit_mixing import Bits, Mixer, train
from chainlens.llm.word_code import (LETTER_ORDERS, LETTER_PLACES, WORD_ORDERS, WORD_PLACES, Leaves, WordCode,
                                     letter_bits, text_bits)
from chainlens.llm.words import blank_separated, text_slices
from chainlens.sources.scratch import stored

#: Words that have a code; words that are broadcast, none longer than HEAD_BYTES.
CODED, HEAD, HEAD_BYTES = 1 << 13, 1 << 18, 256
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 400_000
#: Running words, and distinct words to spell, that one task learns from.
WORDS_A_TASK, SPELLED_A_TASK = 4_000_000, 500_000


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Parts of batches whose last column is a text, with the words and end of each."""
    for batch in batches:
        for first, last in text_slices(batch.column(batch.num_columns - 1)):
            part = batch.slice(first, last - first)
            texts = blank_separated(part.column(part.num_columns - 1), lower=True)
            for text in texts:
                text.append(b"")
            yield part, texts


def vocabulary(docs: DataFrame, training: Column) -> DataFrame:
    """word (binary, lower case; empty for the end of a text) of all documents and n, its
    occurrences in those where ``training`` holds."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[pa.RecordBatch]:
            others = [w for w in unlearned if w not in learned]
            words = [*learned, *others]
            n = np.array([*learned.values(), *[0] * len(others)], np.int64)
            for first in range(0, len(words), 50_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[first:first + 50_000], pa.binary()), pa.array(n[first:first + 50_000])], ["word", "n"])
            learned.clear()
            unlearned.clear()

        learned, unlearned = Counter(), set()
        for part, texts in _texts(batches):
            for text, learn in zip(texts, part.column(0).to_pylist()):
                (learned if learn else unlearned).update(text)
            if len(learned) + len(unlearned) > COUNTED_AT_ONCE:
                yield from rows()
        yield from rows()

    return (docs.select(training.alias("training"), "text").mapInArrow(counted, "word binary, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _slot_bits(contexts: int, most: int) -> int:
    return min(max(contexts.bit_length(), 12), most)


def spelling_model(words: DataFrame, distinct: int, slot_bits: int) -> Mixer:
    """Learn to spell from a table of ``distinct`` different words."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Bits]:
        for batch in batches:
            for block, _ in letter_bits(batch.column(0).to_pylist()):
                yield block

    size = _slot_bits(4 * distinct, slot_bits - 1)
    return train(words.select("word").coalesce(distinct // SPELLED_A_TASK + 1), bits,
                 lambda: Mixer(len(LETTER_ORDERS), 0, LETTER_PLACES, size))


def spelling(model: Mixer, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """log10 of the probabilities of each word's first two bytes, and of what follows."""
    total = np.zeros(2 * len(words))
    for bits, owner in letter_bits(words):
        total += np.bincount(2 * owner + (bits.place >= 16), model.log10(bits), minlength=len(total))
    return total[::2], total[1::2]


def text_scores(docs: DataFrame, training: Column, slot_bits: int = 20) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte of
    every document; the last is the score by length, NULL for texts without a byte.
    ``training``: a condition on doc_id; only documents that meet it are learned from.
    Both scores are log10 probabilities; base_score is that of smoothed word frequencies
    alone. A predictor has at most 2^``slot_bits`` counts, of 8 bytes."""
    docs = docs.select("doc_id", "text")
    context = docs.sparkSession.sparkContext
    words = stored(vocabulary(docs, training), "vocabulary")
    once, twice, distinct, total = words.where("n > 0").agg(
        F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), F.count(F.lit(1)),
        F.coalesce(F.sum("n"), F.lit(0))).first()
    by_frequency = [F.desc("n"), F.col("word")]
    short = F.octet_length("word") <= HEAD_BYTES
    coded = words.where(short & (F.col("n") > 0)).orderBy(*by_frequency).limit(CODED).toArrow()
    least = coded.slice(max(len(coded) - 1, 0)).to_pylist() or [{"word": b"", "n": total + 1}]
    after = (F.col("n") < least[0]["n"]) | (F.col("n") == least[0]["n"]) & (F.col("word") > F.lit(least[0]["word"]))
    begin = F.substring(F.concat("word", F.lit(b" ")), 1, 2)
    # At most one row for every two bytes.
    starts = (words.where((F.col("n") > 0) & (~short | after)).groupBy(begin.alias("start"))
              .agg(F.sum("n").alias("size"), F.count(F.lit(1)).alias("kinds")).orderBy("start").toArrow())
    code = context.broadcast((WordCode.of([1, *coded["n"].to_pylist(), *starts["size"].to_pylist()]),
                              Leaves(coded["word"].to_pylist(), starts["start"].to_pylist())))

    def learned_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Bits]:
        tree, leaves = code.value
        for _, texts in _texts(batches):
            for bits, _ in text_bits(tree, leaves.of(texts), np.array([len(t) for t in texts])):
                yield bits

    size = _slot_bits(total, slot_bits)
    model = context.broadcast(train(docs.where(training).select("text").coalesce(total // WORDS_A_TASK + 1),
                                    learned_bits, lambda: Mixer(WORD_ORDERS, 1, WORD_PLACES, size)))
    speller = context.broadcast(spelling_model(words.where("n > 0"), distinct, slot_bits))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begun, rest = spelling(speller.value, batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(begun), pa.array(rest)], ["word", "n", "begun", "rest"])

    # For rare spellings 10^x is 0; words never seen are therefore summed in logarithms.
    discount = once / (once + 2 * twice) if once and twice else 0.5
    free = discount * F.col("kinds") / F.col("size")
    scored = stored(
        words.mapInArrow(spelled, "word binary, n bigint, begun double, rest double").withColumn("start", begin)
        .join(F.broadcast(docs.sparkSession.createDataFrame(starts)), "start", "left").select(
            "word", "n", F.xxhash64("word").alias("key"), (F.col("n") > 0).cast("bigint").alias("known"),
            F.log10((F.col("n") + 0.1) / (total + 0.1 * (distinct + 1))).alias("base"),
            F.when(F.col("size").isNull(), F.col("begun") + F.col("rest"))
            .when(F.col("n") > 0, F.log10((F.col("n") - discount) / F.col("size") + free * F.pow(F.lit(10.0), "rest")))
            .otherwise(F.log10(free) + F.col("rest")).alias("score")), "scored-words")
    head = scored.where(short).orderBy(*by_frequency).limit(HEAD).select("word", "known", "base", "score").toArrow()
    # The coded words come first here as well, and cost nothing beyond their code.
    own = np.where(np.arange(len(head)) < len(coded), 0, head["score"].to_numpy())
    table = context.broadcast((head["word"].to_pylist(), head["known"].to_numpy(), head["base"].to_numpy(), own))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tree, leaves), (names, known, base, own) = code.value, table.value
        row = dict(zip(names, range(len(names))))
        number = TaskContext.get().partitionId() << 40
        for part, texts in _texts(batches):
            sizes = np.array([len(t) for t in texts])
            owner = np.repeat(np.arange(len(texts)), sizes)
            at = np.fromiter(map(row.get, itertools.chain.from_iterable(texts), itertools.repeat(-1)), np.int64, len(owner))
            score = np.zeros(len(texts))
            for bits, text in text_bits(tree, leaves.of(texts), sizes):
                score += np.bincount(text, model.value.log10(bits), minlength=len(texts))
            found = at >= 0
            sums = [np.bincount(owner[found], v[at[found]], minlength=len(texts)) for v in (known, base, own)]
            rows = np.arange(number, number + len(texts))
            number += len(texts)
            n_bytes = pc.binary_length(part.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), part.column(0), pa.nulls(len(rows), pa.binary()), pa.array(sizes),
                 pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(score + sums[2]), n_bytes], columns)
            opening = np.cumsum(sizes) - sizes
            rare = Counter((t, texts[t][i]) for t, i in zip(
                owner[~found].tolist(), (np.flatnonzero(~found) - opening[owner[~found]]).tolist()))
            if rare:
                none = pa.nulls(len(rare), pa.float64())
                text = np.array([t for t, _ in rare])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[text]), part.column(0).take(pa.array(text)), pa.array([w for _, w in rare], pa.binary()),
                     pa.array(list(rare.values()), pa.int64()), none.cast(pa.int64()), none, none, none.cast(pa.int64())],
                    columns)

    columns = ["row", "doc_id", "word", "n_tokens", "known", "base", "score", "n_bytes"]
    rows = stored(docs.mapInArrow(looked_up, "row bigint, doc_id bigint, word binary, n_tokens bigint, known bigint, "
                                             "base double, score double, n_bytes bigint")
                  .withColumn("key", F.when(F.col("word").isNotNull(), F.xxhash64("word"))).drop("word"), "looked-up")
    times = F.col("times")
    rare = (rows.where("key is not null").select("row", "doc_id", "key", F.col("n_tokens").alias("times"))
            .join(scored, "key").select(
                "row", "doc_id", F.lit(None).cast("bigint").alias("n_tokens"), (times * F.col("known")).alias("known"),
                (times * F.col("base")).alias("base"), (times * F.col("score")).alias("score"),
                F.lit(None).cast("bigint").alias("n_bytes")))
    sums = (rows.where("key is null").select(rare.columns).union(rare).groupBy("row", "doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
                 F.sum("base").alias("base_score"), F.sum("score").alias("score"), F.sum("n_bytes").alias("n_bytes")))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
                       "base_score", "score",
                       F.when(F.col("n_bytes") > 0, -F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))
