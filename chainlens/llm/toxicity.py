"""A small convolutional network that scores texts for toxicity.

Each word is the sum of a few hashed embeddings: of the word itself and of its first
letters, so that inflected forms share what was learned. Filters over one, two and
three neighbouring words are max-pooled over the whole text and weighed into one score
between 0 and 1. The network is trained in numpy on a bounded, balanced sample of
labelled documents and shipped to the tasks, which score every document whole.

Where decisions are taken by language, thresholds come from labelled documents that
were not trained on. Language is never an input of the score.

Null and empty texts score what the network gives for no words. A training set
without both kinds of labels gives every text the share of toxic labels, 0 if there
are none. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.words import Texts, bytes_except, text_slices

#: Letters of every alphabet: punctuation and digits separate words here.
LETTERS = bytes_except([*range(0x00, 0x61), *range(0x7B, 0x80)])
#: Leading bytes that have an embedding of their own, besides the whole word.
PREFIXES = (4, 5, 6)
WIDTHS = (1, 2, 3)
BUCKETS, SIZE, FILTERS = 1 << 16, 8, 8
#: Labelled documents of each kind that are trained on, and words of them at once.
SAMPLE, EPOCHS, BATCH_WORDS = 3000, 6, 40_000


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word (one column per feature) and the words' bounds."""
    words = Texts.of(column, lower=True).words(LETTERS)
    features = [words.hashes()] + [words.hashes(np.minimum(words.starts + k, words.ends)) + np.uint64(k)
                                   for k in PREFIXES]
    return np.stack([(f % np.uint64(BUCKETS)).astype(np.int32) for f in features], axis=1), words.first


@dataclass
class Network:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, SIZE, FILTERS)
    weights: np.ndarray
    bias: float

    def pooled(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text and filter the largest response, at least 0, and its place;
        -1 where no window of the text responds."""
        words = self.embeddings[rows].sum(axis=1)
        n = len(bounds) - 1
        values, places = np.zeros((n, len(self.weights)), np.float32), np.full((n, len(self.weights)), -1)
        for k, taps in enumerate(self.filters):
            width = len(taps)
            if len(words) < width:
                continue
            response = sum(words[j:len(words) - width + 1 + j] @ taps[j] for j in range(width))
            for i, (first, last) in enumerate(zip(bounds[:-1], bounds[1:] - width + 1)):
                if last > first:
                    part = response[first:last]
                    at = part.argmax(axis=0)
                    most = part[at, np.arange(FILTERS)]
                    mine = slice(k * FILTERS, (k + 1) * FILTERS)
                    values[i, mine] = np.maximum(most, 0)
                    places[i, mine] = np.where(most > 0, first + at, -1)
        return values, places, words

    def score(self, column: pa.Array) -> np.ndarray:
        values, _, _ = self.pooled(*word_buckets(column))
        return 1 / (1 + np.exp(-(values @ self.weights + self.bias).astype(float)))


def train(column: pa.Array, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit by Adam on the log loss, classes as given; only the pooled places pass
    gradients back, so a step costs little more than scoring."""
    random = np.random.default_rng(seed)
    net = Network(random.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32),
                  [random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                  random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), 0.0)
    if not len(labels) or labels.min() == labels.max():
        share = float(np.clip(labels.mean() if len(labels) else 0, 1e-9, 1 - 1e-9))
        net.weights[:], net.bias = 0, float(np.log(share / (1 - share)))
        return net
    rows, bounds = [], [0]
    for first, last in text_slices(column):
        part, ends = word_buckets(column.slice(first, last - first))
        rows.append(part)
        bounds.extend((ends[1:] + bounds[-1]).tolist())
    rows, bounds = np.concatenate(rows), np.array(bounds)
    slopes = [np.zeros_like(net.embeddings), *map(np.zeros_like, net.filters), np.zeros_like(net.weights)]
    squares, moments = [np.zeros_like(s) for s in slopes], [np.zeros_like(s) for s in slopes]
    step = 0
    for _ in range(EPOCHS):
        shuffled = random.permutation(len(labels))
        groups = np.cumsum(np.diff(bounds)[shuffled]) // BATCH_WORDS
        for group in np.split(shuffled, np.flatnonzero(np.diff(groups)) + 1):
            for small in np.array_split(group, max(1, len(group) // 32)):
                step += 1
                _train_step(net, rows, bounds, small, labels, moments, squares, step)
    return net


def _train_step(net: Network, rows, bounds, chosen, labels, moments, squares, step, rate=0.01) -> None:
    part = np.concatenate([rows[bounds[i]:bounds[i + 1]] for i in chosen])
    ends = np.concatenate(([0], np.cumsum(bounds[chosen + 1] - bounds[chosen])))
    values, places, words = net.pooled(part, ends)
    error = (1 / (1 + np.exp(-(values @ net.weights + net.bias))) - labels[chosen]).astype(np.float32) / len(chosen)
    back = error[:, None] * net.weights * (places >= 0)
    slopes = [None, *map(np.zeros_like, net.filters), values.T @ error]
    at_words, at_slopes = [], []
    for k, taps in enumerate(net.filters):
        text, column = np.nonzero(places[:, k * FILTERS:(k + 1) * FILTERS] >= 0)
        place = places[text, k * FILTERS + column]
        slope = back[text, k * FILTERS + column]
        for j in range(len(taps)):
            np.add.at(slopes[1 + k][j].T, column, slope[:, None] * words[place + j])
            at_words.append(place + j)
            at_slopes.append(slope[:, None] * taps[j].T[column])
    touched, inverse = np.unique(part[np.concatenate(at_words)], return_inverse=True)
    sums = np.zeros((len(touched), SIZE), np.float32)
    np.add.at(sums, inverse.reshape(-1), np.repeat(np.concatenate(at_slopes), part.shape[1], axis=0))
    net.bias -= rate * float(error.sum()) * 5
    for k, (value, slope) in enumerate(zip([net.embeddings, *net.filters, net.weights], [sums, *slopes[1:]])):
        at = touched if not k else slice(None)
        moments[k][at] = 0.9 * moments[k][at] + 0.1 * slope
        squares[k][at] = 0.99 * squares[k][at] + 0.01 * slope ** 2
        value[at] -= rate * (moments[k][at] / (1 - 0.9 ** step)) / (np.sqrt(squares[k][at] / (1 - 0.99 ** step)) + 1e-6)


def labelled_sample(docs: DataFrame, labels: DataFrame, each: int) -> pa.Table:
    """doc_id, text, toxic and further columns of at most ``each`` documents of either
    kind, picked by a hash of their id. Only their ids are broadcast."""
    known = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    picked = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
              for kind in (0, 1)]
    return docs.join(F.broadcast(picked[0].union(picked[1])), "doc_id").orderBy("doc_id", "text").toArrow()


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on at most ``sample`` toxic and as many clean documents. labels: doc_id
    and toxic (0 or 1; others are left out)."""
    table = labelled_sample(docs.select("doc_id", "text"), labels, sample)
    return train(pa.concat_arrays(table["text"].chunks) if len(table) else pa.array([], pa.string()),
                 table["toxic"].to_numpy())


def _scored(docs: DataFrame, net: Network, name: str) -> DataFrame:
    """All columns of ``docs`` and the score of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, last in text_slices(texts):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(shared.value.score(texts.slice(first, last - first)), pa.float64())],
                    [*part.schema.names, name])

    return docs.mapInArrow(score, docs.withColumn(name, F.lit(None).cast("double")).schema)


def toxicity_scores(docs: DataFrame, net: Network) -> DataFrame:
    """doc_id and score of every document."""
    return _scored(docs.select("doc_id", "text"), net, "score").select("doc_id", "score")


def language_thresholds(net: Network, docs: DataFrame, labels: DataFrame, share_kept: float = 0.998,
                        least: float = 0.5, most: float = 0.8) -> dict[str, float]:
    """For each language the score below which ``share_kept`` of its clean documents
    lie, within ``least`` and ``most``. labels: of documents not trained on, all of which
    are scored; a language needs 100 clean ones to get a threshold."""
    clean = labels.where("toxic = 0").select("doc_id").distinct()
    scored = _scored(docs.where("lang is not null").select("doc_id", "lang", "text").join(clean, "doc_id", "left_semi"),
                     net, "score")
    # Counts by score add up before they are dealt out, so a common language fills no task.
    # Only scores from least to most tell thresholds apart; the others count as these two.
    step = 1e-4
    counts = (scored.groupBy("lang", F.round(F.least(F.greatest("score", F.lit(least)), F.lit(most)) / step).alias("level"))
              .agg(F.count(F.lit(1)).alias("n")))
    found = (counts.groupBy("lang").agg(F.sum("n").alias("n"), F.expr(f"percentile(level, {share_kept}D, n)").alias("level"))
             .where("n >= 100").collect())
    return {r["lang"]: float(np.clip(r["level"] * step, least, most)) for r in found}


def drop_toxic(docs: DataFrame, net: Network, thresholds: dict[str, float], default: float = 0.5) -> DataFrame:
    """The documents that score below their language's threshold, all columns as they
    are; languages without one, and null, have the default."""
    name = "score"
    while name in docs.columns:
        name += "_"
    limit = F.lit(default)
    for lang, threshold in thresholds.items():
        limit = F.when(F.col("lang").eqNullSafe(F.lit(lang)), F.lit(threshold)).otherwise(limit)
    return _scored(docs, net, name).where(F.col(name) < limit).drop(name)
