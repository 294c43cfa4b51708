"""Logistic mixing of bit predictors whose counts lie under hashed contexts.

Each predictor knows how often a bit was 0 or 1 after its own view of what came before.
Its log odds grow with its evidence. Weights, chosen by place and by how sure the two
longest contexts are, add the log odds up; a last table corrects the mixed prediction
by how often predictions of its strength held. Everything is learned online: a block of
bits is first predicted from the blocks before it, then counted.

Spark deals the training rows to tasks. Each learns alone; counts are then added up and
weights averaged by the bits they saw, in pieces, so no task holds more than one model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEVELS, EVIDENCE = 33, 9
#: Numbers in one piece of a model on its way between tasks.
_PIECE = 1 << 18


@dataclass
class Bits:
    """Some bits to predict, with what predictors see before each."""

    values: np.ndarray        # 0 or 1
    contexts: list[np.ndarray]  # one array of 64-bit hashes per predictor, longest first
    place: np.ndarray         # chooses the weights
    extra: list[np.ndarray]   # log odds that the caller knows from elsewhere


class Mixer:
    def __init__(self, orders: int, extra: int, places: int, slot_bits: int):
        self.shift = np.uint64(64 - slot_bits)
        self.counts = np.zeros((orders, 2 << slot_bits), np.float32)
        self.weights = np.full((orders + extra + 1, places * EVIDENCE), 1 / (orders + extra), np.float32)
        self.weights[-1] = 0
        self.held = np.zeros((places * EVIDENCE, LEVELS, 2), np.float32)
        self.seen = np.zeros(1, np.float32)

    def _mixed(self, inputs: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed log odds, and the number of the weights used. ``inputs``: those of
        the contexts, longest first, then the others."""
        gate = place * EVIDENCE
        for scale, odds in zip((3, 1), inputs):
            sure = np.abs(odds)
            gate = gate + scale * ((sure > 1).view(np.int8) + (sure > 3).view(np.int8))
        total = self.weights[-1][gate]
        for weights, x in zip(self.weights, inputs):
            total += weights[gate] * x
        return np.clip(total, -12, 12, out=total), gate

    @staticmethod
    def _level(gate: np.ndarray, odds: np.ndarray) -> np.ndarray:
        return gate * LEVELS + ((np.clip(odds, -8, 8) + np.float32(8.25)) * np.float32((LEVELS - 1) / 16)).astype(np.int64)

    def finish(self) -> None:
        """Turn counts into what predictions read."""
        pairs = self.counts.reshape(len(self.counts), -1, 2)
        self.odds = np.stack([_log_odds(p) for p in pairs])
        seen = self.held.sum(axis=-1, keepdims=True) + 20
        self.trust = (0.5 + 10 / seen).reshape(-1)
        self.correction = (self.held / seen / 2).reshape(-1)
        del self.counts

    def log10(self, bits: Bits) -> np.ndarray:
        """log10 of the probability that each bit has its value."""
        inputs = [odds[(c >> self.shift).view(np.int64)] for odds, c in zip(self.odds, bits.contexts)]
        odds, gate = self._mixed(inputs + bits.extra, bits.place)
        level = self._level(gate, odds)
        odds *= (1 - 2 * bits.values).astype(np.float32)
        return np.log10(self.trust[level] / (1 + np.exp(odds)) + self.correction[2 * level + bits.values])

    def learn(self, bits: Bits, rate: float = 0.3) -> None:
        slots = [(c >> self.shift).view(np.int64) for c in bits.contexts]
        inputs = [_log_odds(counts.view(np.uint64)[slot].view(np.float32).reshape(-1, 2))
                  for counts, slot in zip(self.counts, slots)] + bits.extra
        odds, gate = self._mixed(inputs, bits.place)
        size = len(self.held)
        self.held += np.bincount(2 * self._level(gate, odds) + bits.values, minlength=2 * size * LEVELS).reshape(
            size, LEVELS, 2)
        error = bits.values.astype(np.float32) - 1 / (1 + np.exp(-odds))
        step = rate / (np.bincount(gate, minlength=size) + 100)
        for weights, x in zip(self.weights, [*inputs, np.float32(1)]):
            weights += step * np.bincount(gate, error * x, minlength=size)
        for counts, slot in zip(self.counts, slots):
            np.add.at(counts, 2 * slot + bits.values, np.float32(1))
        self.seen += np.float32(len(error) / 1e6)


def _log_odds(pairs: np.ndarray) -> np.ndarray:
    """Of counted zeros and ones."""
    return np.log((pairs[:, 1] + np.float32(0.2)) / (pairs[:, 0] + np.float32(0.2)))


def train(rows: DataFrame, bits: Callable[[Iterator[pa.RecordBatch]], Iterator[Bits]],
          new: Callable[[], Mixer]) -> Mixer:
    """A mixer that has learned from the ``bits`` of all rows; one per partition learns."""
    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = new()
        for block in bits(batches):
            mixer.learn(block)
        mixer.weights *= mixer.seen
        flat = [a.reshape(-1) for a in (mixer.counts, mixer.weights, mixer.held, mixer.seen)]
        if mixer.seen[0]:
            for kind, numbers in enumerate(flat):
                for first in range(0, len(numbers), _PIECE):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([kind], pa.int32()), pa.array([first], pa.int64()),
                         pa.array([numbers[first:first + _PIECE].tobytes()], pa.binary())], ["kind", "first", "data"])

    def added(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, np.zeros(1)
        for batch in group:
            key = batch.select(["kind", "first"]).slice(0, 1)
            for row in batch.column("data"):
                total = total + np.frombuffer(row.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays(
            [*key.columns, pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["kind", "first", "data"])

    schema = "kind int, first bigint, data binary"
    mixer = new()
    parts = [a.reshape(-1) for a in (mixer.counts, mixer.weights, mixer.held, mixer.seen)]
    for row in rows.mapInArrow(learned, schema).groupBy("kind", "first").applyInArrow(added, schema).collect():
        numbers = np.frombuffer(row["data"], np.float32)
        parts[row["kind"]][row["first"]:row["first"] + len(numbers)] = numbers
    if mixer.seen[0]:
        mixer.weights /= mixer.seen
    mixer.finish()
    return mixer
