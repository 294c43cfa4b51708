"""Quality rules as a ledger of bits.

Every text is measured once and every rule evaluated once; a rule's failure is one
bit of ``failed_rules``. A policy is a set of rules, so a new policy, or the effect
of dropping a rule from one, is a bitwise operation on the stored ledger and never
reads the texts again.

Null and empty texts have no words; they fail ``too_few_words``. Repeated rows get
equal ledger rows each. Only ``doc_id`` and ``text`` are read, so further columns of
any name do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.words import LINE, NOT_SPACE, Texts, Words, mix, text_slices, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_alpha_words")

#: Bit k of ``failed_rules`` is set if the k-th condition holds. Append new rules at
#: the end: stored ledgers keep their meaning.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "few_alphabetic_words": "100 * n_alpha_words < 30 * n_words",
}

#: What a version of the corpus requires. ``base`` holds the rules that no version drops.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(RULES),
}

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each range bounds[i]:bounds[i + 1]."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _same_in_text(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries in an order that puts equal ones of a text side by side, and whether
    each equals the next."""
    keys = mix(hashes + mix(owner.astype(np.uint64)))
    order = np.argsort(keys)
    keys = keys[order]
    return order, keys[1:] == keys[:-1]


def _repeated_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.words(LINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owner = lines.owner[filled]
    order, equal = _same_in_text(lines.hashes()[filled], owner)
    n = len(texts.bounds) - 1
    return np.bincount(owner, minlength=n), np.bincount(owner[order[1:][equal]], minlength=n)


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words inside windows of ``size`` words that their text holds twice or more."""
    owner = words.owner
    inside = np.flatnonzero(owner[size - 1:] == owner[:len(owner) - size + 1]) if len(owner) >= size else \
        np.zeros(0, np.int64)
    covered = np.zeros(len(owner), dtype=bool)
    if len(inside):
        order, equal = _same_in_text(windows(words.hashes(), size)[inside], owner[inside])
        repeated = inside[np.concatenate((order[1:][equal], order[:-1][equal]))]
        for k in range(size):
            covered[repeated + k] = True
    return _sums(covered, words.first)


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text of a string column."""
    texts = Texts.of(column)
    words = texts.words(NOT_SPACE)
    first_byte = (texts.data & 0xC0) != 0x80
    n_lines, n_dup_lines = _repeated_lines(texts, words)
    letters = np.concatenate(([0], np.cumsum(_LETTER[texts.data], dtype=np.int64)))
    alpha = letters[words.ends] > letters[words.starts]
    return {"n_words": words.counts,
            "word_chars": _sums(first_byte & NOT_SPACE[texts.data], texts.bounds),
            "n_symbols": _sums(_SYMBOL[texts.data], texts.bounds),
            "n_lines": n_lines, "n_dup_lines": n_dup_lines,
            "n_repeat_words": _repeated_words(words),
            "n_alpha_words": _sums(alpha, words.first)}


def _with_measures(docs: DataFrame, name: str) -> DataFrame:
    """All columns of ``docs`` and the measures of ``text`` as one struct."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, last in text_slices(texts):
                found = measures(texts.slice(first, last - first))
                struct = pa.StructArray.from_arrays([pa.array(found[k], pa.int64()) for k in MEASURES], MEASURES)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, struct], [*part.schema.names, name])

    fields = ", ".join(f"{m}: bigint" for m in MEASURES)
    schema = docs.withColumn(name, F.lit(None).cast(f"struct<{fields}>")).schema
    return docs.mapInArrow(measured, schema)


def failure_bits(rules: dict[str, str] = RULES) -> Column:
    """The rules' failures as bits, over columns named as the measures."""
    bits = F.lit(0).cast("bigint")
    for k, condition in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint"))
    return bits


def policy_bits(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measures and ``failed_rules`` of every document."""
    return (_with_measures(docs.select("doc_id", "text"), "m").select("doc_id", "m.*")
            .withColumn("failed_rules", failure_bits()))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_bits(policy)).cast("bigint")) == 0


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it
    removes, which dropping the rule would bring back. The ledger is first reduced to
    a row for each set of failed rules."""
    spark, names = ledger.sparkSession, list(RULES)
    rules = spark.createDataFrame([(r, 1 << names.index(r)) for r in POLICIES[policy]], "rule string, bit bigint")
    sets = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_bits(policy)).cast("bigint")).alias("bits"))
            .agg(F.count(F.lit(1)).alias("n")))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (rules.join(F.broadcast(sets), hit, "left").groupBy("rule")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only")))


def drop_low_quality(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, all columns as they are."""
    name = "measures"
    while name in docs.columns:
        name += "_"
    measured = _with_measures(docs, name)
    failed = F.lit(False)
    for rule in POLICIES[policy]:
        condition = RULES[rule]
        for m in MEASURES:
            condition = condition.replace(m, f"`{name}`.{m}")
        failed = failed | F.expr(condition)
    return measured.where(~failed).drop(name)
