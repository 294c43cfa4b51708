"""The corpus operators on the tables of a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import (decontaminate, filter_audit, lm_score, near_dedup, packing, quality, tokens, toxicity,
                           url_filter, vector_codes, vector_dedup)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count_job(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Token counts of every document, and how much of it fits a context of ``limit``."""
    counts = tokens.token_prefixes(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                         tokens.words_within(limit).alias("words_within_limit"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of 4,096 tokens, each document ended by token 2."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)


def quality_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failed rules and verdict of every document under policy v1."""
    return quality.rule_ledger(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failed_rules")


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at 85 per cent overlap."""
    groups = near_dedup.near_duplicates(_table(spark, data_dir, "documents"), percent=85)
    return groups.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document. A quarter of the documents is held out:
    their labels are never learned from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.toxicity_scores(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = lm_score.text_scores(_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


#: Verdicts by host and path prefix.
URL_RULES = {"org/": url_filter.ALLOW, "example.org/es/": url_filter.BLOCK, "example.org/en/1": url_filter.BLOCK,
             "com/fr/": url_filter.ALLOW, "com/de/": url_filter.BLOCK}


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes from the documents of every language, in every order."""
    return filter_audit.filter_audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicates of every embedding, at a cosine of 0.95."""
    groups = vector_dedup.near_vectors(_table(spark, data_dir, "embeddings"), least=0.95)
    return groups.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors."""
    return vector_codes.vector_codes(_table(spark, data_dir, "embeddings")).drop("label")
