"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: low-quality documents go, then
toxic ones, then near-duplicates but for one of each group, then documents that hold
benchmark passages; the rest is packed into sequences of 4,096 tokens. Every stage's
result is written to the cluster's shared folder and read back, so a run that loses
machines repeats tasks, not stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import decontaminate, near_dedup, packing, quality, toxicity
from chainlens.sources.scratch import stored


#: Rows that go to a Python worker at once. Spark's default of 10,000 whole texts takes
#: tens of megabytes in every buffer between the two, and they are handled 2 MB at a time.
ROWS_AT_ONCE = 1000
#: Workers keep their words while later stages run, so they get fewer than packing alone.
REMEMBERED_WORDS = 250_000


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of policy v1. As the first stage it also sets
    the session's batch size for all of them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return quality.drop_low_quality(docs, "v1")


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below their language's toxicity threshold. A quarter of the labels sets
    the thresholds, the others train the network."""
    labels = _read(spark, data_dir, "labels").select("doc_id", "toxic")
    calibration = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = toxicity.fit(docs, labels.where(~calibration))
    return toxicity.drop_toxic(docs, net, toxicity.language_thresholds(net, docs, labels.where(calibration)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.drop_contaminated(docs, _read(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in the sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=2, with_ids=True, remembered_words=REMEMBERED_WORDS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = _read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
