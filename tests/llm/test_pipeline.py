"""All stages of the corpus pipeline, one after the other, on the sample documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainlens.llm import decontaminate
from chainlens.sources.scratch import stored
from tests.conftest import dump_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer")
def test_every_stage_keeps_whole_documents_and_the_last_packs_them(spark):
    folder = dump_dir("sf0.001")
    whole = spark.read.parquet(f"{folder}/documents.parquet")
    docs = whole
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "stage")
        assert kept.columns == whole.columns and 0 < kept.count() <= docs.count(), name
        assert kept.exceptAll(docs).isEmpty(), name
        docs = kept
    assert docs.groupBy("text").count().where("count > 1").isEmpty()
    assert decontaminate.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated").isEmpty()
    pieces = stored(corpus_pipeline.pack(spark, docs, folder), "pieces")
    packed = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert packed.where("n != all").isEmpty() and packed.count() == docs.count()
