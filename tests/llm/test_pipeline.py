"""The corpus pipeline over made-up documents with odd rows and columns named like those used inside."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

CLASHING = ["rejected", "score", "lang_pred", "n_lines", "n_dropped", "kept_id", "hit_id", "text_hash", "fingerprint", "doc"]
LETTERS = {"aa": "bdfgklm", "bb": "nprstvz"}


def write(spark, folder, rows, passage):
    table = spark.createDataFrame([(i, t, lang, "made up", len(t or ""), *CLASHING) for i, t, lang in rows],
                                  "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                  + ", ".join(f"{c} string" for c in CLASHING))
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_empty_tables(spark, scratch_dir):
    write(spark, scratch_dir, [], None)
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
