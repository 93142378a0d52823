"""Deduplication of the shared ``documents`` table on computed keys.

The key is the MD5 digest of a document's exact text; the lowest
``doc_id`` of each digest is kept. The texts themselves never cross a
shuffle: each row is reduced to ``(digest, doc_id)`` in the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.operators.dedup import dedup_by_expression, text_digest
from lading.sources.tables import read_table


def exact_text_copies(docs: DataFrame) -> DataFrame:
    """One row per distinct text: its lowest ``doc_id`` and how many rows share it."""
    return dedup_by_expression(docs, text_digest(F.col("text")), "doc_id")


def dedup_by_expression_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents deduplicated on the digest of their exact text."""
    return exact_text_copies(read_table(spark, data_dir, "documents"))
