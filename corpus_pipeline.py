"""Clean and encode a text corpus: the stages in order, each over all that the last one kept.

``STAGES`` lists (name, function). A function takes the session, the
documents so far and the folder of tables, and returns a table that is written
and read again before the next stage. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.llm.language import identify, train_dictionaries
from lading.llm.line_dedup import drop_repeated_lines
from lading.llm.phrases import find_phrases
from lading.llm.pieces import sample_pieces
from lading.llm.queries import table, tokenizer_file
from lading.llm.simhash import near_duplicates
from lading.session import stored


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text renamed, so that no operator's column clashes with them."""
    return docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")})


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``found``, which was made from ``apart(docs)``."""
    return found.select(*[F.col(c if c in ("doc_id", "text") else f"own_{c}").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return restored(identify(apart(docs), train_dictionaries(docs)).where("not rejected"), docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that a later document holds too; ``n_chars`` is counted anew."""
    found = restored(drop_repeated_lines(apart(docs)), docs)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows that repeat that id stay with it. Documents without an id stay if
    one of them is linked to no other id.
    """
    first = near_duplicates(docs, words=4, max_bits=4).where("doc_id <=> component_id")
    ids = first.select(F.col("doc_id").alias("kept_id")).distinct().hint("shuffle_hash")
    return restored(apart(docs).join(ids, F.expr("doc_id <=> kept_id"), "left_semi"), docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    hit = find_phrases(docs, table(spark, data_dir, "benchmark")).where(F.size("spans") > 0)
    named = hit.select(F.col("doc_id").alias("hit_id"), "text_hash").distinct().hint("shuffle_hash")
    found = apart(docs).join(named, F.expr("doc_id <=> hit_id and xxhash64(text) = text_hash"), "left_anti")
    return restored(found, docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of every document."""
    return sample_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
