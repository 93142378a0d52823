"""The corpus operators applied to the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.llm.language import language_report
from lading.llm.line_dedup import drop_repeated_lines
from lading.llm.phrases import contamination
from lading.llm.pieces import sample_pieces
from lading.llm.repetition import quality
from lading.llm.secrets import secret_report
from lading.llm.simhash import near_duplicates
from lading.llm.token_files import token_checksums
from lading.llm.toxicity import toxicity_report
from lading.llm.vector_codes import vector_codes
from lading.llm.web_archives import archived_captures

END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans."""
    return secret_report(table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because a later document holds them too."""
    found = drop_repeated_lines(table(spark, data_dir, "documents"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return found.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether it is kept."""
    return quality(table(spark, data_dir, "documents"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in binary token files."""
    return token_checksums(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled SentencePiece segmentation of every document, checked against its text."""
    return sample_pieces(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_report(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_report(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every embedding by trained codebooks, and its error."""
    return vector_codes(table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from WARC archives that hold each payload once."""
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("capture_id"), "url",
                                                   F.col("html").alias("payload"))
    return archived_captures(pages).withColumnRenamed("capture_id", "page_id")
