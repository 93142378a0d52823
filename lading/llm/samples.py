"""Bounded, repeatable samples of labelled documents for training small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Label values that can be sampled at once; each takes its own scan of the labels.
MOST_VALUES = 200


def held_out(doc_id="doc_id") -> F.Column:
    """Whether a document is kept from training: the CRC-32 of its id, as text, divides by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_passages(docs: DataFrame, labels: DataFrame, label: str, per_value: int, length: int) -> DataFrame:
    """(label, text): for each label value at most ``per_value`` documents, one passage of each.

    ``labels`` has ``doc_id`` and ``label``. Documents go by the hash of their
    id, and a passage of at most ``length`` characters starts at a place that
    the hash gives, anywhere in the text. Only the ids and labels are sorted;
    the chosen ids, ``per_value`` for each value, are joined to the texts by
    broadcast. More than ``MOST_VALUES`` label values raise a ``ValueError``.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.select(F.col("doc_id").alias("id"), F.col(label).alias("value"))
    values = [r["value"] for r in known.select("value").distinct().orderBy("value").limit(MOST_VALUES + 1).collect()]
    if len(values) > MOST_VALUES:
        raise ValueError(f"{label} has more than {MOST_VALUES} values")
    chosen = None
    for value in values:
        top = known.where(F.col("value") == value).orderBy(F.xxhash64("id"), "id").limit(per_value)
        chosen = top if chosen is None else chosen.unionAll(top)
    if chosen is None:
        return known.select(F.col("value").alias(label), F.lit("").alias("text")).limit(0)
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - length + 1)) + 1
    return (docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), F.col("doc_id") == F.col("id"))
            .select(F.col("value").alias(label),
                    F.substring(F.coalesce("text", F.lit("")), start.cast("int"), F.lit(length)).alias("text"),
                    F.xxhash64("id").alias("order")).orderBy(label, "order").drop("order"))
