"""Exact sets of integer ids, stored as bitmaps.

A set is a DataFrame ``(bucket, bits)`` with one row for each range of 32,768
ids of which it holds any; ``bits`` is a Spark bitmap. A set of 32-bit ids so
takes at most 512 MiB however many rows carried them, and one of close ids a
bit or two for each. Asking it costs a join with these few rows, where a table
of the ids would have to be read and shuffled whole.

Numbers that count only within something else, such as the lines of a file, make
one set for each value of the columns ``within``, which are never null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.operators.bloom import bit_is_set


def id_set(ids: DataFrame, key: str, held: DataFrame | None = None, within: Sequence[str] = ()) -> DataFrame:
    """The set of the ids in column ``key`` of ``ids``, with those of the set ``held``. Null ids are left out."""
    added = (ids.where(F.col(key).isNotNull())
             .select(*within, F.bitmap_bucket_number(key).alias("bucket"), F.bitmap_bit_position(key).alias("_pos"))
             .groupBy(*within, "bucket").agg(F.bitmap_construct_agg("_pos").alias("bits")))
    if held is None:
        return added
    return added.unionByName(held).groupBy(*within, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def drop_held(rows: DataFrame, key: str, held: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rows of ``rows`` whose id is not in the set ``held``; a null id is in no set."""
    asked = rows.withColumn("_bucket", F.bitmap_bucket_number(key)).join(
        held.select(*within, F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits")), [*within, "_bucket"], "left")
    return asked.where(~F.coalesce(bit_is_set(F.col("_bits"), F.bitmap_bit_position(key)), F.lit(False))).select(*rows.columns)
