"""Exact deduplication on caller-chosen keys.

``first_per_key`` keeps the earliest row of each key under a total order.
It is a grouped ``min`` of a struct whose leading fields are the order, so
Spark combines rows map-side before the shuffle: a key that holds a third
of all rows still sends at most one row per map task, and no group is ever
collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.operators import bloom
from lading.session import stored


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row that sorts first by ``order``.

    ``keep`` lists the payload columns carried from the winning row
    (default: every column that is neither key nor order). Order columns are
    kept too. Nulls in order columns sort first, as in ``min``.
    """
    keys = list(keys)
    order = list(order)
    if keep is None:
        keep = [c for c in df.columns if c not in keys and c not in order]
    carried = order + [c for c in keep if c not in order]
    best = F.min(F.struct(*[F.col(c).alias(c) for c in carried])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col("_best")[c].alias(c) for c in carried]))


def drop_seen(df: DataFrame, seen: DataFrame, on: Sequence[str] | Column | str) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``seen`` (a keyed except).

    The seen side is projected to its keys first, so only key columns are
    scanned. It is not de-duplicated: repeated keys do not change an
    anti-join's result, and a distinct would aggregate the whole key column
    of a large target for nothing. Adaptive execution broadcasts the seen
    keys only when their measured size is under the broadcast threshold, and
    splits skewed keys of a sort-merge join.
    """
    if isinstance(on, str):
        on = [on]
    if isinstance(on, Column):
        return df.join(seen, on, "left_anti")
    return df.join(seen.select(*on), list(on), "left_anti")


def drop_seen_by_filter(df: DataFrame, seen: DataFrame, filt: DataFrame, key: str) -> DataFrame:
    """``drop_seen``, with a stored filter of the seen keys asked first.

    ``filt`` must hold every key of ``seen``. Rows that it rules out are new
    and skip the join. Only the others are compared with the seen keys, so a
    false positive costs a comparison and never a row. The seen keys are first
    cut down to those that these rows ask for: while they are few, Spark sends
    them to the seen table, which is then read but not shuffled.
    """
    tested = stored(bloom.contains(df, key, filt), "filtered-rows")
    new, maybe = (tested.where(F.col("maybe_seen") == answer).drop("maybe_seen") for answer in (False, True))
    held = seen.select(key).join(maybe.select(key), key, "left_semi")
    return new.unionByName(drop_seen(maybe, held, key))


def dedup_by_expression(df: DataFrame, key: Column, winner: str) -> DataFrame:
    """Group rows on a computed ``key``; keep the least ``winner`` and count copies.

    A null key is one group of its own. Only the key and ``winner`` cross
    the shuffle (a digest, not the text it was computed from), and both
    aggregates combine map-side, so a key shared by a third of all rows
    still sends one partial row per map task. Returns ``winner`` and
    ``copies``.
    """
    k = F.struct(key.isNull().alias("is_null"), key.alias("k"))
    return (df.select(k.alias("_key"), F.col(winner))
            .groupBy("_key")
            .agg(F.min(winner).alias(winner), F.count(F.lit(1)).alias("copies"))
            .select(winner, "copies"))


def text_digest(text: Column) -> Column:
    """MD5 hex digest of the exact UTF-8 bytes of ``text`` (no normalisation)."""
    return F.md5(text.cast("binary"))
