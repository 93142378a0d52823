"""Filter captured pages by the URL lists that were in force when they were fetched.

List entries are dated: a key is added to a list and perhaps removed again.
They become validity intervals, and each capture is joined as of its fetch time
to the intervals of its keys: the host, each domain above it, and the host
with the path. So a page is judged by the list of its day, not by today's.

Intervals are cut at fixed periods, and the join is on key and period, so a
key with many changes or many captures spreads over partitions. Finding the
end of an interval looks ahead within a period first, and then only over the
first entries of later periods.

Entries that repeat count once; if a key is added and removed at the same
time, the removal holds. Entries with a null list, key or time are ignored.
A capture whose URL has no host or without a fetch time matches nothing. Every
input row comes back, with its own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days in a period at whose bounds intervals are cut.
PERIOD_DAYS = 91


def period(time) -> F.Column:
    return F.floor(F.unix_seconds(time) / (PERIOD_DAYS * 86_400))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, key, valid_from, valid_to) from entries (list, key, at, added).

    ``valid_to`` is exclusive, and null while the key is still listed.
    """
    dated = (entries.select("list", "key", "at", "added").dropna()
             .groupBy("list", "key", "at").agg(F.min("added").alias("added"))
             .withColumn("period", period("at")))
    keys = ["list", "key", "period"]
    soon = F.lead("at").over(Window.partitionBy(*keys).orderBy("at"))
    firsts = dated.groupBy(*keys).agg(F.min("at").alias("first")).withColumn(
        "later", F.lead("first").over(Window.partitionBy("list", "key").orderBy("period"))).drop("first")
    return (dated.withColumn("soon", soon).join(firsts, keys).where("added")
            .select("list", "key", F.col("at").alias("valid_from"), F.coalesce("soon", "later").alias("valid_to")))


#: Host and path of a URL, after any user name and before any port. Nothing else is checked: captured URLs hold
#: blanks, bars and braces.
HOST_AND_PATH = r"(?s)^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)(?::[^/?#]*)?([^?#]*)"


def url_keys(url) -> F.Column:
    """The keys under which a list may name ``url``, none if it has no host."""
    host = F.lower(F.rtrim(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit(".")))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    page = F.concat(host, F.regexp_extract(url, HOST_AND_PATH, 2))
    return F.when(host != "", F.array_distinct(F.array_append(domains, page))).otherwise(F.array())


def match_lists(captures: DataFrame, entries: DataFrame, url: str = "url", time: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed``: the (list, key, valid_from) in force at each fetch, sorted.

    A column ``listed`` that ``captures`` already has is replaced.
    """
    asked = captures.select(F.col(url).alias("u"), F.col(time).alias("t")).dropna().distinct()
    latest = asked.agg(F.max("t")).first()[0]
    wanted = asked.select("u", "t", period("t").alias("period"), F.explode(url_keys("u")).alias("key"))
    end = F.coalesce("valid_to", F.lit(latest).cast("timestamp"), "valid_from")
    spans = validity_intervals(entries).where(F.col("valid_from") <= end).withColumn(
        "period", F.explode(F.sequence(period("valid_from"), period(end))))
    found = wanted.join(spans, ["key", "period"]).where("valid_from <= t and (valid_to is null or t < valid_to)")
    matches = found.groupBy(F.col("u").alias("__url"), F.col("t").alias("__time")).agg(
        F.array_sort(F.collect_set(F.struct("list", "key", "valid_from"))).alias("__listed"))
    joined = captures.join(matches, (F.col(url) == F.col("__url")) & (F.col(time) == F.col("__time")), "left")
    empty = F.array().cast("array<struct<list: string, key: string, valid_from: timestamp>>")
    return joined.withColumn("listed", F.coalesce("__listed", empty)).drop("__url", "__time", "__listed")
