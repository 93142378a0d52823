"""Jobs on stored seen-id filters: build, add, merge, test, compare, store.

The keys are record ids: the target's ``ACT_ID`` values, or the ids of the
valid feed lines. Each job reads the filter table and the keys, and writes
or returns a filter table; see ``lading.operators.bloom`` for the layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.operators import bloom
from lading.operators.growing_filter import GrowingFilter, rounds_of
from lading.plans import feed
from lading.session import fresh_dir, stored
from lading.sources.tables import read_table

SEEN = "id"
REPLICA = "id_replica_b"


def _filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seen_filters")


def _valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the valid feed data lines (no length limit), one row per line."""
    lines = feed.skip_header(read_table(spark, data_dir, "feed_lines"))
    return (feed.parsed_lines(lines).where(F.col("error").isNull())
            .select(F.col("id").cast("bigint").alias("ACT_ID")))


def _current_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities_current").select("ACT_ID")


def bloom_build(spark: SparkSession, data_dir: str, name: str = "built",
                capacity: int = bloom.DEFAULT_CAPACITY,
                error_rate: float = bloom.DEFAULT_ERROR_RATE) -> DataFrame:
    """A filter named ``name`` sized for ``capacity`` at ``error_rate``, of the target's ids."""
    return bloom.build(_current_ids(spark, data_dir), "ACT_ID", name, *bloom.size_for(capacity, error_rate))


def bloom_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored filter ``id`` with the ids of the valid feed lines added."""
    filt = bloom.named(_filters(spark, data_dir), SEEN)
    return bloom.add(filt, _valid_ids(spark, data_dir), "ACT_ID", SEEN)


def bloom_merge(spark: SparkSession, data_dir: str, other: str = REPLICA) -> DataFrame:
    """The union of filter ``id`` and its replica ``other``, named ``id``.

    Raises ``ParameterMismatch`` when their parameters differ.
    """
    filters = _filters(spark, data_dir)
    return bloom.merge(bloom.named(filters, SEEN), bloom.named(filters, other), SEEN)


def bloom_contains(spark: SparkSession, data_dir: str, name: str = SEEN) -> DataFrame:
    """Each distinct valid feed id and whether filter ``name`` may contain it."""
    probes = _valid_ids(spark, data_dir).distinct()
    return bloom.contains(probes, "ACT_ID", bloom.named(_filters(spark, data_dir), name))


def bloom_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters, set bits and derived fill figures of every stored filter."""
    return bloom.stats(_filters(spark, data_dir))


def bloom_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each pair of stored filters is equal in parameters and bits."""
    return bloom.equal_pairs(_filters(spark, data_dir))


def bloom_save_load(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Save filter ``id`` and its updated form as two versions, then load the latest.

    The load runs in a new session, as a restarted job would; the result
    equals the ``bloom_add`` filter.
    """
    store = bloom.FilterStore(store_root or fresh_dir(spark, "filters"))
    store.save(spark, bloom.named(_filters(spark, data_dir), SEEN), SEEN)
    store.save(spark, bloom_add(spark, data_dir), SEEN)
    return store.load(spark.newSession(), SEEN)


def dedup_bloom(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Lossy first-wins dedup of the valid feed lines through the stored filter ``id``.

    The updated filter is saved as a new version under ``store_root`` (a
    fresh folder under the shared root by default) before the kept rows
    are returned. Only the earliest line of an id can be kept, and later ones
    set no new bit, so the lines are first reduced to that one.
    """
    rows = stored(feed.FeedImport(read_table(spark, data_dir, "feed_lines"), None).winners, "first-lines")
    start = bloom.named(_filters(spark, data_dir), SEEN)
    kept, updated = bloom.first_to_set(rows, "id", feed.ORDER, start)
    store = bloom.FilterStore(store_root or fresh_dir(spark, "filters"))
    store.save(spark, updated, SEEN)
    return kept.select(F.col("id").cast("bigint").alias("ACT_ID"), F.col("name").alias("USER_NAME"),
                       F.col("time_of_start").alias("START_TIME"), "file_name", "line_no")


def filter_false_positive_check(spark: SparkSession, data_dir: str,
                                shapes: tuple[tuple[int, int], ...] = ((293, 7), (1, 7))) -> DataFrame:
    """False-positive rate of filters built from the target, on ids it does not hold.

    One row per ``(num_blocks, num_hashes)`` in ``shapes``.
    """
    current = _current_ids(spark, data_dir)
    probes = _valid_ids(spark, data_dir).distinct().join(current, "ACT_ID", "left_anti")
    out = None
    for num_blocks, num_hashes in shapes:
        filt = bloom.build(current, "ACT_ID", "check", num_blocks, num_hashes)
        tested = bloom.contains(probes, "ACT_ID", filt)
        row = tested.agg(F.count(F.lit(1)).alias("probes"),
                         F.count_if("maybe_seen").alias("false_positives"))
        row = row.select(F.lit(num_blocks).cast("int").alias("num_blocks"), "probes", "false_positives",
                         F.when(F.col("probes") > 0, F.col("false_positives") / F.col("probes")).alias("rate"))
        out = row if out is None else out.unionByName(row)
    return out


def bloom_grow(spark: SparkSession, data_dir: str, rounds: int = 4, error_rate: float = 0.01,
               store_root: str | None = None) -> DataFrame:
    """A filter planned for a fifth of the valid feed ids, which takes them all in ``rounds`` rounds of landing.

    Returns what it answers for every id, and for ids that it was never given:
    the numbers ``-1 - id`` that are no ids themselves.
    """
    lines = feed.skip_header(read_table(spark, data_dir, "feed_lines"))
    valid = feed.parsed_lines(lines).where(F.col("error").isNull())
    ids = stored(valid.groupBy(F.col("id").cast("bigint").alias("ACT_ID")).agg(
        F.min(F.unix_seconds("landed_at")).alias("landed")), "landed-ids")
    count, low, high = ids.agg(F.count("*"), F.min("landed"), F.max("landed")).first()
    grown = GrowingFilter(spark, store_root or fresh_dir(spark, "growing-filter"), -(-count // 5), error_rate)
    for number in range(rounds if count else 0):
        grown.add(ids.where(rounds_of(F.col("landed"), low, high, rounds) == number), "ACT_ID")
    keys = ids.select("ACT_ID", F.lit(True).alias("is_key"))
    others = ids.select((-1 - F.col("ACT_ID")).alias("ACT_ID")).join(ids, "ACT_ID", "left_anti")
    return grown.contains(keys.unionByName(others.withColumn("is_key", F.lit(False))), "ACT_ID")
