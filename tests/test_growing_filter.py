"""The growing filter's answers, error rate and rounds, and exact dedup with a filter asked first."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lading.operators import bloom
from lading.operators.growing_filter import GrowingFilter
from lading.plans import filters


def test_filter_keeps_its_error_rate_past_its_plan(spark, scratch_dir):
    grown = GrowingFilter(spark, scratch_dir, planned=4000)
    for start in range(0, 20_000, 5000):
        assert grown.add(spark.range(start, start + 5000), "id") >= 4950
    links, size = grown.links(), grown.stored_bytes()
    assert len(links) == 3 and size <= 3 * 20_000 + 65_536
    assert grown.contains(spark.range(20_000), "id").where("not maybe_seen").count() == 0
    assert grown.contains(spark.range(20_000, 60_000), "id").where("maybe_seen").count() <= 400
    assert grown.add(spark.range(20_000), "id") == 0
    assert grown.links() == links


def test_round_cut_short_does_not_count(spark, scratch_dir):
    grown = GrowingFilter(spark, scratch_dir, planned=10)
    grown.add(spark.range(5), "id")
    # What a run leaves behind that was stopped before the list of filters was written.
    bloom.build(spark.range(5, 9), "id", "0", 1, 7).write.parquet(f"{scratch_dir}/round=1/blocks")
    assert grown.rounds() == [0]
    assert grown.contains(spark.range(5, 9), "id").where("maybe_seen").count() == 0
    grown.add(spark.range(5, 9), "id")
    assert grown.contains(spark.range(9), "id").where("maybe_seen").count() == 9


def test_empty_and_null_keys(spark, scratch_dir):
    grown = GrowingFilter(spark, scratch_dir)
    keys = spark.sql("select cast(null as bigint) id")
    assert grown.add(keys, "id") == 0
    assert grown.contains(keys.union(spark.range(3)), "id").where("maybe_seen").count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_grown_filter_over_the_feed(spark, size):
    from conftest import data_root
    found = filters.bloom_grow(spark, str(data_root() / size))
    keys, unseen, others, wrong = found.agg(
        *[F.expr(f"count_if({test})") for test in (
            "is_key", "is_key and not maybe_seen", "not is_key", "not is_key and maybe_seen")]).first()
    assert keys > 0 and unseen == 0 and wrong <= others / 100 + 20
    assert found.count() == found.select("ACT_ID").distinct().count()
