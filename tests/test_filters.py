"""Seen-id filters: bits against a plain-Python build, and the laws of the operations.

The Python build below places each key the way the filter layout defines
it (block from the first 32 bits of the key's MD5, positions by double
hashing inside the block), so the Spark-built bits are checked one by one.
"""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_root
from lading.operators import bloom
from lading.plans import feed, filters

# Made-up keys, with negative, zero and 32-bit edge values.
KEYS = [0, 1, 2, 3, 42, 97, 1000, 65535, 2**31 - 1, -1, -2**31, 123456789]
MORE = [5, 6, 7, 42, 100000, -77]


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("k", T.LongType())]))


def python_bits(values, num_blocks, num_hashes) -> set[tuple[int, int]]:
    out = set()
    for v in values:
        h = hashlib.md5(str(v).encode()).hexdigest()
        a, b, c = int(h[0:8], 16), int(h[8:16], 16), int(h[16:24], 16)
        for i in range(num_hashes):
            out.add((a % num_blocks, (b + i * (c | 1)) % bloom.BLOCK_BITS))
    return out


def spark_bits(filt) -> set[tuple[int, int]]:
    out = set()
    for r in filt.select("block", "bits").collect():
        data = bytes(r.bits)
        out |= {(r.block, p) for p in range(len(data) * 8) if data[p // 8] >> (p % 8) & 1}
    return out


@pytest.mark.parametrize("shape", [(1, 7), (5, 3), (293, 7)])
def test_build_sets_the_defined_bits(spark, shape):
    filt = bloom.build(_keys(spark, KEYS), "k", "t", *shape)
    assert spark_bits(filt) == python_bits(KEYS, *shape)
    assert bloom.parameters(filt) == shape


def test_contains_has_no_false_negatives(spark):
    filt = bloom.build(_keys(spark, KEYS), "k", "t", 3, 5)
    tested = bloom.contains(_keys(spark, KEYS + MORE), "k", filt).collect()
    assert all(r.maybe_seen for r in tested if r.k in KEYS)
    expected = {v for v in MORE if v not in KEYS
                and python_bits([v], 3, 5) <= python_bits(KEYS, 3, 5)}
    assert {r.k for r in tested if r.maybe_seen and r.k not in KEYS} == expected


def test_absent_filter_answers_false(spark):
    empty = spark.createDataFrame([], bloom.FILTER_SCHEMA)
    assert bloom.contains(_keys(spark, KEYS), "k", empty).where("maybe_seen").count() == 0


def test_merge_laws(spark):
    a = bloom.build(_keys(spark, KEYS[:5]), "k", "a", 4, 3)
    b = bloom.build(_keys(spark, KEYS[5:]), "k", "b", 4, 3)
    c = bloom.build(_keys(spark, MORE), "k", "c", 4, 3)
    ab = spark_bits(bloom.merge(a, b, "m"))
    assert ab == spark_bits(bloom.merge(b, a, "m"))
    assert spark_bits(bloom.merge(bloom.merge(a, b, "m"), c, "m")) == \
        spark_bits(bloom.merge(a, bloom.merge(b, c, "m"), "m"))
    assert spark_bits(bloom.merge(a, a, "m")) == spark_bits(a)
    assert ab == python_bits(KEYS, 4, 3)


def test_merge_refuses_other_parameters(spark):
    a = bloom.build(_keys(spark, KEYS), "k", "a", 4, 3)
    with pytest.raises(bloom.ParameterMismatch):
        bloom.merge(a, bloom.build(_keys(spark, KEYS), "k", "b", 5, 3), "m")
    with pytest.raises(bloom.ParameterMismatch):
        bloom.merge(a, bloom.build(_keys(spark, KEYS), "k", "b", 4, 2), "m")


def test_add_equals_merge_with_new_keys(spark):
    old = bloom.build(_keys(spark, KEYS), "k", "t", 6, 4)
    added = bloom.add(old, _keys(spark, MORE), "k", "t")
    assert spark_bits(added) == python_bits(KEYS + MORE, 6, 4)
    fresh = bloom.add(None, _keys(spark, MORE), "k", "t", default=(6, 4))
    assert spark_bits(fresh) == python_bits(MORE, 6, 4)
    assert bloom.parameters(bloom.add(None, _keys(spark, MORE), "k", "t")) == bloom.size_for()


def test_size_for_meets_the_error_rate():
    blocks, hashes = bloom.size_for(1_000_000, 0.01)
    bits = blocks * bloom.BLOCK_BITS
    assert bits >= 1_000_000 * 9.585
    assert 6 <= hashes <= 8


def test_store_round_trip_skips_incomplete_versions(spark, scratch_dir):
    store = bloom.FilterStore(f"{scratch_dir}/store")
    assert store.load(spark, "t") is None
    first = bloom.build(_keys(spark, KEYS), "k", "t", 4, 3)
    assert store.save(spark, first, "t") == 1
    second = bloom.add(first, _keys(spark, MORE), "k", "t")
    assert store.save(spark, second, "t") == 2
    assert spark_bits(store.load(spark, "t")) == spark_bits(second)
    assert spark_bits(store.load(spark, "t", 1)) == spark_bits(first)
    os.remove(f"{scratch_dir}/store/t/version=000002/_SUCCESS")
    assert store.versions(spark, "t") == [1]
    assert spark_bits(store.load(spark, "t")) == spark_bits(first)


def test_lossy_dedup_matches_a_row_by_row_loop(spark, scratch_dir):
    d = str(data_root() / "sf0.001")
    kept = filters.dedup_bloom(spark, d, f"{scratch_dir}/filters")
    start = bloom.named(spark.read.parquet(f"{d}/seen_filters.parquet"), "id")
    num_blocks, num_hashes = bloom.parameters(start)
    bits = spark_bits(start)
    expected = []
    valid = feed.FeedImport(spark.read.parquet(f"{d}/feed_lines.parquet"), None).valid
    for r in valid.dropDuplicates(feed.LINE_KEY).orderBy(*feed.ORDER).collect():
        mine = python_bits([r.id], num_blocks, num_hashes)
        if not mine <= bits:
            expected.append((r.id, r.file_name, r.line_no))
            bits |= mine
    got = sorted((r.ACT_ID, r.file_name, r.line_no) for r in kept.collect())
    assert got == sorted(expected)
    assert kept.exceptAll(feed.dedup_first_query(spark, d)).count() == 0
