"""Merging the activity tables of several instances."""

from __future__ import annotations

import pytest

from conftest import data_root
from lading.plans.commands import CommandImport, import_announced_files
from lading.plans.instances import merge_node_tables, merge_tables
from lading.sinks.tables import keyed_append
from lading.sources.tables import read_table


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_merge_equals_separate_imports(spark, size, scratch_dir):
    data_dir = str(data_root() / size)
    events, landed = read_table(spark, data_dir, "upload_events"), read_table(spark, data_dir, "landed_files")
    held: dict[int, list] = {}
    for part in [r[0] for r in events.select("msg_partition").distinct().collect()]:
        for row in CommandImport(events.where(events.msg_partition == part), landed, None).activities.collect():
            held.setdefault(row.ACT_ID, []).append((part, row.USER_NAME, row.START_TIME))
    current = {r.ACT_ID for r in read_table(spark, data_dir, "activities_current").collect()}
    want = [(i, *min(rows)[1:], len(rows), len({r[1:] for r in rows}) > 1) for i, rows in held.items() if i not in current]
    merged = merge_node_tables(spark, data_dir, scratch_dir)
    assert sorted(map(tuple, merged.collect())) == sorted(want) != []
    assert {w[0] for w in want} == {r.ACT_ID for r in import_announced_files(spark, data_dir).collect()}
    assert keyed_append(spark, merged.select("ACT_ID", "USER_NAME", "START_TIME"), f"{scratch_dir}/activities") == 0


def test_conflicts_between_instances(spark):
    # Made-up rows; a null equals only a null.
    rows = [(1, "a", "t", 2), (1, "a", "t", 5), (2, "b", "t", 5), (2, "a", "u", 3), (3, None, "t", 1), (3, "a", "t", 2), (4, None, "t", 1),
            (4, None, "t", 9)]
    tables = spark.createDataFrame(rows, "ACT_ID bigint, USER_NAME string, START_TIME string, instance int")
    assert sorted(map(tuple, merge_tables(tables).collect())) == [
        (1, "a", "t", 2, False), (2, "a", "u", 2, True), (3, None, "t", 2, True), (4, None, "t", 2, False)]
