from __future__ import annotations

import csv

import pytest
from floorcost.sinks import KeyedTable, SnapshotTable

# Edge-case strings that CSV readers and writers tend to corrupt.
SPECIAL_STRINGS = [None, "", '""', '\\"', "a,b", "a\r\nb", " x ", "#x", *' "\\\r\n\0﻿']


def create_key_value_df(spark, **values):
    rows = [(None if key == "null" else key, value) for key, value in values.items()]
    return spark.createDataFrame(rows, "key string, value int").coalesce(1)


def content(table) -> dict:
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_interrupted_write_preserves_previous_snapshot(
    spark, tmp_path, stop_before_commit
):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_key_value_df(spark, a=1))
    stop_before_commit(lambda _: True)
    with pytest.raises(InterruptedError):
        table.replace(create_key_value_df(spark, b=2))
    assert content(table) == {"a": 1}
    table.replace(create_key_value_df(spark, c=3))
    assert content(SnapshotTable(spark, str(tmp_path))) == {"c": 3}
    assert [version_dir[-1] for version_dir in table.versions.superseded()] == [
        "1",
        "2",
    ]


@pytest.mark.parametrize("compact_after", [2, 24])
def test_upsert_with_and_without_compaction(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
    table.upsert(create_key_value_df(spark, a=1, b=1, null=1))
    upserted_df = table.upsert(
        create_key_value_df(spark, b=2, c=2, null=2),
        remove=create_key_value_df(spark, a=0, b=0),
    )
    assert content(table) == dict(upserted_df.collect()) == {"b": 2, "c": 2, None: 2}
    table.upsert(
        create_key_value_df(spark, a=3, b=None),
        remove=create_key_value_df(spark, null=0),
    )
    table.upsert(
        create_key_value_df(spark), remove=create_key_value_df(spark, c=0, unknown=0)
    )
    assert content(KeyedTable(spark, str(tmp_path), ["key"])) == {"a": 3, "b": None}
    assert bool(table.superseded()) == (compact_after == 2)
    table.expose("keyed")
    assert dict(spark.table("keyed").collect()) == {"a": 3, "b": None}


def test_upsert_reads_writes_and_compacts_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=1)
    values = {f"k{i}": i for i in range(200)}
    table.replace(create_key_value_df(spark, **values))
    assert len(table.read().inputFiles()) == 16
    assert (
        len(
            table.read(only=create_key_value_df(spark, k7=0).select("key")).inputFiles()
        )
        == 1
    )
    table.upsert(create_key_value_df(spark, k7=-1))
    assert len(list(tmp_path.rglob("*.parquet"))) == 16 + 2
    assert content(table) == values | {"k7": -1}
