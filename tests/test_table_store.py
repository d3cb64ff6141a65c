"""The staged Parquet table: staged overwrites, partition-level replaces, appends, never deleting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable


def test_failed_write_leaves_previous_version(spark):
    table = ParquetTable(spark, fresh_path(spark, "store_failed"))
    table.overwrite(spark.range(3).withColumnRenamed("id", "k"))
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
                                .alias("k"))
    with pytest.raises(Exception):
        table.overwrite(bad)
    reread = ParquetTable(spark, table.path)
    assert sorted(r["k"] for r in reread.read().collect()) == [0, 1, 2]


def test_replace_partitions_keeps_untouched_folders_and_drops_emptied(spark):
    table = ParquetTable(spark, fresh_path(spark, "store_parts"), partition_col="p")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "v int, p string")
    table.overwrite(df)
    dirs_before = {d["value"]: d["dir"] for d in table.manifest()["dirs"]}
    table.replace_partitions(spark.createDataFrame([(20, "b")], "v int, p string"), dropped={"c"})
    dirs_after = {d["value"]: d["dir"] for d in table.manifest()["dirs"]}
    assert dirs_after["a"] == dirs_before["a"]
    assert dirs_after["b"] != dirs_before["b"]
    assert "c" not in dirs_after
    assert sorted((r["v"], r["p"]) for r in table.read().collect()) == [(1, "a"), (20, "b")]


def test_append_and_properties_survive_reopening(spark):
    path = fresh_path(spark, "store_append")
    table = ParquetTable(spark, path)
    table.overwrite(spark.createDataFrame([(1,)], "v int"), props={"last_run": "r1"})
    table.append(spark.createDataFrame([(2,)], "v int"))
    again = ParquetTable(spark, path)
    assert again.props()["last_run"] == "r1"
    assert sorted(r["v"] for r in again.read().collect()) == [1, 2]
    with pytest.raises(ValueError):
        again.append(spark.createDataFrame([("x",)], "v string"))


def test_partition_values_with_special_characters(spark):
    table = ParquetTable(spark, fresh_path(spark, "store_escaped"), partition_col="p")
    values = ["2024-03-26 06:00:00", "a/b", "100%", None]
    table.overwrite(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "v int, p string"))
    assert sorted(table.partition_values(), key=str) == sorted(values, key=str)
    assert sorted((r["v"], r["p"]) for r in table.read().collect()) == [(i, v) for i, v in enumerate(values)]
    table.replace_partitions(spark.createDataFrame([(9, "a/b")], "v int, p string"), dropped={"100%"})
    assert sorted((r["v"], r["p"]) for r in table.read().collect()) == [(0, values[0]), (3, None), (9, "a/b")]


def test_replaced_partitions_without_rows_are_dropped(spark):
    table = ParquetTable(spark, fresh_path(spark, "store_replaced_empty"), partition_col="p")
    table.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"))
    # Both partitions are rewritten in full; "a" ends up without rows and disappears.
    table.replace_partitions(spark.createDataFrame([(3, "b")], "v int, p string"), replaced_if_empty={"a", "b"})
    assert sorted(table.partition_values()) == ["b"]
    assert [(r["v"], r["p"]) for r in table.read().collect()] == [(3, "b")]
