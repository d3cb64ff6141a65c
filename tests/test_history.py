"""SCD2 snapshots: replay equals the one-pass history; replays are no-ops; early changes are rejected."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frugal.operators.snapshot import history_from_runs, snapshot_run

SCHEMA = "k string, v string"
HSCHEMA = "k string, valid_from timestamp_ntz, valid_to timestamp_ntz, v string"
RUNS = [("2024-01-01 06:00:00", [("a", "1"), ("b", "1"), ("c", "1")]),
        ("2024-02-01 06:00:00", [("a", "2"), ("b", "1"), ("d", "1")]),   # c disappears, d is new
        ("2024-03-01 06:00:00", [("a", "1"), ("b", None)])]              # a reverts, b to null


def _replay(spark):
    h = spark.createDataFrame([], HSCHEMA)
    for as_of, rows in RUNS:
        h = snapshot_run(h, spark.createDataFrame(rows, SCHEMA), ["k"], ["v"], as_of)
        h = spark.createDataFrame(h.collect(), HSCHEMA)
    return h


def test_replay_equals_one_pass_and_intervals_do_not_overlap(spark):
    h = _replay(spark)
    rows = [(k, v, as_of) for as_of, rs in RUNS for k, v in rs]
    one = history_from_runs(spark.createDataFrame(rows, "k string, v string, as_of string")
                            .withColumn("as_of", F.col("as_of").cast("timestamp_ntz")), ["k"], ["v"], "as_of")
    assert h.exceptAll(one.select(*h.columns)).count() == 0 and one.select(*h.columns).exceptAll(h).count() == 0
    got = {(r["k"], str(r["valid_from"]), str(r["valid_to"]) if r["valid_to"] else None, r["v"]) for r in h.collect()}
    assert ("a", "2024-02-01 06:00:00", "2024-03-01 06:00:00", "2") in got
    assert ("c", "2024-01-01 06:00:00", None, "1") in got
    assert ("b", "2024-03-01 06:00:00", None, None) in got
    assert h.groupBy("k").agg(F.count_if(F.col("valid_to").isNull()).alias("open")).where("open > 1").count() == 0


def test_replaying_a_run_is_a_no_op_and_early_change_is_rejected(spark):
    h = _replay(spark)
    as_of, rows = RUNS[-1]
    again = snapshot_run(h, spark.createDataFrame(rows, SCHEMA), ["k"], ["v"], as_of)
    assert again.exceptAll(h).count() == 0 and h.exceptAll(again).count() == 0
    with pytest.raises(Exception):
        snapshot_run(h, spark.createDataFrame([("a", "9")], SCHEMA), ["k"], ["v"], "2024-02-15 06:00:00").collect()
