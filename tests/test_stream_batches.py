"""Micro-batch functions of the streams: a replayed epoch changes nothing, arrival order does not matter."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable
from frugal.streaming import job_feed, ledger_upsert, upload_append, windowed_volume
from tests.helpers import gathered

LEDGER = ("entry_id bigint, batch_id bigint, delivered_at string, account_code string, booked_at string, "
          "entry_type string, amount decimal(18,2), currency string, status string, memo string")


def _ledger(spark, rows):
    df = spark.createDataFrame(rows, LEDGER)
    return df.withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz")) \
        .withColumn("booked_at", F.col("booked_at").cast("timestamp_ntz"))


def test_ledger_upsert_replay_and_order(spark):
    from decimal import Decimal as D
    fact = ParquetTable(spark, fresh_path(spark, "stream_fact"), partition_col=ledger_upsert.MONTH)
    newer = _ledger(spark, [(1, 2, "2024-03-05 10:00:00", "A", "2024-03-04 00:00:00", "fee", D("2.00"), "EUR", "posted", None)])
    older = _ledger(spark, [(1, 1, "2024-03-02 10:00:00", "A", "2024-02-28 00:00:00", "fee", D("1.00"), "EUR", "pending", None),
                            (2, 1, "2024-03-02 10:00:00", "B", "2024-03-01 00:00:00", "fee", D("5.00"), "EUR", "posted", None)])
    ledger_upsert.upsert_batch(fact, newer, 0)
    ledger_upsert.upsert_batch(fact, older, 1)
    ledger_upsert.upsert_batch(fact, older, 1)  # the same epoch again, as after a restart
    got = {r["entry_id"]: (r["amount"], r["versions"], r[ledger_upsert.MONTH]) for r in fact.read().collect()}
    assert got == {1: (D("2.00"), 2, "2024-03"), 2: (D("5.00"), 1, "2024-03")}
    assert "2024-02" not in fact.partition_values()


def test_ledger_upsert_shuffles_the_fact_only_to_match_entries(spark, monkeypatch):
    from decimal import Decimal as D
    fact = ParquetTable(spark, fresh_path(spark, "stream_fact_once"), partition_col=ledger_upsert.MONTH)
    entry = lambda key, batch, amount, memo: (key, batch, f"2024-03-0{batch} 10:00:00", "A", "2024-02-28 00:00:00", "fee", amount, "EUR", "posted", memo)
    ledger_upsert.upsert_batch(fact, _ledger(spark, [entry(1, 1, D("1.00"), "m"), entry(2, 1, D("5.00"), None)]), 0)
    calls = gathered(spark, monkeypatch)
    ledger_upsert.upsert_batch(fact, _ledger(spark, [entry(1, 2, None, None), entry(3, 2, D("7.00"), "n")]), 1)
    assert not calls
    got = {r["entry_id"]: (r["amount"], r["memo"], r["batch_id"], r["versions"]) for r in fact.read().collect()}
    assert got == {1: (None, None, 2, 2), 2: (D("5.00"), None, 1, 1), 3: (D("7.00"), "n", 2, 1)}


def test_job_feed_replayed_epoch_is_not_double_counted(spark):
    # Made-up event-log lines for the test; the task arrives before the start of its job.
    task = json.dumps({"Event": "SparkListenerTaskEnd", "Stage ID": 3, "Task Info": {"Task ID": 1, "Attempt": 0},
                       "Task Metrics": {"Executor Run Time": 7, "Input Metrics": {"Bytes Read": 11}}})
    start = json.dumps({"Event": "SparkListenerJobStart", "Job ID": 0, "Submission Time": 0, "Stage IDs": [3],
                        "Properties": {"model_name": "m"}})
    schema = "app_id string, line_no bigint, line string"
    state = job_feed.FeedState(spark, fresh_path(spark, "feed_state"))
    feed = ParquetTable(spark, fresh_path(spark, "feed"), partition_col="app_id")
    job_feed.feed_batch(state, feed, spark.createDataFrame([("app", 2, task)], schema), 0)
    job_feed.feed_batch(state, feed, spark.createDataFrame([("app", 1, start)], schema), 1)
    job_feed.feed_batch(state, feed, spark.createDataFrame([("app", 1, start)], schema), 1)
    rows = feed.read().collect()
    assert [(r["job_id"], r["tasks"], r["bytes_read"], r["executor_ms"], r["model_name"]) for r in rows] == \
        [(0, 1, 11, 7, "m")]


def test_windowed_volume_replayed_epoch_is_not_double_counted(spark):
    from decimal import Decimal as D
    windows = windowed_volume.Volume(spark, fresh_path(spark, "volume"))
    first = _ledger(spark, [(1, 1, "2024-03-05 10:00:00", "A", "2024-03-05 09:10:00", "fee", D("1.00"), "EUR", "posted", None)])
    late = _ledger(spark, [(2, 2, "2024-03-08 10:00:00", "A", "2024-03-03 09:05:00", "fee", D("4.00"), "EUR", "posted", None),
                           (3, 2, "2024-03-08 10:00:00", "A", "2024-03-05 09:20:00", "fee", D("2.00"), "EUR", "posted", None)])
    windowed_volume.volume_batch(windows, first, 0)
    windowed_volume.volume_batch(windows, late, 1)
    windowed_volume.volume_batch(windows, late, 1)
    got = {str(r["window_start"]): (r["rows"], r["amount"], r["late_rows"]) for r in windows.read().collect()}
    assert got == {"2024-03-05 09:00:00": (2, D("3.00"), 0), "2024-03-03 09:00:00": (0, D("0.00"), 1)}


def test_a_window_is_final_once_the_watermark_passes_its_end_and_then_stays(spark):
    from decimal import Decimal as D
    volume = windowed_volume.Volume(spark, fresh_path(spark, "volume_final"))
    final = lambda: {str(r["window_start"]): r["rows"] for r in volume.final.read().collect()}
    for epoch, booked in enumerate(["2024-03-05 09:10:00", "2024-03-07 09:59:59", "2024-03-07 10:00:00", "2024-03-05 09:30:00"]):
        row = (epoch, 1, "2024-03-10 10:00:00", "A", booked, "fee", D("1.00"), "EUR", "posted", None)
        windowed_volume.volume_batch(volume, _ledger(spark, [row]), epoch)
        assert final() == ({} if epoch < 2 else {"2024-03-05 09:00:00": 1})
    got = {str(r["window_start"]): (r["rows"], r["late_rows"]) for r in volume.read().collect()}
    assert got == {"2024-03-05 09:00:00": (1, 1), "2024-03-07 09:00:00": (1, 0), "2024-03-07 10:00:00": (1, 0)}


def test_volume_windows_do_not_depend_on_the_session_time_zone(spark):
    from decimal import Decimal as D
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # has no 02:30 on that day
    try:
        windows = windowed_volume.Volume(spark, fresh_path(spark, "volume_zone"))
        row = (1, 1, "2024-03-10 10:00:00", "A", "2024-03-10 02:30:00", "fee", D("1.00"), "EUR", "posted", None)
        windowed_volume.volume_batch(windows, _ledger(spark, [row]), 0)
        assert [str(r["window_start"]) for r in windows.read().collect()] == ["2024-03-10 02:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rejected_uploads_survive_a_stop_before_the_batch_is_done(spark, monkeypatch):
    # A made-up upload that is cut short, and a stop while the batch is being marked as done.
    tables = [ParquetTable(spark, fresh_path(spark, name)) for name in ("applied", "node_runs", "rejects")]
    batch = spark.createDataFrame([(1, "r", "{cut", "2024-03-01 00:00:00")], "upload_id bigint, run_id string, payload string, t string") \
        .select("upload_id", "run_id", F.col("t").cast("timestamp_ntz").alias("uploaded_at"), "payload")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables[0], "overwrite", stop)
        try:
            upload_append.upload_batch(*tables, batch, 0)
        except KeyboardInterrupt:
            pass
    upload_append.upload_batch(*tables, batch, 0)
    assert [r["upload_id"] for r in tables[2].read().collect()] == [1]


def test_job_feed_forgets_an_application_some_batches_after_its_end(spark):
    # Made-up event-log lines for the test.
    def job(job_id):
        return json.dumps({"Event": "SparkListenerJobStart", "Job ID": job_id, "Submission Time": 0, "Stage IDs": [job_id],
                           "Properties": {"model_name": "m"}})

    end = json.dumps({"Event": "SparkListenerApplicationEnd", "Timestamp": 5})
    batches = [[("a", 2, end), ("b", 1, job(0))], [("a", 1, job(0))], [("b", 2, job(1))], [("a", 3, job(7)), ("b", 3, job(2))]]
    state = job_feed.FeedState(spark, fresh_path(spark, "ending_state"))
    feed = ParquetTable(spark, fresh_path(spark, "ending_feed"), partition_col="app_id")
    held = []
    for epoch, lines in enumerate(batches):
        batch = spark.createDataFrame(lines, "app_id string, line_no bigint, line string")
        job_feed.feed_batch(state, feed, batch, epoch, keep_batches=2)
        held.append(sorted({r["app_id"] for r in state.starts.read().collect()}))
    assert held == [["b"], ["a", "b"], ["b"], ["b"]]
    assert sorted((r["app_id"], r["job_id"]) for r in feed.read().collect()) == [("a", 0), ("b", 0), ("b", 1), ("b", 2)]


def test_deliveries_taken_at_once_count_as_one_by_one(spark):
    from decimal import Decimal as D
    booked = ["2024-03-05 09:10:00", "2024-03-08 10:00:00", "2024-03-05 09:20:00", "2024-03-07 10:00:00"]
    rows = [(i, i, f"2024-03-10 10:00:0{i}", "A", at, "fee", D("1.00"), "EUR", "posted", None) for i, at in enumerate(booked)]
    volume = windowed_volume.Volume(spark, fresh_path(spark, "volume_at_once"))
    windowed_volume.volume_batch(volume, _ledger(spark, rows), 0)
    got = {str(r["window_start"]): (r["rows"], r["late_rows"]) for r in volume.read().collect()}
    assert got == {"2024-03-05 09:00:00": (1, 1), "2024-03-08 10:00:00": (1, 0), "2024-03-07 10:00:00": (1, 0)}


def test_a_better_upload_replaces_the_rows_of_a_run_and_a_worse_one_does_not(spark):
    # Made-up run results for the test.
    def upload(upload_id, run, *nodes):
        return upload_id, run, json.dumps({"results": [{"unique_id": f"model.p.{n}", "status": "success"} for n in nodes]})

    applied, node_runs, rejects = (ParquetTable(spark, fresh_path(spark, name)) for name in ("applied", "node_runs", "rejects"))
    batches = [[upload(2, "r", "a"), upload(1, "s", "x")], [upload(1, "r", "b"), upload(4, "t", "y")], [upload(3, "r", "c", "d")]]
    for epoch, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "upload_id bigint, run_id string, payload string") \
            .withColumn("uploaded_at", F.lit("2024-03-01 00:00:00").cast("timestamp_ntz"))
        for _ in range(2):  # the second time as after a restart
            upload_append.upload_batch(applied, node_runs, rejects, batch, epoch)
    assert len(node_runs.data_dirs()) == 3
    got = upload_append.current_node_runs(applied, node_runs)
    assert sorted((r["run_id"], r["node_name"]) for r in got.collect()) == [("r", "c"), ("r", "d"), ("s", "x"), ("t", "y")]


def test_job_feed_writes_no_folder_for_each_application(spark):
    # Made-up event-log lines for the test.
    lines = [(f"app{i}", n, json.dumps({"Event": "SparkListenerJobStart", "Job ID": n, "Submission Time": 0, "Stage IDs": [n],
                                        "Properties": {}})) for i in range(5) for n in (0, 1)]
    state = job_feed.FeedState(spark, fresh_path(spark, "many_state"))
    feed = ParquetTable(spark, fresh_path(spark, "many_feed"))
    for epoch in (0, 1):
        batch = spark.createDataFrame(lines[epoch::2], "app_id string, line_no bigint, line string")
        job_feed.feed_batch(state, feed, batch, epoch)
    assert len(state.starts.data_dirs()) == 2 and len(feed.data_dirs()) == 1
    assert sorted((r["app_id"], r["job_id"]) for r in feed.read().collect()) == [(f"app{i}", n) for i in range(5) for n in (0, 1)]
