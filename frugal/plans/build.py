"""The daily build: every step of one day's run, with every Spark job labelled.

Labels ``app``, ``project``, ``env``, ``resource_type``, ``model_name`` and ``run_id`` are set as local
properties around each step, so they appear in the engine's event log on every job the step issues;
post-hook jobs carry ``resource_type='hook'`` and their parent's ``model_name``.  The cost jobs read
those labels back from the event log.  Jobs that belong to no node carry ``resource_type='operation'``.  At
the end, the run's results are uploaded to the run log.

New rows are checked against their model's contract before anything is written.  Account rows that break it go to a
quarantine and their accounts keep the last accepted values; a ledger row that breaks it fails its node, and the
table stays as it was.
"""

from __future__ import annotations

import contextlib
import json
import time
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frugal.operators import quality as Q
from frugal.operators.incremental import self_repair_run
from frugal.operators.run_log import RunLog
from frugal.operators.snapshot import OPEN_PARTITION, history_from_runs, snapshot_into
from frugal.plans import accounts as A
from frugal.plans import history as H
from frugal.plans import ledger_runs as LR
from frugal.plans.quality import DIM_NODE, FACT_NODE, declared_tests, stored_failures, summarised
from frugal.plans.ledger import BOOKING_MONTH
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable
from frugal.sources.raw import LEDGER_COMPARED, LEDGER_KEY, read_raw
from frugal.sources import csv_text

LABEL_KEYS = ("app", "project", "env", "resource_type", "model_name", "run_id")


@contextlib.contextmanager
def job_labels(spark: SparkSession, **labels):
    """Stamp every job issued inside the block with the given labels (restored afterwards)."""
    sc = spark.sparkContext
    before = {k: sc.getLocalProperty(k) for k in labels}
    for k, v in labels.items():
        sc.setLocalProperty(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            sc.setLocalProperty(k, v)


def daily_build(spark: SparkSession, root: str, run_date: str | None = None, env: str = "prod",
                project: str = "finance", log_enabled: bool = True, folder: str | None = None) -> DataFrame:
    """Run one day's build in ``folder`` (default: a new one) and return its uploaded node results.

    State tables start from a rebuild of everything before ``run_date`` (default: the last extract date),
    then the day's incremental steps run: reference loads, the change-aware account merge, the snapshot,
    the self-repairing ledger fact, post-hooks and the data tests of the catalog.
    """
    run_id = str(uuid.uuid4())
    with job_labels(spark, app="frugal_build", project=project, env=env, resource_type="operation",
                    model_name="daily_build", run_id=run_id):
        return _build(spark, root, run_id, run_date, env, log_enabled, folder or fresh_path(spark, "daily_build"))


def _build(spark: SparkSession, root: str, run_id: str, run_date: str | None, env: str, log_enabled: bool,
           base: str) -> DataFrame:
    extracts = read_raw(spark, root, "account_extracts")
    if run_date is None:
        run_date = extracts.agg(F.date_format(F.max("extract_date"), "yyyy-MM-dd")).collect()[0][0]
    run_ts = f"{run_date} 06:00:00"
    results: list[dict] = []

    def step(node_id: str, resource_type: str, fn):
        name = node_id.split(".")[-1]
        started = time.time()
        status, rows, failures, message = "success" if resource_type != "test" else "pass", None, None, None
        with job_labels(spark, resource_type=resource_type, model_name=name):
            try:
                out = fn()
                if resource_type == "test":
                    failures = int(out)
                    status = "pass" if failures == 0 else "fail"
                else:
                    rows = None if out is None else int(out)
            except Exception as exc:  # a failed node is recorded, the build goes on
                status, message = "error", str(exc)
        done = time.time()
        results.append({"unique_id": node_id, "status": status, "execution_time": round(done - started, 3),
                        "started_at": _iso(started), "completed_at": _iso(done), "rows_affected": rows,
                        "failures": failures, "message": message})

    def hook(parent: str, fn):
        if results[-1]["status"] == "success":  # hooks follow their model, if it was built
            with job_labels(spark, resource_type="hook", model_name=parent):
                fn()

    def contract(node: str):
        return Q.load_contract(read_raw(spark, root, "contract_columns"), node)

    clean_before = A.ingest_accounts(extracts.where(F.col("extract_date") < F.lit(run_date).cast("date")))
    today = A.ingest_accounts(extracts.where(F.col("extract_date") == F.lit(run_date).cast("date"))) \
        .select(*A.ACCOUNT_COLUMNS)
    accounts = A.GatedAccounts.at(spark, f"{base}/accounts")
    snap = H.snapshot_table(spark, f"{base}/snap_accounts")
    fact = ParquetTable(spark, f"{base}/fct_ledger_entries", partition_col=BOOKING_MONTH)
    lines = read_raw(spark, root, "csv_lines")

    def load_file(file: csv_text.CsvFile):
        table = ParquetTable(spark, f"{base}/{_stem(file)}")
        table.overwrite(csv_text.load_rows(lines, file).drop("file_name"))
        return table.read().count()

    def merge_dim():
        rules = Q.failed_rules([c for c in contract(DIM_NODE) if c.column_name != "updated_at"])
        accounts.accepted.overwrite(A.rebuild_dim_accounts(clean_before.where(F.size(rules) == 0), when_changed=True))
        accounts.merge(today, contract(DIM_NODE), run_ts)
        return dim().count()

    def dim():
        return accounts.read().select(*A.DIM_COLUMNS)

    def snapshot():
        rows = clean_before.select(*A.ACCOUNT_COLUMNS, F.make_timestamp_ntz(
            F.year("extract_date"), F.month("extract_date"), F.dayofmonth("extract_date"),
            F.lit(6), F.lit(0), F.lit(0)).alias("as_of"))
        rebuilt = history_from_runs(rows, [A.ACCOUNT_KEY], A.ACCOUNT_VALUE_COLUMNS, "as_of") \
            .select(*H.HISTORY_COLUMNS)
        snap.overwrite(rebuilt.withColumn(OPEN_PARTITION, F.col("valid_to").isNull()))
        snapshot_into(snap, today, [A.ACCOUNT_KEY], A.ACCOUNT_VALUE_COLUMNS, run_ts, H.HISTORY_COLUMNS)
        return snap.read().count()

    def repair_fact():
        raw = read_raw(spark, root, "ledger_entries")
        prev = f"{_previous_day(run_date)} 06:00:00"
        repair = partial(self_repair_run, fact, key=LEDGER_KEY, time_col="booked_at", lookback="3 DAYS", compare=LEDGER_COMPARED,
                         audit_col="written_at", partition_col=BOOKING_MONTH, partition_of=F.date_format("booked_at", "yyyy-MM"))
        before = LR.latest_before(raw, prev)
        repair(before, run_ts=prev)

        def checked(rows: DataFrame) -> DataFrame:
            """The rows that this run may write, stored, so that they are checked and merged from one computation."""
            delta = ParquetTable(spark, f"{base}/fct_ledger_entries_delta")
            delta.overwrite(rows)
            return Q.require_contract(delta.read(), contract(FACT_NODE))

        new = raw.where(F.col("delivered_at") >= F.lit(prev).cast("timestamp_ntz"))
        repair(LR.latest_before(new, run_ts), delivered_before=before, run_ts=run_ts, check=checked)
        return fact.read().count()

    def data_test(test: tuple[str, str, str, str]):
        models = {"dim_accounts": dim(), "fct_ledger_entries": fact.read()}
        return summarised(stored_failures(spark, root, models, [test]), [test]).first()["failures"]

    for file in csv_text.DECLARED_FILES:
        step(f"seed.finance.{_stem(file)}", "seed", lambda: load_file(file))
    step("model.finance.dim_accounts", "model", merge_dim)
    hook("dim_accounts", lambda: dim().agg(F.count(F.lit(1))).collect())
    step("snapshot.finance.snap_accounts", "snapshot", snapshot)
    step("model.finance.fct_ledger_entries", "model", repair_fact)
    hook("fct_ledger_entries", lambda: fact.read().groupBy(F.to_date("booked_at")).count().collect())
    for test in declared_tests(spark, root):
        step(f"test.finance.{test[0]}", "test", lambda: data_test(test))

    payload = json.dumps({"metadata": {"invocation_id": run_id, "generated_at": _iso(time.time()), "env": env,
                                       "command": "build"},
                          "elapsed_time": sum(r["execution_time"] for r in results), "results": results})
    uploads = spark.createDataFrame([(1, run_id, _now_ntz(), payload)],
                                    "upload_id bigint, run_id string, uploaded_at timestamp_ntz, payload string")
    log = RunLog(spark, f"{base}/metadata", enabled=log_enabled)
    log.bootstrap()
    log.append(uploads)
    return log.node_runs.read()


def _stem(file: csv_text.CsvFile) -> str:
    return file.name.removesuffix(".csv")


def _iso(ts: float) -> str:
    return time.strftime("%Y-%m-%dT%H:%M:%S", time.gmtime(ts)) + f".{int((ts % 1) * 1e6):06d}Z"


def _now_ntz():
    import datetime as dt
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _previous_day(d: str) -> str:
    import datetime as dt
    return (dt.date.fromisoformat(d) - dt.timedelta(days=1)).isoformat()


def daily_build_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily build for the last extract date; returns the node results it logged."""
    return daily_build(spark, root)
