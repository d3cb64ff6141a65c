"""The daily build: what it runs, and what contracts keep out of its tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from frugal.plans.build import daily_build
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable


def test_rows_that_break_a_contract_stay_out(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "contract_columns.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    # Made-up contracts: no credit limit is high enough, so that only accounts without one pass, and no amount either.
    rules = spark.read.parquet(f"{sf0001}/contract_columns.parquet")
    is_ledger = F.col("node_id").endswith("fct_ledger_entries")
    rules.withColumn("min_value", F.when(F.col("column_name").isin("credit_limit", "amount"), 1e15)) \
        .withColumn("accepted_values", F.when(~is_ledger, F.col("accepted_values"))) \
        .withColumn("not_null", F.col("not_null") & ~is_ledger).write.parquet(f"{tmp_path}/contract_columns.parquet")
    folder = fresh_path(spark, "build_test")
    # the run at 06:00 that first sees the last delivery, so that both models have new rows
    delivered = spark.read.parquet(f"{sf0001}/ledger_entries.parquet").agg(F.max("delivered_at")).first()[0]
    run_date = (delivered + dt.timedelta(hours=18)).date()
    nodes = {r["node_id"]: r for r in daily_build(spark, str(tmp_path), str(run_date), folder=folder).collect()}
    accepted = ParquetTable(spark, f"{folder}/accounts/dim_accounts").read()
    assert nodes["model.finance.dim_accounts"]["status"] == "success" and not accepted.isEmpty()
    assert accepted.where("credit_limit is not null").isEmpty()
    assert not ParquetTable(spark, f"{folder}/accounts/quarantine").read().isEmpty()
    fact = ParquetTable(spark, f"{folder}/fct_ledger_entries").read()
    assert nodes["model.finance.fct_ledger_entries"]["status"] == "error"
    assert fact.agg(F.max("written_at")).first()[0].date() < run_date
    assert {n for n in nodes if n.startswith("seed.")} == {
        f"seed.finance.{f}" for f in ("currency_rates", "country_regions", "country_regions_v2", "segment_labels")}
    tests = {r["status"] for n, r in nodes.items() if n.startswith("test.")}
    assert tests and tests <= {"pass", "fail"}
    assert all(spark.sparkContext.getLocalProperty(k) is None for k in ("app", "model_name", "run_id"))
