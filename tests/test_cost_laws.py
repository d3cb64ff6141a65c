"""Conservation and accuracy laws of the cost and approximate jobs."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from frugal.plans import approx, costs, runlog


def _totals(df):
    r = df.agg(F.sum("cost_usd").alias("c"), F.sum("jobs" if "jobs" in df.columns else F.lit(1)).alias("j")).first()
    return r["c"], r["j"]


def test_reconcile_and_rollup_conserve_cost(spark, sf001):
    jc = costs.job_cost(spark, sf001)
    total = jc.agg(F.sum("cost_usd")).first()[0]
    jobs = jc.count()
    rec = runlog.cost_reconcile(spark, sf001).collect()
    assert math.isclose(sum(r["cost_usd"] for r in rec), total, rel_tol=1e-9)
    assert sum(r["jobs"] for r in rec) == jobs
    roll = costs.cost_rollup(spark, sf001).collect()
    for level in range(4):
        assert math.isclose(sum(r["cost_usd"] for r in roll if r["level"] == level), total, rel_tol=1e-9)
        assert sum(r["jobs"] for r in roll if r["level"] == level) == jobs


def test_quantiles_within_rank_bound(spark, sf001):
    jc = costs.job_cost(spark, sf001).where(F.col("cost_usd").isNotNull()).toPandas()
    for r in costs.approx_job_cost_quantiles(spark, sf001).collect():
        g = jc[jc.resource_type.isna()] if r["resource_type"] is None else jc[jc.resource_type == r["resource_type"]]
        vals = sorted(g.cost_usd)
        n = len(vals)
        assert r["jobs"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9


def test_approximate_distinct_and_heavy_hitters(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/ledger_entries.parquet")
    exact = raw.groupby(raw.booked_at.dt.date).account_code.nunique()
    for r in approx.approx_distinct_accounts_daily(spark, sf001).collect():
        assert abs(r["accounts_estimate"] - exact[r["booking_date"]]) <= 0.05 * exact[r["booking_date"]]
    counts = raw.account_code.value_counts()
    n = len(raw)
    got = {r["account_code"]: r["rows_estimate"] for r in approx.approx_heavy_accounts(spark, sf001).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_cost_per_row_adds_up_to_node_history(spark, sf001):
    hist = runlog.node_cost_history(spark, sf001).where(F.col("node_id").startswith("model.")
                                                        & (F.col("status") == "success"))
    expected = hist.agg(F.sum("cost_usd"), F.sum("hook_cost_usd"), F.count(F.lit(1))).first()
    got = runlog.model_cost_per_row(spark, sf001)
    totals = got.agg(F.sum("cost_usd"), F.sum("hook_cost_usd"), F.sum("runs")).first()
    assert math.isclose(totals[0], expected[0], rel_tol=1e-9) and math.isclose(totals[1], expected[1], abs_tol=1e-12)
    assert totals[2] == expected[2]
    for r in got.collect():
        if r["rows_affected"] > 0:
            assert math.isclose(r["usd_per_million_rows"],
                                (r["cost_usd"] + r["hook_cost_usd"]) / r["rows_affected"] * 1e6, rel_tol=1e-12)
