"""Where cost comes from: lasting shifts of a model's cost per run, and the work behind jobs without labels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frugal.functions.timeparts import epoch
from frugal.plans import costs, runlog
from frugal.sources import event_log as E
from frugal.sources.raw import read_raw

SHORTEST = 3
BUCKET_SECONDS = 900


def level_starts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the levels of a series start.

    The series is split so that the squared differences from each part's mean, and a penalty for every part after the
    first, are least in total.  Prefix sums give a part's differences at once, so all last parts that end at a value
    are weighed together.  Of equal totals the one with the fewest parts counts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    tie = 1e-9 * np.sum(values ** 2)
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred ** 2))
    total, parts, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    total[0] = -penalty
    for stop in range(shortest, n + 1):
        start = np.arange(stop - shortest + 1)
        costs_ = total[start] + penalty + squares[stop] - squares[start] - (sums[stop] - sums[start]) ** 2 / (stop - start)
        near = np.flatnonzero(costs_ <= costs_.min() + tie)
        last[stop] = near[np.argmin(parts[near])]
        total[stop], parts[stop] = costs_[last[stop]], parts[last[stop]] + 1
    starts, stop = [], n
    while stop:
        stop = int(last[stop])
        starts.append(stop)
    return starts[::-1]


def _levels(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(["first_run_at", "run_id"], ignore_index=True)
    starts = level_starts(series["cost_usd"].to_numpy())
    parts = np.split(series["cost_usd"].to_numpy(), starts[1:])
    out = series.loc[starts, ["env", "model_name", "run_id", "first_run_at"]]
    return out.assign(segment_no=range(1, len(starts) + 1), runs=[len(p) for p in parts], mean_cost_usd=[p.mean() for p in parts])


def cost_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The lasting levels of each model's cost per run, and by how much each differs from the one before.

    One task splits the series of one model in one environment, which has a number for each run.
    """
    jobs = costs.job_cost(spark, root).where("resource_type = 'model' and model_name is not null and run_id is not null")
    runs = jobs.groupBy("env", "model_name", "run_id").agg(
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd"), F.min("submitted_at").alias("first_run_at"))
    levels = runs.groupBy("env", "model_name").applyInPandas(
        _levels, "env string, model_name string, run_id string, first_run_at timestamp_ntz, segment_no int, runs bigint, mean_cost_usd double")
    before = F.lag("mean_cost_usd").over(Window.partitionBy("env", "model_name").orderBy("segment_no"))
    return levels.select("env", "model_name", "segment_no", F.col("run_id").alias("first_run_id"), "first_run_at", "runs",
                         "mean_cost_usd", (F.col("mean_cost_usd") - before).alias("change_usd"))


def overlaps(jobs: DataFrame, runs: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Pairs of ``jobs`` and ``runs`` of one ``log`` that were under way at the same time, with ``overlap_seconds``.

    Both have ``start_us`` and ``stop_us``.  A job with a ``run_id`` meets only that run's nodes.  Rows meet in
    stretches of time of ``bucket_seconds``; a pair counts in the first stretch that both are in.
    """
    def spread(df: DataFrame, name: str) -> DataFrame:
        first, last = (F.floor(F.col(c) / (bucket_seconds * 1_000_000)) for c in ("start_us", "stop_us"))
        return df.where("stop_us > start_us").withColumn("first", first).select(
            "log", F.explode(F.sequence(first, last)).alias("bucket"), F.struct("*").alias(name))

    shared = F.least("j.stop_us", "r.stop_us") - F.greatest("j.start_us", "r.start_us")
    return spread(jobs, "j").join(spread(runs, "r"), ["log", "bucket"]).where(
        (F.col("bucket") == F.greatest("j.first", "r.first")) & (shared > 0)
        & (F.col("j.run_id").isNull() | (F.col("j.run_id") == F.col("r.run_id")))).select(
        "j.app_id", "j.job_id", F.col("r.run_id").alias("node_run_id"), "r.node_id", (shared / 1e6).alias("overlap_seconds"))


def unlabelled_job_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The cost of jobs that miss labels, shared among the node runs under way at the same time."""
    def micros(name: str) -> F.Column:
        return F.timestamp_diff("MICROSECOND", epoch(), F.col(name))

    def unlabelled(log: str) -> DataFrame:
        priced = costs.priced_jobs(spark, root, E.jobs(costs.events(spark, root, log)))
        return priced.where("run_id is null or resource_type is null or model_name is null").select(
            F.lit(log).alias("log"), "app_id", "job_id", "run_id", "cost_usd", micros("submitted_at").alias("start_us"),
            micros("completed_at").alias("stop_us"))

    latest = read_raw(spark, root, "build_run_log").groupBy("run_id", "node_id").agg(
        F.max_by(F.struct("started_at", "completed_at"), "log_id").alias("t")).select("run_id", "node_id", "t.*")
    logged = [runlog.logged_node_runs(spark, root).withColumn("log", F.lit("listener_lines")), latest.withColumn("log", F.lit("build_event_lines"))]
    first, second = (df.select("log", "run_id", "node_id", micros("started_at").alias("start_us"), micros("completed_at").alias("stop_us"))
                     for df in logged)
    jobs = unlabelled("listener_lines").unionByName(unlabelled("build_event_lines"))
    pairs = overlaps(jobs, first.unionByName(second))
    together = F.sum("overlap_seconds").over(Window.partitionBy("app_id", "job_id"))
    shares = pairs.withColumn("share", F.col("overlap_seconds") / together)
    return jobs.select("app_id", "job_id", "run_id", "cost_usd").join(shares, ["app_id", "job_id"], "left").select(
        "app_id", "job_id", F.coalesce("node_run_id", "run_id").alias("run_id"), "node_id",
        F.coalesce("overlap_seconds", F.lit(0.0)).alias("overlap_seconds"),
        (F.col("cost_usd") * F.coalesce("share", F.lit(1.0))).alias("cost_usd"))
