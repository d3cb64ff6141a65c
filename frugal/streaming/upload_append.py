"""Append run metadata as result uploads stream in, exactly once per run and node.

For each run in a micro-batch the best valid upload (latest ``uploaded_at``, then greatest ``upload_id``) is
compared with the upload already applied for the run; only when it outranks it do its rows replace the run's, so a
repeated upload changes nothing and a later, better upload wins whatever the arrival order.  Rows are appended with
their upload, and those of the applied upload are current, so the work of a micro-batch does not grow with the number
of runs held.  Invalid uploads go to a rejects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frugal.operators.latest import latest_per_key
from frugal.sources import run_results as RR
from frugal.sources.parquet_table import ParquetTable
from frugal.streaming.runner import already_done


def current_node_runs(applied: ParquetTable, node_runs: ParquetTable) -> DataFrame:
    """The node runs of each run's applied upload."""
    if not node_runs.exists():  # no valid upload yet
        return RR.node_runs(RR.parsed_uploads(applied.read().withColumn("payload", F.lit(None).cast("string"))))
    return node_runs.read().join(applied.read().select("run_id", "upload_id"), ["run_id", "upload_id"]).select(*RR.NODE_RUN_COLUMNS)


def upload_batch(applied: ParquetTable, node_runs: ParquetTable, rejects: ParquetTable, batch: DataFrame,
                 epoch_id: int) -> None:
    if already_done(applied, epoch_id):
        return
    parsed = RR.parsed_uploads(batch.select("upload_id", "run_id", "uploaded_at", "payload"))
    bad = parsed.where(~F.col("valid")).select("upload_id", "run_id", "uploaded_at",
                                               F.length("payload").cast("bigint").alias("payload_chars"))
    # before the batch is marked as done, since a done batch is not repeated after a stop
    if rejects.exists():
        rejects.append(bad.join(rejects.read().select("upload_id"), "upload_id", "left_anti"))
    else:
        rejects.overwrite(bad)
    best = latest_per_key(parsed.where("valid").select("run_id", "uploaded_at", "upload_id"), ["run_id"],
                          ["uploaded_at", "upload_id"])
    if applied.exists():
        prior = applied.read().select("run_id", F.col("uploaded_at").alias("p_at"), F.col("upload_id").alias("p_id"))
        best = best.join(prior, "run_id", "left").where(
            F.col("p_at").isNull() | (F.struct("uploaded_at", "upload_id") > F.struct("p_at", "p_id"))) \
            .select("run_id", "uploaded_at", "upload_id")
    winners = best.collect()
    if winners:
        chosen = parsed.join(best.select("upload_id"), "upload_id")
        if not already_done(node_runs, epoch_id):
            node_runs.append(RR.node_runs(chosen).join(best.select("run_id", "upload_id"), "run_id"), props={"last_epoch": epoch_id})
        chosen_now = batch.sparkSession.createDataFrame(
            [(r["run_id"], r["uploaded_at"], r["upload_id"]) for r in winners],
            "run_id string, uploaded_at timestamp_ntz, upload_id bigint")
        merged = chosen_now.unionByName(applied.read().join(chosen_now.select("run_id"), "run_id", "left_anti")) \
            if applied.exists() else chosen_now
        applied.overwrite(merged, props={"last_epoch": epoch_id})
    elif applied.exists():
        applied.set_props({"last_epoch": epoch_id})
    else:
        applied.overwrite(batch.sparkSession.createDataFrame(
            [], "run_id string, uploaded_at timestamp_ntz, upload_id bigint"), props={"last_epoch": epoch_id})
