"""Build the labelled jobs feed continuously from event-log lines as they arrive.

Lines of one application may arrive over several micro-batches, out of order across apps, and a task
attempt may arrive before the start of the job that owns its stage.  The state kept per application is
small next to its log: the job start and end lines, and task attempts reduced to running totals per
stage.  Each micro-batch appends its lines and totals to that state and then recomputes the jobs of the
applications it touched from the state alone, replacing those applications' jobs in the feed.  A feed partitioned by
``app_id`` suits a steady stream of few applications; for many at once, an unpartitioned one saves a folder for each.
Jobs still running appear with a null ``completed_at`` until their end arrives.

The state of an application is dropped some micro-batches after the one that brought its end event.  Its jobs
stay in the feed as they are then, and lines of it that come later still are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frugal.sources import event_log as E
from frugal.sources.parquet_table import ParquetTable
from frugal.streaming.runner import already_done

FEED_COLUMNS = ["app_id", "job_id", *E.LABELS, "submitted_at", "completed_at", "succeeded", "tasks", "bytes_read",
                "executor_ms"]
KEEP_BATCHES = 1440  # a day of micro-batches a minute apart


def _app_last(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c != "app_id"], "app_id")


class FeedState:
    """The state tables of the job-feed stream, under one folder."""

    def __init__(self, spark, folder: str):
        self.starts = ParquetTable(spark, f"{folder}/job_starts")
        self.ends = ParquetTable(spark, f"{folder}/job_ends")
        self.stages = ParquetTable(spark, f"{folder}/stage_totals")
        self.ended = ParquetTable(spark, f"{folder}/ended_apps")

    def over(self, epoch_id: int) -> DataFrame | None:
        """The applications whose end event came in micro-batch ``epoch_id`` or before."""
        if epoch_id < 0 or not self.ended.exists():
            return None
        return self.ended.read().where(F.col("ended_in") <= epoch_id).select("app_id").distinct()

    def release(self, epoch_id: int) -> None:
        """Drop the state of applications that ended in micro-batch ``epoch_id`` or before."""
        over = self.over(epoch_id)
        if over is None:
            return
        for table in (self.starts, self.ends, self.stages):
            if not table.read().join(over, "app_id", "left_semi").isEmpty():
                table.overwrite(table.read().join(over, "app_id", "left_anti").select(*table.schema().names))


def _append(table: ParquetTable, rows: DataFrame, epoch_id: int) -> None:
    if not already_done(table, epoch_id):
        table.append(rows, props={"last_epoch": epoch_id})


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("app_id", "stage_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tasks", "bytes_read", "executor_ms")])


def feed_batch(state: FeedState, feed: ParquetTable, batch: DataFrame, epoch_id: int,
               keep_batches: int = KEEP_BATCHES) -> None:
    """Add one micro-batch; an application's state is kept for ``keep_batches`` more after its end event."""
    if already_done(feed, epoch_id):
        return
    events = E.parsed_events(batch.select("app_id", "line_no", "line"))
    over = state.over(epoch_id - keep_batches)
    if over is not None:
        events = events.join(over, "app_id", "left_anti")
    events = events.persist()  # read by the steps below
    try:
        apps = events.select("app_id").distinct()
        _append(state.ended, events.where(F.col("event") == E.APP_END).select("app_id", F.lit(epoch_id).cast("bigint").alias("ended_in"))
                .distinct(), epoch_id)
        _append(state.starts, E.start_lines(events), epoch_id)
        _append(state.ends, E.end_lines(events), epoch_id)
        _append(state.stages, _summed(E.stage_totals(events)), epoch_id)
        starts, ends, stages = [t.read().join(apps, "app_id", "left_semi") for t in (state.starts, state.ends, state.stages)]
        jobs = _app_last(E.jobs_from_parts(starts, ends, _summed(stages)).select(*FEED_COLUMNS))
        props = {"last_epoch": epoch_id}
        if feed.exists() and feed.partition_col:
            feed.replace_partitions(jobs, props=props)
        elif feed.exists():
            feed.overwrite(feed.read().join(apps, "app_id", "left_anti").select(*jobs.columns).unionByName(jobs), props=props)
        else:
            feed.overwrite(jobs, props=props)
    finally:
        events.unpersist()
    state.release(epoch_id - keep_batches)
