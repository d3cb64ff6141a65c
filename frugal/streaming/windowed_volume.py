"""Hourly ledger volume by booking time from the delivery stream, with a watermark and a late-row count.

The watermark of a delivery is the greatest ``booked_at`` of all earlier deliveries minus the delay (none for
the first).  Rows booked before it are late: they are not added to their window's totals but counted in its
``late_rows``.  A micro-batch may hold any number of whole deliveries, so a stream that has fallen behind can
take many at once; the totals are the same as if they came one by one.

A window is final once the watermark passes its end.  It is then appended to the final windows and never
written again.  Only open windows are kept as state and rewritten by each micro-batch, so that its work
does not grow with the history.  Counts of late rows are appended as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frugal.sources.parquet_table import ParquetTable
from frugal.streaming.runner import already_done

WINDOW_COLUMNS = ["window_start", "window_end", "rows", "amount", "late_rows"]


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("late_rows").cast("bigint").alias("late_rows"))


class Volume:
    """The tables of the stream, under one folder: final windows, open windows and late rows."""

    def __init__(self, spark, folder: str):
        self.final = ParquetTable(spark, f"{folder}/final_windows")
        self.open = ParquetTable(spark, f"{folder}/open_windows")
        self.late = ParquetTable(spark, f"{folder}/late_rows")

    def read(self) -> DataFrame:
        """Every window that received a row: final ones, those still open, and the late rows of each."""
        rows = self.final.read().unionByName(self.open.read()).unionByName(self.late.read())
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        return _totals(rows).withColumn("window_end", end).select(*WINDOW_COLUMNS)


def _latest_before(batch: DataFrame, max_seen: str | None) -> DataFrame:
    """Each delivery of a micro-batch with the latest booking of all deliveries before it, as ``seen``."""
    deliveries = batch.groupBy("batch_id").agg(F.min("delivered_at").alias("at"), F.max("booked_at").alias("latest"))
    # one row for each delivery
    earlier = Window.orderBy("at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("latest").over(earlier), F.lit(max_seen).cast("timestamp_ntz"))
    return deliveries.select(F.col("batch_id").alias("delivery"), seen.alias("seen"))


def volume_batch(volume: Volume, batch: DataFrame, epoch_id: int, delay: str = "48 HOURS") -> None:
    """Add one micro-batch; after a stop, running it again adds nothing twice."""
    if already_done(volume.open, epoch_id):
        return
    max_seen = volume.open.props().get("max_booked_at")

    def watermark(latest):
        return latest.cast("timestamp_ntz") - F.expr(f"INTERVAL {delay}")

    at = F.col("booked_at")  # without a time zone, so its hour may not pass through that of the session
    start = F.make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), F.lit(0), F.lit(0))
    is_late = F.coalesce(at < watermark(F.col("seen")), F.lit(False))
    dated = batch.join(_latest_before(batch, max_seen), F.col("batch_id").eqNullSafe(F.col("delivery")))
    rows = dated.select(
        start.alias("window_start"), is_late.alias("is_late"), (~is_late).cast("bigint").alias("rows"),
        F.when(~is_late & F.col("amount").isNotNull(), F.col("amount")).otherwise(0).alias("amount"),
        is_late.cast("bigint").alias("late_rows"))
    latest = [v for v in (max_seen, batch.agg(F.max("booked_at").cast("string")).first()[0]) if v is not None]
    latest = max(latest) if latest else None
    is_final = F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= watermark(F.lit(latest)), F.lit(False))

    windows = rows.where("not is_late").drop("is_late")
    if volume.open.exists():
        windows = windows.unionByName(volume.open.read())
    windows = _totals(windows)
    # the open windows come last: they mark the micro-batch as done
    for table, new in ((volume.late, _totals(rows.where("is_late"))), (volume.final, windows.where(is_final))):
        if not already_done(table, epoch_id):
            table.append(new, props={"last_epoch": epoch_id})
    volume.open.overwrite(windows.where(~is_final), props={"last_epoch": epoch_id, "max_booked_at": latest})
