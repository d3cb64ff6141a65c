"""Numbering the rows of a whole sorted table, without a task that sees all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frugal.session import fresh_path

IN_PARTITION = 33  # bits that number a row within its partition in monotonically_increasing_id


def numbered(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """``df`` with each row's place in ``order``, from 1 on.

    The rows are sorted by ranges and numbered within their range, and each range then starts after those before it.
    The sorted rows are written down first, so that all steps see the same ranges.  ``order`` should leave no ties,
    as these are numbered in any order.
    """
    path = fresh_path(df.sparkSession, "numbered")
    df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_row", IN_PARTITION))
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_rows"))  # one row for each range
    before = sizes.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    within = F.col("_row") - F.shiftleft("_range", IN_PARTITION)
    return rows.join(F.broadcast(before), "_range").select(*df.columns, (F.col("_before") + within + 1).alias(position))
