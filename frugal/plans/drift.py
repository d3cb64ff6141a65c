"""How far each day's deliveries drift from all before them, from stored summaries of the days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable
from frugal.sources.raw import read_raw

SKETCH_SIZE = 2000  # ranks read from a sketch of this size are off by about 0.002
POINTS = 500


def delivery_summaries(raw: DataFrame) -> DataFrame:
    """For each delivery day and entry type its rows, and a quantile sketch of its amounts; repeated rows count once."""
    amount = F.col("amount").cast("double")
    return raw.distinct().groupBy(F.to_date("delivered_at").alias("delivery_date"), "entry_type").agg(
        F.count("*").alias("rows"), F.count_if(amount.isNull()).alias("null_amounts"),
        F.kll_sketch_agg_double(amount, F.lit(SKETCH_SIZE)).alias("amounts"))


def quantiles(sketch: str) -> F.Column:
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(k / POINTS) for k in range(POINTS + 1)]))


@F.pandas_udf(T.DoubleType())
def greatest_gap(a: pd.Series, b: pd.Series) -> pd.Series:
    """The greatest difference between the shares of two sets up to any value, both given by their quantiles.

    It is off by at most 2 / POINTS, besides the error of the quantiles.
    """
    def gap(x: np.ndarray | None, y: np.ndarray | None) -> float | None:
        if x is None or y is None:
            return None
        values = np.concatenate((x, y))
        return float(np.abs(np.searchsorted(x, values, side="right") - np.searchsorted(y, values, side="right")).max() / len(x))

    return pd.Series([gap(x, y) for x, y in zip(a, b)], dtype="Float64")


def ledger_delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery day and entry type, how far its amounts drift from everything delivered on earlier days.

    Each day's summary is stored, and a day is compared with the merged summaries of the days before: no delivery is
    read twice.
    """
    summaries = ParquetTable(spark, fresh_path(spark, "delivery_summaries"), partition_col="delivery_date")
    summaries.replace_partitions(delivery_summaries(read_raw(spark, root, "ledger_entries")))
    before = Window.partitionBy("entry_type").orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
    some = F.col("rows") > F.col("null_amounts")
    compared = summaries.read().withColumn("earlier", F.kll_merge_agg_double(F.when(some, F.col("amounts"))).over(before)) \
        .withColumn("earlier_amounts", F.sum(F.col("rows") - F.col("null_amounts")).over(before))
    both = some & (F.col("earlier_amounts") > 0)
    return compared.select("delivery_date", "entry_type", "rows", "null_amounts", greatest_gap(
        F.when(both, quantiles("amounts")), F.when(both, quantiles("earlier"))).alias("amount_drift"))
