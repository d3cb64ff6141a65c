"""Maintain the account history as extracts arrive, one micro-batch per extract date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frugal.operators.snapshot import snapshot_into
from frugal.plans.accounts import ACCOUNT_COLUMNS, ACCOUNT_KEY, ACCOUNT_VALUE_COLUMNS, ingest_accounts
from frugal.plans.history import HISTORY_COLUMNS
from frugal.sources.parquet_table import ParquetTable
from frugal.streaming.runner import already_done


def snapshot_batch(history: ParquetTable, batch: DataFrame, epoch_id: int) -> None:
    """One snapshot run per extract date in the micro-batch, in date order (as_of = date 06:00)."""
    if already_done(history, epoch_id):
        return
    clean = ingest_accounts(batch)
    dates = sorted(r["extract_date"] for r in clean.select("extract_date").distinct().collect())
    for i, d in enumerate(dates):
        current = clean.where(F.col("extract_date") == F.lit(d)).select(*ACCOUNT_COLUMNS)
        props = {"last_epoch": epoch_id} if i == len(dates) - 1 else {}
        snapshot_into(history, current, [ACCOUNT_KEY], ACCOUNT_VALUE_COLUMNS, f"{d.isoformat()} 06:00:00",
                      HISTORY_COLUMNS, props=props)
