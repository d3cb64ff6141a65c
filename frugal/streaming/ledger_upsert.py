"""Keep the ledger fact current from the delivery stream.

Each micro-batch is upserted on ``entry_id``: a row replaces the stored one only when its
``(delivered_at, batch_id)`` is greater, so arrival order does not matter, and exact repeats count once.
``versions`` counts the distinct batches seen per entry.  The fact is written after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frugal.operators.latest import latest_per_key
from frugal.sources.parquet_table import FEW_PARTITIONS, ParquetTable
from frugal.sources.raw import LEDGER_KEY
from frugal.streaming.runner import already_done

FACT_COLUMNS = ["entry_id", "account_code", "booked_at", "entry_type", "amount", "currency", "status", "memo",
                "batch_id", "delivered_at"]
MONTH = "booking_month"
OUT_COLUMNS = [*FACT_COLUMNS, "versions", MONTH]


def _versioned(rows: DataFrame, name: str) -> DataFrame:
    """Each entry as one value that is greater the later it was delivered, and its number of versions."""
    order = ["delivered_at", "batch_id"]
    return rows.select(F.struct(*order, *[c for c in FACT_COLUMNS if c not in order]).alias(name),
                       F.col("versions").alias(f"{name}_versions"))


def upsert_batch(fact: ParquetTable, batch: DataFrame, epoch_id: int) -> None:
    """Fold one micro-batch of delivered rows into ``fact`` (partitioned by booking month).

    Only months that can change are rewritten: those holding an entry of the micro-batch (found by a
    key-only scan) and those the micro-batch's rows belong to.  Other months keep their files.
    """
    if already_done(fact, epoch_id):
        return
    incoming = latest_per_key(batch.select(*FACT_COLUMNS), [LEDGER_KEY], ["delivered_at", "batch_id"],
                              F.count_distinct("batch_id").alias("versions"))
    incoming = incoming.withColumn(MONTH, F.date_format("booked_at", "yyyy-MM")).persist()
    try:
        if not fact.exists():
            fact.overwrite(incoming.select(*OUT_COLUMNS), props={"last_epoch": epoch_id})
            return
        stored = fact.read()
        holding = stored.select(LEDGER_KEY, MONTH).join(incoming.select(LEDGER_KEY), LEDGER_KEY, "left_semi")
        months = [r[0] for r in holding.select(MONTH).union(incoming.select(MONTH)).distinct().collect()]
        # Both sides have one row per entry, so one join settles which version stays and how many there were.
        held, new = _versioned(stored.where(F.col(MONTH).isin(months)), "held"), _versioned(incoming, "new")
        merged = held.join(new, F.col(f"held.{LEDGER_KEY}").eqNullSafe(F.col(f"new.{LEDGER_KEY}")), "full").select(
            F.greatest("held", "new").alias("latest"),
            (F.coalesce("held_versions", F.lit(0)) + F.coalesce("new_versions", F.lit(0))).alias("versions"))
        merged = merged.select("latest.*", "versions").withColumn(MONTH, F.date_format("booked_at", "yyyy-MM"))
        fact.replace_partitions(merged.select(*OUT_COLUMNS), replaced_if_empty=set(months), gather=len(months) > FEW_PARTITIONS,
                                props={"last_epoch": epoch_id})
    finally:
        incoming.unpersist()
