"""Ledger jobs: delivery ingestion, the current fact, corrections and arrival profiles.

An entry is delivered again in later batches as a correction or as an identical replay, and exact
repeats occur inside a batch.  A batch never holds two different rows of one entry, so
``(entry_id, batch_id)`` identifies a delivered version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frugal.functions.compare import row_differs
from frugal.operators.latest import latest_per_key
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable
from frugal.sources.raw import LEDGER_COMPARED, LEDGER_KEY, read_raw

FACT_COLUMNS = [LEDGER_KEY, *LEDGER_COMPARED, "batch_id", "delivered_at"]
BOOKING_MONTH = "booking_month"


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivered version (entry_id, batch_id): exact repeats inside a batch dropped.

    Should a batch hold two different rows of one entry, the greater row (by column order) is kept, so
    the choice is deterministic.
    """
    return latest_per_key(raw.select(*FACT_COLUMNS), [LEDGER_KEY, "batch_id"], LEDGER_COMPARED)


def current_entries(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest delivered version per entry (greatest delivered_at, then batch_id) and its version count.

    ``columns`` limits the carried columns (the key and the ordering columns are always kept), so a
    consumer that needs only amounts does not make the scan read long text columns such as ``memo``.
    """
    keep = set(FACT_COLUMNS if columns is None else columns) | {LEDGER_KEY, "delivered_at", "batch_id"}
    cols = [c for c in FACT_COLUMNS if c in keep]
    picked = latest_per_key(raw.select(*cols), [LEDGER_KEY], ["delivered_at", "batch_id"],
                            F.count_distinct("batch_id").alias("versions"))
    return picked.select(*cols, "versions")


def with_booking_month(df: DataFrame) -> DataFrame:
    return df.withColumn(BOOKING_MONTH, F.date_format(F.col("booked_at"), "yyyy-MM"))


def ledger_fact(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The current ledger fact computed from all deliveries (no write), optionally only some columns."""
    return current_entries(read_raw(spark, root, "ledger_entries"), columns)


def ledger_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the fact from all deliveries, partitioned by booking month, staged; read it back."""
    table = ParquetTable(spark, fresh_path(spark, "fct_ledger"), partition_col=BOOKING_MONTH)
    table.overwrite(with_booking_month(ledger_fact(spark, root)))
    return table.read().drop(BOOKING_MONTH)


def ledger_delivery_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append each delivery batch to the raw table once and report per batch what arrived.

    Batches already in the raw table (one partition per batch) are skipped, so a rerun after a stop
    resumes with the first batch not yet appended.  Exact repeats are dropped before writing.
    """
    raw = read_raw(spark, root, "ledger_entries")
    table = ParquetTable(spark, fresh_path(spark, "raw_ledger"), partition_col="delivery_date")
    append_new_batches(table, raw)

    # Versions, their order and repeats all lie within an entry, so the rows are shuffled once for the three of them.
    raw = raw.select(*FACT_COLUMNS).repartition(LEDGER_KEY)
    versions = deliveries(raw)
    w = Window.partitionBy(LEDGER_KEY).orderBy("delivered_at", "batch_id")
    prev = [F.lag(F.col(c)).over(w) for c in LEDGER_COMPARED]
    is_first = F.lag("batch_id").over(w).isNull()
    kind = F.when(is_first, "new").when(row_differs(prev, [F.col(c) for c in LEDGER_COMPARED]), "correction") \
        .otherwise("replay")
    classified = versions.select("batch_id", kind.alias("kind"),
                                 (F.col("booked_at") < F.col("delivered_at") - F.expr("INTERVAL 24 HOURS"))
                                 .alias("late"))
    per_version = classified.groupBy("batch_id").agg(
        F.count_if(F.col("kind") == "new").alias("new_entries"),
        F.count_if(F.col("kind") == "correction").alias("corrections"),
        F.count_if(F.col("kind") == "replay").alias("replays"),
        F.count_if("late").alias("late_rows"),
        F.count(F.lit(1)).alias("_distinct"))
    # Repeats are rows identical in every column to an earlier row of the batch.
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_batch = per_row.groupBy("batch_id").agg(F.max("delivered_at").alias("delivered_at"),
                                                F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeats"))
    out = per_batch.join(per_version, "batch_id")
    return out.select("batch_id", "delivered_at", F.col("rows").cast("bigint").alias("rows"),
                      F.col("repeats").cast("bigint").alias("repeats"),
                      "new_entries", "corrections", "replays", "late_rows")


def append_new_batches(table: ParquetTable, raw: DataFrame) -> list[int]:
    """Append the batches of ``raw`` that ``table`` does not hold yet, exact repeats dropped.

    The table is partitioned by delivery date; the ids of appended batches are recorded with each
    version, so a rerun after a stop appends exactly the batches still missing.
    """
    done = sorted(int(b) for b in table.props().get("batches", []))
    pending = raw.where(~F.col("batch_id").isin(done)) if done else raw
    new_ids = sorted(int(r["batch_id"]) for r in pending.select("batch_id").distinct().collect())
    if not new_ids and table.exists():
        return done
    clean = pending.dropDuplicates().withColumn("delivery_date", F.to_date("delivered_at"))
    props = {"batches": sorted(set(done) | set(new_ids))}
    if table.exists():
        table.append(clean, props=props)
    else:
        table.overwrite(clean, props=props)
    return props["batches"]


def ledger_correction_chain(spark: SparkSession, root: str) -> DataFrame:
    """How each entry delivered in more than one distinct version moved from first to last delivery."""
    versions = deliveries(read_raw(spark, root, "ledger_entries"))
    w = Window.partitionBy(LEDGER_KEY).orderBy("delivered_at", "batch_id")
    prev = [F.lag(F.col(c)).over(w) for c in LEDGER_COMPARED]
    change = F.lag("batch_id").over(w).isNull() | row_differs(prev, [F.col(c) for c in LEDGER_COMPARED])
    marked = versions.withColumn("is_version", change)
    order = F.struct("delivered_at", "batch_id")
    agg = marked.groupBy(LEDGER_KEY).agg(
        F.count_if("is_version").alias("versions"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(F.struct("amount", "status", "delivered_at"), order).alias("first"),
        F.max_by(F.struct("amount", "status", "delivered_at"), order).alias("last"))
    return agg.where(F.col("versions") >= 2).select(
        LEDGER_KEY, "versions", "deliveries",
        F.col("first.amount").alias("first_amount"), F.col("last.amount").alias("last_amount"),
        F.col("first.status").alias("first_status"), F.col("last.status").alias("last_status"),
        F.col("first.delivered_at").alias("first_delivered_at"),
        F.col("last.delivered_at").alias("last_delivered_at"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Entries per first-delivery day and lag bucket (booking to first delivery), with the day's share."""
    raw = read_raw(spark, root, "ledger_entries").select(LEDGER_KEY, "delivered_at", "batch_id", "booked_at")
    first = latest_per_key(raw, [LEDGER_KEY], ["delivered_at", "batch_id", "booked_at"], earliest=True)
    lag_us = F.timestamp_diff("MICROSECOND", F.col("booked_at"), F.col("delivered_at"))
    hour = 3600 * 1_000_000
    bucket = (F.when(lag_us < 0, "negative").when(lag_us < hour, "under_1h")
              .when(lag_us < 24 * hour, "under_1d").when(lag_us < 7 * 24 * hour, "under_7d")
              .otherwise("over_7d"))
    counted = first.groupBy(F.to_date("delivered_at").alias("delivery_date"), bucket.alias("lag_bucket")) \
        .agg(F.count(F.lit(1)).alias("entries"))
    day_total = F.sum("entries").over(Window.partitionBy("delivery_date"))
    return counted.withColumn("share", F.col("entries") / day_total)


def future_bookings_check(spark: SparkSession, root: str) -> DataFrame:
    """Singular test: ledger rows booked after they were delivered (the fact must hold none)."""
    raw = read_raw(spark, root, "ledger_entries")
    bad = F.col("booked_at") > F.col("delivered_at")
    agg = raw.agg(F.count_if(bad).alias("failures"),
                  F.count_distinct(F.when(bad, F.col(LEDGER_KEY))).alias("entries"))
    return agg.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


# SQL statements of what the jobs above return, over the raw tables as views (used to check them).

LEDGER_FULL_REFRESH_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at DESC, batch_id DESC,
                                                     account_code DESC NULLS LAST, booked_at DESC NULLS LAST, entry_type DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, memo DESC NULLS LAST) AS rn,
         count(DISTINCT batch_id) OVER (PARTITION BY entry_id) AS versions
  FROM ledger_entries)
SELECT entry_id, account_code, booked_at, entry_type, amount, currency, status, memo, batch_id, delivered_at,
       versions
FROM v WHERE rn = 1
"""

FUTURE_BOOKINGS_CHECK_SQL = """
SELECT count(*) FILTER (WHERE booked_at > delivered_at) AS failures,
       count(DISTINCT entry_id) FILTER (WHERE booked_at > delivered_at) AS entries,
       CASE WHEN count(*) FILTER (WHERE booked_at > delivered_at) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ledger_entries
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH f AS (
  SELECT entry_id, delivered_at, booked_at,
         row_number() OVER (PARTITION BY entry_id ORDER BY delivered_at, batch_id, booked_at) AS rn
  FROM ledger_entries),
b AS (
  SELECT CAST(delivered_at AS DATE) AS delivery_date,
         CASE WHEN delivered_at < booked_at THEN 'negative'
              WHEN delivered_at - booked_at < INTERVAL 1 HOUR THEN 'under_1h'
              WHEN delivered_at - booked_at < INTERVAL 24 HOUR THEN 'under_1d'
              WHEN delivered_at - booked_at < INTERVAL 168 HOUR THEN 'under_7d'
              ELSE 'over_7d' END AS lag_bucket
  FROM f WHERE rn = 1)
SELECT delivery_date, lag_bucket, count(*) AS entries,
       count(*) / sum(count(*)) OVER (PARTITION BY delivery_date) AS share
FROM b GROUP BY delivery_date, lag_bucket
"""

LEDGER_CORRECTION_CHAIN_SQL = """
WITH d AS (SELECT DISTINCT ON (entry_id, batch_id) entry_id, batch_id, delivered_at, account_code, booked_at,
                  entry_type, amount, currency, status, memo
           FROM ledger_entries ORDER BY entry_id, batch_id, account_code DESC NULLS LAST, booked_at DESC NULLS LAST, entry_type DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, memo DESC NULLS LAST),
o AS (
  SELECT *, lag(struct_pack(account_code, booked_at, entry_type, amount, currency, status, memo))
              OVER (PARTITION BY entry_id ORDER BY delivered_at, batch_id) AS prev
  FROM d),
m AS (
  SELECT *, prev IS NULL OR prev IS DISTINCT FROM
            struct_pack(account_code, booked_at, entry_type, amount, currency, status, memo) AS is_version
  FROM o)
SELECT entry_id, count(*) FILTER (WHERE is_version) AS versions, count(*) AS deliveries,
       arg_min_null(amount, (delivered_at, batch_id)) AS first_amount, arg_max_null(amount, (delivered_at, batch_id)) AS last_amount,
       arg_min_null(status, (delivered_at, batch_id)) AS first_status, arg_max_null(status, (delivered_at, batch_id)) AS last_status,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM m GROUP BY entry_id HAVING count(*) FILTER (WHERE is_version) >= 2
"""

LEDGER_DELIVERY_INGEST_SQL = """
WITH d AS (SELECT DISTINCT ON (entry_id, batch_id) * FROM ledger_entries
           ORDER BY entry_id, batch_id, account_code DESC NULLS LAST, booked_at DESC NULLS LAST,
                    entry_type DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
                    status DESC NULLS LAST, memo DESC NULLS LAST),
o AS (
  SELECT *, lag(struct_pack(account_code, booked_at, entry_type, amount, currency, status, memo))
              OVER (PARTITION BY entry_id ORDER BY delivered_at, batch_id) AS prev,
            lag(batch_id) OVER (PARTITION BY entry_id ORDER BY delivered_at, batch_id) AS prev_batch
  FROM d),
k AS (
  SELECT batch_id,
         CASE WHEN prev_batch IS NULL THEN 'new'
              WHEN prev IS DISTINCT FROM struct_pack(account_code, booked_at, entry_type, amount, currency,
                                                     status, memo) THEN 'correction'
              ELSE 'replay' END AS kind,
         booked_at < delivered_at - INTERVAL 24 HOUR AS late
  FROM o),
per_version AS (
  SELECT batch_id, count(*) FILTER (WHERE kind = 'new') AS new_entries,
         count(*) FILTER (WHERE kind = 'correction') AS corrections,
         count(*) FILTER (WHERE kind = 'replay') AS replays, count(*) FILTER (WHERE late) AS late_rows,
         count(*) AS n
  FROM k GROUP BY batch_id),
per_batch AS (SELECT batch_id, max(delivered_at) AS delivered_at, count(*) AS rows,
                     count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_entries x
                                                       WHERE x.batch_id = l.batch_id)) AS repeats
              FROM ledger_entries l GROUP BY 1)
SELECT b.batch_id, b.delivered_at, b.rows, b.repeats, v.new_entries, v.corrections, v.replays,
       v.late_rows
FROM per_batch b JOIN per_version v USING (batch_id)
"""
