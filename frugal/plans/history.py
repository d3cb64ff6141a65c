"""Account history jobs: the SCD2 snapshot, point-in-time views and the column-level change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frugal.functions.compare import row_differs
from frugal.functions.timeparts import at_time
from frugal.operators.latest import latest_per_key
from frugal.operators.snapshot import OPEN_PARTITION, VALID_FROM, VALID_TO, history_from_runs, snapshot_into
from frugal.plans.accounts import (ACCOUNT_COLUMNS, ACCOUNT_KEY, ACCOUNT_VALUE_COLUMNS, clean_extract_table,
                                   ingest_accounts)
from frugal.plans.ledger import ledger_fact
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable
from frugal.sources.raw import read_raw

HISTORY_COLUMNS = [ACCOUNT_KEY, VALID_FROM, VALID_TO, *ACCOUNT_VALUE_COLUMNS]
TEXT_COLUMNS = ["account_name", "parent_account_code", "email", "country_code", "segment", "status"]


def replay_snapshots(spark: SparkSession, root: str, table: ParquetTable | None = None) -> ParquetTable:
    """Run the snapshot once per extract date in order (as_of = that date 06:00), writing after each run.

    The last completed run is recorded with the table, so a rerun resumes after it.
    """
    clean = clean_extract_table(spark, root)
    extracts = clean.read().select("extract_date", *ACCOUNT_COLUMNS)
    table = table or ParquetTable(spark, fresh_path(spark, "snap_accounts"), partition_col=OPEN_PARTITION)
    done = table.props().get("last_run")
    for d in sorted(v for v in clean.partition_values() if v is not None):
        as_of = f"{d} 06:00:00"
        if done is not None and as_of <= done:
            continue
        current = extracts.where(F.col("extract_date") == F.lit(d).cast("date")).drop("extract_date")
        snapshot_into(table, current, [ACCOUNT_KEY], ACCOUNT_VALUE_COLUMNS, as_of, HISTORY_COLUMNS,
                      props={"last_run": as_of})
    return table


def account_snapshot_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of accounts maintained by one snapshot run per daily extract."""
    return replay_snapshots(spark, root).read().select(*HISTORY_COLUMNS)


def snapshot_table(spark: SparkSession, path: str) -> ParquetTable:
    """An account history table (split into open and closed versions)."""
    return ParquetTable(spark, path, partition_col=OPEN_PARTITION)


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """The same history computed in one pass (a version opens wherever an account's row changes)."""
    clean = ingest_accounts(read_raw(spark, root, "account_extracts"))
    rows = clean.select(*ACCOUNT_COLUMNS, at_time(F.col("extract_date")).alias("as_of"))
    return history_from_runs(rows, [ACCOUNT_KEY], ACCOUNT_VALUE_COLUMNS, "as_of").select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Extracts that arrive in any order.

def loading_order(clean: DataFrame) -> list[str]:
    """The extract dates as they are loaded: full extracts first, then the late ones, each by date."""
    days = clean.groupBy("extract_date").agg(F.max(F.col("extract_kind").eqNullSafe("full")).alias("full")).collect()
    return [str(d) for _, d in sorted((not r["full"], r["extract_date"]) for r in days)]


def load_extract(log: ParquetTable, extract: DataFrame, as_of: str, later: DataFrame, load_no: int) -> None:
    """Bring the history up to date with one more extract, whatever its date.

    ``log`` tells which versions each load added (``change`` 1) and took away (-1); the history is what they add up to.
    ``extract`` has one row for each account, as of ``as_of``.  It can change only the version that an account had then
    and the one after it.  If the former was seen again later, it goes on from there: ``later`` has the accounts and times
    (``as_of``) of all rows loaded before whose time is later.
    """
    at, never = F.lit(as_of).cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz")
    extract = extract.where(F.col(ACCOUNT_KEY).isNotNull())
    codes = extract.select(ACCOUNT_KEY)
    rows = extract.select(ACCOUNT_KEY, F.struct(*ACCOUNT_VALUE_COLUMNS).alias("new"))

    def version(start, stop, values: str, change: int):
        return F.struct(start.alias(VALID_FROM), stop.alias(VALID_TO), *[F.col(f"{values}.{c}").alias(c) for c in ACCOUNT_VALUE_COLUMNS],
                        F.lit(change).alias("change"))

    if not log.exists():
        changes = rows.select(ACCOUNT_KEY, version(at, never, "new", 1).alias("v"))
    else:
        written = log.read().join(codes, ACCOUNT_KEY, "left_semi")
        held = latest_per_key(written, [ACCOUNT_KEY, VALID_FROM], ["load_no", "change"]).where("change = 1")
        whole = F.struct(VALID_FROM, VALID_TO, *ACCOUNT_VALUE_COLUMNS)
        near = held.groupBy(ACCOUNT_KEY).agg(F.max(F.when(F.col(VALID_FROM) <= at, whole)).alias("old"),
                                             F.min(F.when(F.col(VALID_FROM) > at, whole)).alias("next"))
        seen = later.join(codes, ACCOUNT_KEY, "left_semi").groupBy(ACCOUNT_KEY).agg(F.min("as_of").alias("seen"))
        both = rows.join(near, ACCOUNT_KEY, "left").join(seen, ACCOUNT_KEY, "left")
        equal = lambda side: F.col(side).isNotNull() & ~row_differs(
            [F.col(f"{side}.{c}") for c in ACCOUNT_VALUE_COLUMNS], [F.col(f"new.{c}") for c in ACCOUNT_VALUE_COLUMNS])
        old_from, old_to, next_from, next_to = (F.col(f"{side}.{c}") for side in ("old", "next") for c in (VALID_FROM, VALID_TO))
        goes_on = F.col("old").isNotNull() & F.col("seen").isNotNull() & (old_to.isNull() | (F.col("seen") < old_to))
        shortened = F.when(F.col("old").isNotNull(), F.array(version(old_from, old_to, "old", -1), version(old_from, at, "old", 1)))
        added = (F.when(goes_on, F.array(version(at, F.col("seen"), "new", 1), version(F.col("seen"), old_to, "old", 1)))
                 .when(equal("next"), F.array(version(next_from, next_to, "next", -1), version(at, next_to, "new", 1)))
                 .otherwise(F.array(version(at, next_from, "new", 1))))
        changes = both.where(~equal("old")).select(
            ACCOUNT_KEY, F.explode(F.concat(F.coalesce(shortened, F.array()), added)).alias("v"))
    log.append(changes.select(ACCOUNT_KEY, "v.*").select(*HISTORY_COLUMNS, "change", F.lit(load_no).alias("load_no")),
               {"last_load": load_no})


def account_history_backfill(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every version that the account history ever held while extracts were loaded out of order, and during which loads.

    A rerun in the same ``folder`` resumes after the last load.
    """
    clean = clean_extract_table(spark, root)
    log = ParquetTable(spark, folder or fresh_path(spark, "account_history_log"))
    order = loading_order(clean.read())
    for load_no in range(log.props().get("last_load", 0) + 1, len(order) + 1):
        day = order[load_no - 1]
        later = clean.read({d for d in order[:load_no - 1] if d > day})
        load_extract(log, clean.read({day}).select(*ACCOUNT_COLUMNS), f"{day} 06:00:00",
                     later.select(ACCOUNT_KEY, at_time(F.col("extract_date")).alias("as_of")), load_no)
    # a version is added and taken away in turn
    next_change = F.lead("load_no").over(Window.partitionBy(*HISTORY_COLUMNS).orderBy("load_no"))
    return log.read().withColumn("last_load", next_change - 1).where("change = 1").select(
        *HISTORY_COLUMNS, F.col("load_no").alias("first_load"), "last_load")


def account_as_of(spark: SparkSession, root: str, instant: str = "2024-04-01 00:00:00") -> DataFrame:
    """Each account as the snapshot held it at ``instant``."""
    t = F.lit(instant).cast("timestamp_ntz")
    h = account_history(spark, root)
    valid = h.where((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t)))
    return valid.select(ACCOUNT_KEY, VALID_FROM, "account_name", "email", "country_code", "segment", "status",
                        "credit_limit")


def account_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every text attribute change between consecutive versions, flagging case-only edits."""
    h = account_history(spark, root)
    w = Window.partitionBy(ACCOUNT_KEY).orderBy(VALID_FROM)
    paired = h.select(ACCOUNT_KEY, F.col(VALID_FROM).alias("changed_at"),
                      F.lag(F.col(VALID_FROM)).over(w).alias("_prev_from"),
                      *[F.col(c).alias(f"n_{c}") for c in TEXT_COLUMNS],
                      *[F.lag(F.col(c)).over(w).alias(f"o_{c}") for c in TEXT_COLUMNS]) \
        .where(F.col("_prev_from").isNotNull())
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("old_value"),
                                 F.col(f"n_{c}").alias("new_value")) for c in TEXT_COLUMNS])
    long = paired.select(ACCOUNT_KEY, "changed_at", F.explode(changes).alias("x")).select(
        ACCOUNT_KEY, "changed_at", "x.*").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    case_only = (F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
                 & (F.lower("old_value") == F.lower("new_value")))
    return long.withColumn("case_only", case_only)


def ledger_with_account_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every current entry with the account version valid when it was booked (exact account code).

    Versions of one account never overlap, so an equi-join on the code followed by the interval test
    keeps at most one version per entry; the account's version count bounds the work per entry.
    """
    entries = ledger_fact(spark, root, ["account_code", "booked_at", "amount"]).select(
        "entry_id", "account_code", "booked_at", "amount")
    h = account_history(spark, root).select(ACCOUNT_KEY, VALID_FROM, VALID_TO, "segment", "status")
    # Broadcasting the history (when its size allows) also keeps a hot account out of a single task.
    cond = ((entries.account_code == h.account_code) & (h[VALID_FROM] <= entries.booked_at)
            & (h[VALID_TO].isNull() | (entries.booked_at < h[VALID_TO])))
    j = entries.join(h, cond, "left")
    return j.select("entry_id", entries.account_code, "booked_at", "amount",
                    F.col(VALID_FROM).alias("version_from"), "segment", "status")
