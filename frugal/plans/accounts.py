"""Account jobs: extract ingestion, the current account table and extract comparisons."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frugal.functions.compare import row_differs
from frugal.functions.timeparts import at_time, hours_between
from frugal.operators.latest import latest_per_key
from frugal.operators.merge import MergeSpec, append_changes, current_rows, merge_into, validate_keys
from frugal.operators.quality import DeclaredColumn, failed_rules, load_contract
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable
from frugal.sources.raw import ACCOUNT_KEY, ACCOUNT_VALUE_COLUMNS, read_raw

ACCOUNT_COLUMNS = [ACCOUNT_KEY, *ACCOUNT_VALUE_COLUMNS]
INGEST_COLUMNS = [ACCOUNT_KEY, "extract_date", "extract_kind", *ACCOUNT_VALUE_COLUMNS, "extracted_at"]


def ingest_accounts(raw: DataFrame) -> DataFrame:
    """One clean row per (account_code, extract_date).

    Exact repeats count once; of several different rows the one with the greatest source_updated_at
    wins (nulls lowest).  ``copies`` counts the input rows, ``conflicting`` tells whether they differed.
    """
    keys = [ACCOUNT_KEY, "extract_date"]
    rest = [c for c in INGEST_COLUMNS if c not in keys]
    packed = F.struct(F.col("source_updated_at").alias("_o"), F.struct(*rest).alias("_row"))
    agg = raw.groupBy(*keys).agg(F.max(packed).alias("_hi"), F.min(packed).alias("_lo"),
                                 F.count(F.lit(1)).alias("copies"))
    return agg.select(*keys, *[F.col(f"_hi._row.{c}").alias(c) for c in rest], "copies",
                      (~F.col("_hi._row").eqNullSafe(F.col("_lo._row"))).alias("conflicting")) \
        .select(*INGEST_COLUMNS, "copies", "conflicting")


def account_extract_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the daily extracts into a table partitioned by extract_date and read it back.

    Rerunning an extract replaces its own partition with identical rows, so it changes nothing.
    """
    clean = ingest_accounts(read_raw(spark, root, "account_extracts"))
    table = ParquetTable(spark, fresh_path(spark, "account_extracts_clean"), partition_col="extract_date")
    table.replace_partitions(clean)
    return table.read().select(*INGEST_COLUMNS, "copies", "conflicting")


def current_accounts(raw: DataFrame) -> DataFrame:
    """Each account's state in the latest extract containing it (no deletes), plus last_extract_date."""
    picked = latest_per_key(raw.select(*INGEST_COLUMNS), [ACCOUNT_KEY], ["extract_date", "source_updated_at"])
    return picked.select(*ACCOUNT_COLUMNS, F.col("extract_date").alias("last_extract_date"))


def accounts_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the account table from scratch, staged so a failure leaves the previous table."""
    table = ParquetTable(spark, fresh_path(spark, "accounts"))
    table.overwrite(current_accounts(read_raw(spark, root, "account_extracts")))
    return table.read()


def changed_flags(clean: DataFrame) -> DataFrame:
    """Ingest rows with ``changed``: the row differs from the account's previous extract row (or is first)."""
    w = Window.partitionBy(ACCOUNT_KEY).orderBy("extract_date")
    prev = [F.lag(F.col(c)).over(w) for c in ACCOUNT_VALUE_COLUMNS]
    first = F.lag(F.col("extract_date")).over(w).isNull()
    return clean.withColumn("is_first", first).withColumn(
        "changed", first | row_differs(prev, [F.col(c) for c in ACCOUNT_VALUE_COLUMNS]))


def late_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """Account changes that reached the extracts after the previous extract had already been cut."""
    clean = ingest_accounts(read_raw(spark, root, "account_extracts"))
    # One row per extract date; the previous date's cut time is the greatest extracted_at on it.
    cuts = clean.groupBy("extract_date").agg(F.max("extracted_at").alias("cut_at"))
    cuts = cuts.select("extract_date",
                       F.lag("cut_at").over(Window.orderBy("extract_date")).alias("prev_cut_at"))
    flagged = changed_flags(clean).join(F.broadcast(cuts), "extract_date")
    late = flagged.where(~F.col("is_first") & F.col("changed") & F.col("source_updated_at").isNotNull()
                         & (F.col("source_updated_at") < F.col("prev_cut_at")))
    return late.select(ACCOUNT_KEY, "extract_date", "source_updated_at",
                       hours_between(F.col("extracted_at"), F.col("source_updated_at")).alias("lag_hours"))


def extract_diff(spark: SparkSession, root: str) -> DataFrame:
    """Compare each weekly full extract with the previous full extract."""
    raw = read_raw(spark, root, "account_extracts").where(F.col("extract_kind") == "full")
    clean = ingest_accounts(raw).select(ACCOUNT_KEY, "extract_date", *ACCOUNT_VALUE_COLUMNS)
    dates = clean.select("extract_date").distinct()
    pairs = dates.select(F.col("extract_date").alias("d"),
                         F.lag("extract_date").over(Window.orderBy("extract_date")).alias("p")) \
        .where(F.col("p").isNotNull())
    pairs = F.broadcast(pairs)  # one row per full extract date
    cur = clean.join(pairs, clean.extract_date == pairs.d).select(
        ACCOUNT_KEY, "d", "p", F.struct(*ACCOUNT_VALUE_COLUMNS).alias("v"))
    prv = clean.join(pairs, clean.extract_date == pairs.p).select(
        ACCOUNT_KEY, "d", "p", F.struct(*ACCOUNT_VALUE_COLUMNS).alias("pv"))
    both = cur.join(prv, [ACCOUNT_KEY, "d", "p"], "full")
    kind = (F.when(F.col("pv").isNull(), "added").when(F.col("v").isNull(), "removed")
            .when(F.col("v").eqNullSafe(F.col("pv")), "unchanged").otherwise("changed"))
    counted = both.groupBy(F.col("d").alias("extract_date"), F.col("p").alias("previous_date")).agg(
        *[F.count_if(kind == k).cast("bigint").alias(k) for k in ("added", "removed", "changed", "unchanged")])
    return counted


def run_times(clean: DataFrame) -> DataFrame:
    """The merge schedule: one run per extract date at 06:00."""
    return clean.select("extract_date").distinct().withColumn("run_at", at_time(F.col("extract_date")))


# ---------------------------------------------------------------------------------------------
# The maintained account table (dim_accounts): daily merges and their one-pass rebuild.

DIM_COLUMNS = [*ACCOUNT_COLUMNS, "updated_at"]
DIM_NODE = "model.finance.dim_accounts"
FOLD_AT = 0.5  # changes are folded into the account table once they take half as much room as it


def clean_extract_table(spark: SparkSession, root: str) -> ParquetTable:
    """Write the ingested extracts once, partitioned by extract_date, so each daily run prunes to its day."""
    table = ParquetTable(spark, fresh_path(spark, "account_extracts_clean"), partition_col="extract_date")
    table.replace_partitions(ingest_accounts(read_raw(spark, root, "account_extracts")))
    return table


def replay_account_merges(spark: SparkSession, root: str, when_changed: bool,
                          table: ParquetTable | None = None) -> ParquetTable:
    """Run the daily account merge once per extract date, in date order, at 06:00 of that date.

    Each run merges that extract (one row per account) into the table and publishes the result with the
    run time, so a stop between runs leaves the table as of the last completed run and a rerun on the
    same table resumes after it.  Change-aware runs append what has changed; read the table with
    :func:`frugal.operators.merge.current_rows`.
    """

    clean = clean_extract_table(spark, root)
    table = table or ParquetTable(spark, fresh_path(spark, "dim_accounts_when_changed" if when_changed
                                                    else "dim_accounts"))
    done = table.props().get("last_run")
    extracts = clean.read().select("extract_date", *ACCOUNT_COLUMNS)
    # Every run's source is checked for null or duplicate keys before the first write, in one pass.
    validate_keys(extracts, ["extract_date", ACCOUNT_KEY])
    dates = [str(r["extract_date"]) for r in extracts.select("extract_date").distinct().collect()]
    merge_run = partial(append_changes, fold_at=FOLD_AT) if when_changed else merge_into
    for d in sorted(dates):
        run_ts = f"{d} 06:00:00"
        if done is not None and run_ts <= done:
            continue
        source = clean.read({d}).select(*ACCOUNT_COLUMNS)
        spec = MergeSpec(keys=[ACCOUNT_KEY], when_changed=when_changed, audit_col="updated_at", run_ts=run_ts)
        merge_run(table, source, spec, unique_source=True, props={"last_run": run_ts})
    return table


def accounts_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The account table maintained by the default daily merge (every matched row rewritten and stamped)."""
    return replay_account_merges(spark, root, when_changed=False).read().select(*DIM_COLUMNS)


def accounts_merge_when_changed(spark: SparkSession, root: str) -> DataFrame:
    """The account table maintained by the change-aware daily merge (updated_at = last real change)."""
    table = replay_account_merges(spark, root, when_changed=True)
    return current_rows(table, [ACCOUNT_KEY], "updated_at").select(*DIM_COLUMNS)


# ---------------------------------------------------------------------------------------------
# The account table behind its contract.

@dataclass
class GatedAccounts:
    """The tables of the gated merge: accepted rows, rows held back, and which accounts are held back now."""
    accepted: ParquetTable
    quarantine: ParquetTable
    holds: ParquetTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> GatedAccounts:
        return cls(*[ParquetTable(spark, f"{folder}/{name}") for name in ("dim_accounts", "quarantine", "holds")])

    def merge(self, source: DataFrame, contract: list[DeclaredColumn], run_ts: str) -> None:
        """One run: rows of ``source`` that break a rule go to the quarantine, the others are merged.

        An account whose row is held back keeps its last accepted values.  ``source`` has one row for each
        account.  Of the three tables that of accepted rows is written last; a run that stopped before is repeated, and
        its quarantined rows are not written twice.
        """
        set_by_merge = "updated_at"
        broken = failed_rules([c for c in contract if c.column_name != set_by_merge])
        checked = source.withColumn("broken_rules", broken)
        held = F.size("broken_rules") > 0
        spec = MergeSpec(keys=[ACCOUNT_KEY], when_changed=True, audit_col=set_by_merge, run_ts=run_ts)
        done = {"last_run": run_ts}
        if self.quarantine.props().get("last_run", "") < run_ts:
            self.quarantine.append(checked.where(held).withColumn("run_at", F.lit(run_ts).cast("timestamp_ntz")), done)
        if self.holds.props().get("last_run", "") < run_ts:
            append_changes(self.holds, checked.select(ACCOUNT_KEY, held.alias("is_held")), spec, done, unique_source=True, fold_at=FOLD_AT)
        append_changes(self.accepted, checked.where(~held).drop("broken_rules"), spec, done, unique_source=True, fold_at=FOLD_AT)

    def read(self) -> DataFrame:
        """The account table with ``held_since``: when the rows held back since the last accepted one began."""
        holds = current_rows(self.holds, [ACCOUNT_KEY], "updated_at").where("is_held").select(
            ACCOUNT_KEY, F.col("updated_at").alias("held_since"))
        return current_rows(self.accepted, [ACCOUNT_KEY], "updated_at").select(*DIM_COLUMNS).join(holds, ACCOUNT_KEY, "left")


def accounts_gated_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The account table maintained by daily change-aware merges that let only rows keeping the contract through.

    A rerun in the same ``folder`` resumes after the last completed run.
    """
    tables = GatedAccounts.at(spark, folder or fresh_path(spark, "gated_accounts"))
    contract = load_contract(read_raw(spark, root, "contract_columns"), DIM_NODE)
    clean = clean_extract_table(spark, root)
    extracts = clean.read().select("extract_date", *ACCOUNT_COLUMNS)
    validate_keys(extracts, ["extract_date", ACCOUNT_KEY])
    done = tables.accepted.props().get("last_run", "")
    for run_ts in sorted(f"{day} 06:00:00" for day in clean.partition_values()):
        if run_ts > done:
            tables.merge(clean.read({run_ts[:10]}).select(*ACCOUNT_COLUMNS), contract, run_ts)
    return tables.read()


def rebuild_dim_accounts(clean: DataFrame, when_changed: bool = True) -> DataFrame:
    """The state the daily merges reach after the last extract, computed in one pass.

    Values are each account's row in its latest extract.  With ``when_changed`` the stamp is the run of
    the latest extract whose row differed from the account's previous extract row (or its first);
    otherwise it is the run of the latest extract containing the account.  Equal to replaying the
    merges, without writing the table once per day.
    """
    flagged = changed_flags(clean).withColumn("run_at", at_time(F.col("extract_date")))
    stamp = F.max(F.when(F.col("changed"), F.col("run_at"))) if when_changed else F.max("run_at")
    agg = flagged.groupBy(ACCOUNT_KEY).agg(
        F.max_by(F.struct(*ACCOUNT_VALUE_COLUMNS), F.col("extract_date")).alias("v"),
        stamp.alias("updated_at"))
    return agg.select(ACCOUNT_KEY, *[F.col(f"v.{c}").alias(c) for c in ACCOUNT_VALUE_COLUMNS], "updated_at")


def dim_accounts(spark: SparkSession, root: str, when_changed: bool = True) -> DataFrame:
    """The maintained account table (rebuilt in one pass from the raw extracts)."""
    return rebuild_dim_accounts(ingest_accounts(read_raw(spark, root, "account_extracts")), when_changed)


def merge_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per daily account merge: inserted, updated, unchanged and retained rows, and rows each merge stamps."""
    clean = ingest_accounts(read_raw(spark, root, "account_extracts"))
    flagged = changed_flags(clean)
    per_day = flagged.groupBy("extract_date").agg(
        F.count_if("is_first").alias("inserted"),
        F.count_if(~F.col("is_first") & F.col("changed")).alias("updated"),
        F.count_if(~F.col("is_first") & ~F.col("changed")).alias("unchanged"))
    # Target size before a run = accounts first seen on earlier days (one row per day, small).
    before = F.coalesce(F.sum("inserted").over(
        Window.orderBy("extract_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    out = per_day.withColumn("retained", before - F.col("updated") - F.col("unchanged"))
    return out.select(
        "extract_date", "inserted", "updated", "unchanged", F.col("retained").cast("bigint").alias("retained"),
        (F.col("inserted") + F.col("updated") + F.col("unchanged")).alias("stamped_default"),
        (F.col("inserted") + F.col("updated")).alias("stamped_when_changed"))


def merge_audit_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the stamp of the default merge (last run) beside the change-aware one (last change)."""
    clean = ingest_accounts(read_raw(spark, root, "account_extracts"))
    flagged = changed_flags(clean).withColumn("run_at", at_time(F.col("extract_date")))
    agg = flagged.groupBy(ACCOUNT_KEY).agg(
        F.max("run_at").alias("last_run_at"),
        F.max(F.when(F.col("changed"), F.col("run_at"))).alias("last_change_at"))
    return agg.withColumn("idle_days",
                          F.timestamp_diff("DAY", F.col("last_change_at"), F.col("last_run_at")).cast("int"))


# SQL statements of what the jobs above return, over the raw tables as views (used to check them).

_CLEAN_EXTRACTS_SQL = """
  SELECT *, row_number() OVER (PARTITION BY account_code, extract_date
                               ORDER BY source_updated_at DESC NULLS LAST) AS rn_in_extract
  FROM (SELECT DISTINCT * FROM account_extracts)
"""

ACCOUNT_EXTRACT_INGEST_SQL = """
WITH c AS (SELECT account_code, extract_date, count(*) AS copies, count(DISTINCT x) > 1 AS conflicting
           FROM (SELECT account_code, extract_date, a AS x FROM account_extracts a) GROUP BY 1, 2),
r AS (""" + _CLEAN_EXTRACTS_SQL + """)
SELECT r.account_code, r.extract_date, extract_kind, account_name, parent_account_code, email, country_code,
       segment, status, credit_limit, tags, source_updated_at, extracted_at, copies, conflicting
FROM r JOIN c USING (account_code, extract_date) WHERE rn_in_extract = 1
"""

ACCOUNTS_FULL_REFRESH_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY account_code
                               ORDER BY extract_date DESC, source_updated_at DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM account_extracts))
SELECT account_code, account_name, parent_account_code, email, country_code, segment, status, credit_limit,
       tags, source_updated_at, extract_date AS last_extract_date
FROM r WHERE rn = 1
"""

FLAGGED_EXTRACTS_SQL = """
WITH r AS (""" + _CLEAN_EXTRACTS_SQL + """),
c AS (SELECT * FROM r WHERE rn_in_extract = 1),
f AS (
  SELECT *, lag(extract_date) OVER w IS NULL AS is_first,
         lag(struct_pack(account_name, parent_account_code, email, country_code, segment, status, credit_limit,
                         tags, source_updated_at)) OVER w AS prev
  FROM c WINDOW w AS (PARTITION BY account_code ORDER BY extract_date)),
g AS (
  SELECT *, is_first OR prev IS DISTINCT FROM struct_pack(account_name, parent_account_code, email, country_code,
                                                          segment, status, credit_limit, tags,
                                                          source_updated_at) AS changed,
         CAST(extract_date AS TIMESTAMP) + INTERVAL 6 HOUR AS run_at
  FROM f)
"""

MERGE_CHANGE_SUMMARY_SQL = FLAGGED_EXTRACTS_SQL + """,
d AS (
  SELECT extract_date, count(*) FILTER (WHERE is_first) AS inserted,
         count(*) FILTER (WHERE NOT is_first AND changed) AS updated,
         count(*) FILTER (WHERE NOT is_first AND NOT changed) AS unchanged
  FROM g GROUP BY extract_date)
SELECT extract_date, inserted, updated, unchanged,
       CAST(coalesce(sum(inserted) OVER (ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            - updated - unchanged AS BIGINT) AS retained,
       inserted + updated + unchanged AS stamped_default, inserted + updated AS stamped_when_changed
FROM d
"""

ACCOUNTS_MERGE_WHEN_CHANGED_SQL = FLAGGED_EXTRACTS_SQL + """
SELECT account_code, arg_max_null(account_name, extract_date) AS account_name,
       arg_max_null(parent_account_code, extract_date) AS parent_account_code, arg_max_null(email, extract_date) AS email,
       arg_max_null(country_code, extract_date) AS country_code, arg_max_null(segment, extract_date) AS segment,
       arg_max_null(status, extract_date) AS status, arg_max_null(credit_limit, extract_date) AS credit_limit,
       arg_max_null(tags, extract_date) AS tags, arg_max_null(source_updated_at, extract_date) AS source_updated_at,
       max(run_at) FILTER (WHERE changed) AS updated_at
FROM g GROUP BY account_code
"""

ACCOUNTS_MERGE_UPSERT_SQL = ACCOUNTS_MERGE_WHEN_CHANGED_SQL.replace(
    "max(run_at) FILTER (WHERE changed) AS updated_at", "max(run_at) AS updated_at")

MERGE_AUDIT_TIMESTAMP_SQL = FLAGGED_EXTRACTS_SQL + """
SELECT account_code, max(run_at) AS last_run_at, max(run_at) FILTER (WHERE changed) AS last_change_at,
       CAST(date_diff('day', max(run_at) FILTER (WHERE changed), max(run_at)) AS INTEGER) AS idle_days
FROM g GROUP BY account_code
"""

EXTRACT_DIFF_SQL = """
WITH r AS (""" + _CLEAN_EXTRACTS_SQL.replace("FROM account_extracts)", "FROM account_extracts WHERE extract_kind = 'full')") + """),
c AS (SELECT account_code, extract_date,
             struct_pack(account_name, parent_account_code, email, country_code, segment, status, credit_limit, tags,
                         source_updated_at) AS v
      FROM r WHERE rn_in_extract = 1),
p AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT extract_date AS d FROM c)),
cur AS (SELECT account_code, p.d, p.prev, v FROM c JOIN p ON c.extract_date = p.d WHERE p.prev IS NOT NULL),
prv AS (SELECT account_code, p.d, p.prev, v AS pv FROM c JOIN p ON c.extract_date = p.prev),
b AS (SELECT coalesce(cur.d, prv.d) AS d, coalesce(cur.prev, prv.prev) AS prev, v, pv
      FROM cur FULL JOIN prv ON cur.account_code = prv.account_code AND cur.d = prv.d)
SELECT d AS extract_date, prev AS previous_date,
       count(*) FILTER (WHERE pv IS NULL) AS added, count(*) FILTER (WHERE v IS NULL) AS removed,
       count(*) FILTER (WHERE v IS NOT NULL AND pv IS NOT NULL AND v IS DISTINCT FROM pv) AS changed,
       count(*) FILTER (WHERE v IS NOT NULL AND pv IS NOT NULL AND v IS NOT DISTINCT FROM pv) AS unchanged
FROM b GROUP BY 1, 2
"""
