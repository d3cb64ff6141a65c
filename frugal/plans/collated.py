"""Jobs on case-insensitive columns: the collated account table and what it enables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frugal.functions.collation import ci, collate_columns, lower_key, plain
from frugal.operators import collation_ops as C
from frugal.plans.accounts import ACCOUNT_KEY, current_accounts, dim_accounts
from frugal.plans.ledger import ledger_fact
from frugal.plans.reference import country_regions, eur_amounts
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable
from frugal.sources.raw import read_raw

DIM_NODE = "model.finance.dim_accounts"
COLLATED_OUTPUT = ["account_code", "account_name", "email", "country_code", "segment", "status", "updated_at"]


def declared_collations(spark: SparkSession, root: str, node_id: str = DIM_NODE) -> dict[str, str]:
    """Columns a node declares case-insensitive in the build catalog (a one-row lookup)."""
    row = (read_raw(spark, root, "node_catalog").where(F.col("node_id") == node_id)
           .select("collated_columns").collect())
    cols = (row[0]["collated_columns"] or []) if row else []
    return {c: "und:ci" for c in cols}


def accounts_table(spark: SparkSession, root: str) -> DataFrame:
    return current_accounts(read_raw(spark, root, "account_extracts")).drop("last_extract_date")


def stored_dim_accounts(spark: SparkSession, root: str) -> ParquetTable:
    """Write the maintained account table with its declared collations in the stored schema."""
    table = ParquetTable(spark, fresh_path(spark, "dim_accounts_collated"))
    table.overwrite(collate_columns(dim_accounts(spark, root), declared_collations(spark, root)))
    return table


def collate_dim_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The account table stored with segment, email and country_code case-insensitive, read back."""
    return stored_dim_accounts(spark, root).read().select(*COLLATED_OUTPUT)


def ci_filter_segment(spark: SparkSession, root: str) -> DataFrame:
    """Accounts in segment 'smb' in any case, filtered on the stored collated column."""
    stored = stored_dim_accounts(spark, root).read()
    return C.ci_filter(stored, "segment", "smb").select(ACCOUNT_KEY, plain("segment").alias("segment"))


def upper_filter_segment(spark: SparkSession, root: str) -> DataFrame:
    """The control: accounts whose upper-cased (binary) segment equals 'SMB'."""
    return C.upper_filter(dim_accounts(spark, root), "segment", "SMB").select(ACCOUNT_KEY, "segment")


def ci_join_ledger_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger entries joined to accounts on account code regardless of case."""
    entries = ledger_fact(spark, root, ["account_code"]).select(
        "entry_id", F.col("account_code").alias("entry_account_code"))
    accts = accounts_table(spark, root).select("account_code", "segment")
    delivered = read_raw(spark, root, "ledger_entries").select(F.col("account_code").alias("entry_account_code"))
    joined = C.ci_join(entries, accts, "entry_account_code", "account_code", spellings=delivered)
    return joined.select("entry_id", "entry_account_code", "account_code", "segment")


def ci_order_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 accounts by name in case-insensitive order, numbered from 1."""
    ordered = C.ci_order_by(accounts_table(spark, root), "account_name", ACCOUNT_KEY, limit=100)
    return ordered.select("position", ACCOUNT_KEY, "account_name")


def recollate_dim_accounts(spark: SparkSession, root: str) -> DataFrame:
    """A collation change on a stored table takes effect on a full refresh, not on an incremental run."""
    source = accounts_table(spark, root)
    table = ParquetTable(spark, fresh_path(spark, "dim_accounts_recollate"))
    report = []
    for step, collations, full in (("initial", {"segment": None}, True),
                                   ("incremental", {"segment": "und:ci"}, False),
                                   ("full_refresh", {"segment": "und:ci"}, True)):
        C.recollate_table(table, source, collations, keys=[ACCOUNT_KEY], full_refresh=full)
        stored = table.read()
        counts = stored.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col("segment") == F.lit("smb")).alias("matches")).collect()[0]
        report.append((step, C.stored_collation(table, "segment"), counts["rows"], counts["matches"]))
    return spark.createDataFrame(report, "step string, segment_collation string, rows bigint, matches bigint")


def ci_segment_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per segment grouped case-insensitively, with the number of spellings of each."""
    accts = accounts_table(spark, root)
    g = accts.groupBy(ci("segment").alias("g")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct(plain("segment")).alias("spellings"),
        F.min(plain("segment")).alias("first_spelling"))
    return g.select(lower_key("first_spelling").alias("segment_key"), "accounts", "spellings", "first_spelling")


def case_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Values of segment, country_code and email spelled in several cases across all extract rows."""
    raw = read_raw(spark, root, "account_extracts")
    long = raw.select(F.expr("stack(3, 'segment', segment, 'country_code', country_code, 'email', email)")
                      .alias("column_name", "value")).where(F.col("value").isNotNull())
    # Pre-aggregate exact spellings first: the case-insensitive grouping then sees one row per spelling.
    spellings = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    g = spellings.groupBy("column_name", ci("value").alias("g")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list(plain("value"))).alias("spellings"),
        F.sum("n").alias("rows"),
        F.min(plain("value")).alias("first"))
    return g.where(F.col("variants") > 1).select(
        "column_name", lower_key("first").alias("value_key"), "spellings", "rows")


def _posted_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Entries and euros of posted invoices and fees, summed up per account code as some codes have very many."""
    eur = eur_amounts(spark, root)
    return eur.where(F.col("entry_type").isin("invoice", "fee") & (F.col("status") == "posted")) \
        .groupBy(F.col("account_code").alias("entry_account_code")) \
        .agg(F.count("*").alias("entries"), F.sum("amount_eur").alias("amount_eur"))


def revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Posted invoice and fee revenue in euros per segment, codes matched and segments grouped ignoring case."""
    accts = accounts_table(spark, root).select("account_code", "segment")
    joined = C.ci_join(_posted_revenue(spark, root), accts, "entry_account_code", "account_code", how="left")
    g = joined.groupBy(ci("segment").alias("g")).agg(
        F.count_distinct("account_code").alias("accounts"),
        F.sum("entries").alias("entries"),
        F.coalesce(F.sum("amount_eur"), F.lit(0.0)).alias("revenue_eur"),
        F.min(plain("segment")).alias("first"))
    return g.select(lower_key("first").alias("segment_key"), "accounts", "entries", "revenue_eur")


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Posted invoice and fee revenue in euros per sales region (country matched ignoring case)."""
    regions = country_regions(spark, root).where(F.col("file_name") == "country_regions.csv") \
        .select(F.col("country_code").alias("region_country"), "region")
    accts = C.ci_join(accounts_table(spark, root).select("account_code", "country_code"), regions,
                      "country_code", "region_country", how="left").select("account_code", "region")
    joined = C.ci_join(_posted_revenue(spark, root), accts, "entry_account_code", "account_code", how="left")
    return joined.groupBy("region").agg(
        F.count_distinct("account_code").alias("accounts"),
        F.sum("entries").alias("entries"),
        F.coalesce(F.sum("amount_eur"), F.lit(0.0)).alias("revenue_eur"))


def ledger_orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Entry account codes with no exactly matching account, and the account they match ignoring case."""
    codes = ledger_fact(spark, root, ["account_code"]).groupBy("account_code").agg(F.count(F.lit(1)).alias("entries"))
    accts = accounts_table(spark, root).select("account_code")
    small = accts
    orphans = codes.join(small, "account_code", "left_anti")
    matched = C.ci_join(orphans, accts.select(F.col("account_code").alias("ci_account_code")),
                        "account_code", "ci_account_code", how="left")
    return matched.groupBy("account_code", "entries").agg(F.min("ci_account_code").alias("ci_account_code"))
