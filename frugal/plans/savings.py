"""What merging only changed rows saves: rows and bytes that a merge would rewrite though nothing in them changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frugal.functions.cost import TIB, attach_prices
from frugal.functions.timeparts import at_time
from frugal.plans.accounts import ACCOUNT_COLUMNS, FLAGGED_EXTRACTS_SQL, changed_flags, ingest_accounts
from frugal.plans.ledger import FACT_COLUMNS
from frugal.plans.ledger_runs import MERGED_VERSIONS_SQL, merged_versions, run_schedule
from frugal.sources.raw import read_raw


def row_bytes(df: DataFrame, columns: list[str]) -> Column:
    """Size of a row: text its UTF-8 bytes and 2, decimals 16, other values 8, arrays their elements, nulls 0."""
    def size(value: Column, dtype: T.DataType) -> Column:
        if isinstance(dtype, T.ArrayType):
            own = F.aggregate(value, F.lit(0), lambda total, x: total + size(x, dtype.elementType))
        elif isinstance(dtype, T.StringType):
            own = F.octet_length(value) + 2
        else:
            own = F.when(value.isNotNull(), 16 if isinstance(dtype, T.DecimalType) else 8)
        return F.coalesce(own, F.lit(0))

    return sum((size(F.col(c), df.schema[c].dataType) for c in columns), F.lit(0)).cast("bigint")


def merge_rewrite_savings(spark: SparkSession, root: str) -> DataFrame:
    """Per model and daily run, rows and bytes that the default and the change-aware merge write, and their price.

    Runs without source rows are listed with zeros; money is null while no price is in effect.
    """
    extracts = changed_flags(ingest_accounts(read_raw(spark, root, "account_extracts")))
    versions = merged_versions(read_raw(spark, root, "ledger_entries"))
    rows = extracts.select(
        F.lit("dim_accounts").alias("model"), at_time(F.col("extract_date")).alias("run_at"), F.lit(1).alias("n"),
        row_bytes(extracts, ACCOUNT_COLUMNS).alias("size"), "changed",
    ).unionByName(versions.select(
        F.lit("fct_ledger_entries").alias("model"), F.col("_run").alias("run_at"), F.lit(1).alias("n"),
        row_bytes(versions, FACT_COLUMNS).alias("size"), (F.col("kind") != "unchanged").alias("changed"),
    )).unionByName(run_schedule(spark).select(
        F.lit("fct_ledger_entries").alias("model"), "run_at", F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("size"),
        F.lit(True).alias("changed")))
    runs = rows.groupBy("model", "run_at").agg(
        F.sum("n").alias("rows_default"), F.sum(F.when(F.col("changed"), F.col("n")).otherwise(0)).alias("rows_when_changed"),
        F.sum("size").alias("bytes_default"),
        F.sum(F.when(F.col("changed"), F.col("size")).otherwise(0)).alias("bytes_when_changed"))
    price = F.col("price_bytes").cast("double")
    return attach_prices(runs, read_raw(spark, root, "rate_card"), at="run_at").select(
        "model", F.to_date("run_at").alias("run_date"), "rows_default", "rows_when_changed", "bytes_default",
        "bytes_when_changed", (F.col("bytes_default") / TIB * price).alias("cost_default_usd"),
        ((F.col("bytes_default") - F.col("bytes_when_changed")) / TIB * price).alias("saved_usd"))


# SQL statement of what merge_rewrite_savings returns, over the raw tables as views.

def _text_bytes(*columns: str) -> str:
    return " + ".join(f"coalesce(strlen({c}) + 2, 0)" for c in columns)


def _fixed_bytes(width: int, *columns: str) -> str:
    return " + ".join(f"if({c} IS NULL, 0, {width})" for c in columns)


MERGE_REWRITE_SAVINGS_SQL = f"""
WITH s AS (
  SELECT 'dim_accounts' AS model, run_at, 1 AS n, changed,
         {_text_bytes("account_code", "account_name", "parent_account_code", "email", "country_code", "segment", "status")}
         + {_fixed_bytes(16, "credit_limit")} + {_fixed_bytes(8, "source_updated_at")}
         + coalesce(list_sum(list_transform(tags, lambda x: coalesce(strlen(x) + 2, 0))), 0) AS size
  FROM ({FLAGGED_EXTRACTS_SQL} SELECT * FROM g)
  UNION ALL
  SELECT 'fct_ledger_entries', run_at, 1, kind <> 'unchanged',
         {_text_bytes("account_code", "entry_type", "currency", "status", "memo")} + {_fixed_bytes(16, "amount")}
         + {_fixed_bytes(8, "entry_id", "batch_id", "delivered_at", "booked_at")}
  FROM ({MERGED_VERSIONS_SQL} SELECT * FROM k)
  UNION ALL SELECT 'fct_ledger_entries', run_at, 0, true, 0 FROM ({MERGED_VERSIONS_SQL} SELECT * FROM runs)),
d AS (SELECT model, run_at, sum(n) AS rows_default, sum(if(changed, n, 0)) AS rows_when_changed,
             sum(size) AS bytes_default, sum(if(changed, size, 0)) AS bytes_when_changed FROM s GROUP BY 1, 2)
SELECT model, CAST(run_at AS DATE) AS run_date, CAST(rows_default AS BIGINT) AS rows_default,
       CAST(rows_when_changed AS BIGINT) AS rows_when_changed, CAST(bytes_default AS BIGINT) AS bytes_default,
       CAST(bytes_when_changed AS BIGINT) AS bytes_when_changed,
       bytes_default / 1099511627776.0 * CAST(unit_price AS DOUBLE) AS cost_default_usd,
       (bytes_default - bytes_when_changed) / 1099511627776.0 * CAST(unit_price AS DOUBLE) AS saved_usd
FROM d LEFT JOIN rate_card c ON c.sku = 'bytes_read_tib' AND c.effective_from <= run_at
                             AND (c.effective_to IS NULL OR run_at < c.effective_to)
"""
