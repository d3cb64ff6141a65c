"""Jobs on account names: the directory of all accounts by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frugal.functions.collation import ci
from frugal.operators.numbering import numbered
from frugal.plans.collated import accounts_table
from frugal.sources.raw import ACCOUNT_KEY


def account_name_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every account numbered by name regardless of case, nulls last and equal names by code."""
    accounts = accounts_table(spark, root).select(ACCOUNT_KEY, "account_name")
    return numbered(accounts, [ci("account_name").asc_nulls_last(), F.col(ACCOUNT_KEY).asc()]).select(
        "position", ACCOUNT_KEY, "account_name")
