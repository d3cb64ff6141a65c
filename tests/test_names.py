"""Account names: numbering all accounts, on names made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from frugal.functions.collation import ci
from frugal.operators.numbering import numbered
from frugal.plans import collated, names


def test_directory_equals_the_sorted_accounts(spark, sf0001):
    found = sorted(names.account_name_ranks(spark, sf0001).collect())
    accounts = collated.accounts_table(spark, sf0001).select("account_code", "account_name").collect()
    assert [r.position for r in found] == list(range(1, len(accounts) + 1))
    assert sorted((r.account_code, str(r.account_name)) for r in found) == sorted((a, str(n)) for a, n in accounts)
    first = {(r.position, r.account_code, r.account_name) for r in collated.ci_order_accounts(spark, sf0001).collect()}
    assert first == {tuple(r) for r in found[:100]}


def test_case_changes_no_position(spark):
    rows = [(k, None if k % 3 == 0 else ["Ärger", "BETA", "alpha", "Zoo"][k % 4]) for k in range(500)]
    df = spark.createDataFrame(rows, "code long, name string").repartition(7)
    for change in (F.upper, F.lower):
        out = numbered(df.withColumn("name", change("name")), [ci("name").asc_nulls_last(), F.col("code")]).collect()
        expected = sorted(rows, key=lambda r: (r[1] is None, {"alpha": 0, "Ärger": 1, "BETA": 2, "Zoo": 3}.get(r[1]), r[0]))
        assert [r.code for r in sorted(out, key=lambda r: r.position)] == [code for code, _ in expected]
    assert numbered(df.limit(0), [F.col("code")]).count() == 0
