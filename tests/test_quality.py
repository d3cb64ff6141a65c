"""Contracts: schema problems, rule counts, and blocked writes."""

from __future__ import annotations

import pytest

from frugal.operators import quality as Q
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable

CONTRACT = [Q.DeclaredColumn("id", 1, "bigint", True, None, None, None),
            Q.DeclaredColumn("status", 2, "string", True, "und:ci", ("active", "closed"), None),
            Q.DeclaredColumn("limit", 3, "decimal(18,2)", False, None, None, 0.0)]


def test_rule_failures_and_blocked_write(spark):
    df = spark.createDataFrame([(1, "active", 5.0), (2, "ACTIVE", -1.0), (3, None, None)],
                               "id bigint, status string, limit double").selectExpr(
        "id", "status", "cast(limit as decimal(18,2)) as limit")
    table = ParquetTable(spark, fresh_path(spark, "contract"))
    report = {(r["column_name"], r["rule"]): (r["failures"], r["passed"])
              for r in Q.enforce_contract(spark, df, CONTRACT, table).collect()}
    assert report == {("id", "not_null"): (0, False), ("status", "not_null"): (1, False),
                      ("status", "accepted_values"): (1, False), ("limit", "min_value"): (1, False)}
    assert not table.exists()
    marked = {r["id"]: r["f"] for r in df.select("id", Q.failed_rules(CONTRACT).alias("f")).collect()}
    assert marked == {1: [], 2: ["accepted_values:status", "min_value:limit"], 3: ["not_null:status"]}


def test_schema_problems_and_blocking_types(spark):
    df = spark.createDataFrame([(1, "a", "x")], "id int, status string, extra string")
    problems = {(c, p) for c, p, _, _ in Q.schema_problems(df.schema, CONTRACT)}
    assert problems == {("id", "type"), ("status", "collation"), ("limit", "missing"), ("extra", "extra")}
    with pytest.raises(Q.ContractError):
        Q.enforce_contract(spark, df, CONTRACT)
