"""Contracts and data tests.

A contract declares a model's columns (name, type, collation) and row rules: ``not_null``,
``accepted_values`` (exact text) and ``min_value`` (inclusive lower bound).  A rule that evaluates to
null passes, as in SQL, so null never fails ``accepted_values`` or ``min_value``.

Enforcement first compares names and types (a missing or retyped declared column fails before any row
is read), then counts every rule's failures in a single aggregation pass, and writes the table only when
all counts are zero.  Otherwise the stored table is left as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frugal.functions.collation import CI
from frugal.sources.parquet_table import ParquetTable


class ContractError(ValueError):
    """The built table does not have the declared columns or types."""


@dataclass(frozen=True)
class DeclaredColumn:
    column_name: str
    ordinal: int
    data_type: str
    not_null: bool
    collation: str | None
    accepted_values: tuple[str, ...] | None
    min_value: float | None


def load_contract(contract_columns: DataFrame, node_id: str) -> list[DeclaredColumn]:
    """The declared columns of one node (a contract is a handful of rows)."""
    rows = contract_columns.where(F.col("node_id") == node_id).dropDuplicates(["column_name"]).collect()
    out = [DeclaredColumn(r["column_name"], r["ordinal"], r["data_type"], bool(r["not_null"]), r["collation"],
                          tuple(r["accepted_values"]) if r["accepted_values"] is not None else None,
                          r["min_value"]) for r in rows]
    return sorted(out, key=lambda c: c.ordinal)


def type_name(dtype: T.DataType) -> str:
    """Spark SQL type name without collation, normalised for comparison."""
    if isinstance(dtype, T.StringType):
        return "string"
    return dtype.simpleString()


def _norm(name: str | None) -> str | None:
    return None if name is None else "".join(name.lower().split())


def schema_problems(schema: T.StructType, contract: list[DeclaredColumn]) -> list[tuple]:
    """``(column_name, problem, declared_type, built_type)`` for missing, extra, retyped or recollated columns."""
    built = {f.name.lower(): f for f in schema.fields}
    declared = {c.column_name.lower(): c for c in contract}
    out = []
    for key, c in declared.items():
        f = built.get(key)
        if f is None:
            out.append((c.column_name, "missing", c.data_type, None))
            continue
        if _norm(type_name(f.dataType)) != _norm(c.data_type):
            out.append((c.column_name, "type", c.data_type, type_name(f.dataType)))
        built_ci = isinstance(f.dataType, T.StringType) and f.dataType.collation == CI
        if (c.collation == "und:ci") != built_ci:
            out.append((c.column_name, "collation", c.data_type, type_name(f.dataType)))
    for key, f in built.items():
        if key not in declared:
            out.append((f.name, "extra", None, type_name(f.dataType)))
    return out


def rule_checks(contract: list[DeclaredColumn]) -> list[tuple[str, str, Column]]:
    """``(column_name, rule, failing)`` for every declared rule; ``failing`` is true on a failing row."""
    checks = []
    for c in contract:
        col = F.col(c.column_name)
        if c.not_null:
            checks.append((c.column_name, "not_null", col.isNull()))
        if c.accepted_values is not None:
            checks.append((c.column_name, "accepted_values",
                           col.isNotNull() & ~col.cast("string").isin(list(c.accepted_values))))
        if c.min_value is not None:
            checks.append((c.column_name, "min_value", col.isNotNull() & (col.cast("double") < F.lit(c.min_value))))
    return checks


def rule_failures(df: DataFrame, contract: list[DeclaredColumn]) -> list[tuple[str, str, int]]:
    """Failures per rule, counted in one pass over ``df``."""
    checks = rule_checks(contract)
    if not checks:
        return []
    counts = df.agg(*[F.count_if(failing).alias(f"c{i}") for i, (_, _, failing) in enumerate(checks)]).collect()[0]
    return [(name, rule, int(counts[f"c{i}"])) for i, (name, rule, _) in enumerate(checks)]


def require_contract(df: DataFrame, contract: list[DeclaredColumn]) -> DataFrame:
    """``df`` itself if it keeps ``contract``; otherwise raise ``ContractError`` before anything is written."""
    broken = [p for p in schema_problems(df.schema, contract) if p[1] in ("missing", "type")] \
        or [f for f in rule_failures(df, contract) if f[2]]
    if broken:
        raise ContractError(f"contract violated: {broken}")
    return df


def enforce_contract(spark: SparkSession, df: DataFrame, contract: list[DeclaredColumn],
                     table: ParquetTable | None = None) -> DataFrame:
    """Check ``df`` against ``contract`` and write it to ``table`` only if every rule passes.

    Returns ``column_name, rule, failures, passed``.  Raises ``ContractError`` when a declared column is
    missing or has another type.
    """
    blocking = [p for p in schema_problems(df.schema, contract) if p[1] in ("missing", "type")]
    if blocking:
        raise ContractError(f"contract violated before row checks: {blocking}")
    failures = rule_failures(df, contract)
    passed = all(n == 0 for _, _, n in failures)
    if passed and table is not None:
        table.overwrite(df)
    return spark.createDataFrame([(c, r, n, passed) for c, r, n in failures],
                                 "column_name string, rule string, failures bigint, passed boolean")


def failed_rules(contract: list[DeclaredColumn]) -> Column:
    """Sorted array of ``'rule:column'`` for the rules a row fails (empty when it passes)."""
    labels = [F.when(failing, F.lit(f"{rule}:{name}")) for name, rule, failing in rule_checks(contract)]
    return F.array_sort(F.array_compact(F.array(*labels))) if labels else F.array().cast("array<string>")
