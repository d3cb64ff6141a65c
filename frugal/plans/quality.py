"""Contract enforcement, schema checks, generic data tests and quarantines for the contracted models."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frugal.operators import quality as Q
from frugal.plans.accounts import dim_accounts
from frugal.plans.ledger import ledger_fact
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable
from frugal.sources.raw import read_raw

DIM_NODE = "model.finance.dim_accounts"
FACT_NODE = "model.finance.fct_ledger_entries"
MODEL_NODES = {"dim_accounts": DIM_NODE, "fct_ledger_entries": FACT_NODE}
_TEST_NAME = re.compile(r"^(not_null|unique|accepted_values|relationships)_(dim_accounts|fct_ledger_entries)_(.+)$")


def _contract(spark: SparkSession, root: str, node_id: str) -> list[Q.DeclaredColumn]:
    return Q.load_contract(read_raw(spark, root, "contract_columns"), node_id)


def built_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The contracted models as built: the maintained account table and the current ledger fact."""
    return {"dim_accounts": dim_accounts(spark, root), "fct_ledger_entries": ledger_fact(spark, root)}


def contract_enforce_dim_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Violations per declared rule of the account table; the table is written only if all pass."""
    table = ParquetTable(spark, fresh_path(spark, "dim_accounts_enforced"))
    return Q.enforce_contract(spark, dim_accounts(spark, root), _contract(spark, root, DIM_NODE), table)


def contract_enforce_fct_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Violations per declared rule of the ledger fact; the fact is written only if all pass."""
    table = ParquetTable(spark, fresh_path(spark, "fct_ledger_enforced"))
    return Q.enforce_contract(spark, ledger_fact(spark, root), _contract(spark, root, FACT_NODE), table)


def contract_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing, extra, retyped or differently collated columns of each contracted model."""
    enforced = [r["node_id"] for r in read_raw(spark, root, "node_catalog")
                .where(F.col("contract_enforced")).select("node_id").collect()]
    models = built_models(spark, root)
    by_node = {v: k for k, v in MODEL_NODES.items()}
    rows = []
    for node_id in enforced:
        name = by_node.get(node_id)
        if name is None:
            continue
        for column, problem, declared, built in Q.schema_problems(models[name].schema, _contract(spark, root, node_id)):
            rows.append((node_id, column, problem, declared, built))
    return spark.createDataFrame(
        rows, "node_id string, column_name string, problem string, declared_type string, built_type string")


def declared_tests(spark: SparkSession, root: str) -> list[tuple[str, str, str, str]]:
    """``(test_name, kind, model, column)`` for the generic tests in the catalog."""
    names = [r["node_name"] for r in read_raw(spark, root, "node_catalog")
             .where(F.col("resource_type") == "test").select("node_name").collect()]
    out = []
    for n in sorted(names):
        m = _TEST_NAME.match(n)
        if m:
            out.append((n, m.group(1), m.group(2), m.group(3)))
    return out


def failing_values(models: dict[str, DataFrame], tests: list[tuple[str, str, str, str]],
                   accepted: dict[str, list[str]]) -> DataFrame:
    """``test_name, failing_value, rows`` of generic tests; rows are the model rows that hold the value.

    Each model is read once for all its tests: every row gives the value that each test looks at, and the
    values are counted before they are shuffled.  ``accepted`` lists the values that a test accepts.
    """
    counted = None
    for model, df in models.items():
        values = [F.struct(F.lit(name).alias("test_name"), F.lit(kind == "not_null").alias("wants_null"),
                           F.col(column).cast("string").alias("failing_value"))
                  for name, kind, of, column in tests if of == model]
        if values:
            part = (df.select(F.explode(F.array(*values)).alias("t")).select("t.*")
                    .where(F.col("failing_value").isNull() == F.col("wants_null"))
                    .groupBy("test_name", "failing_value").agg(F.count(F.lit(1)).alias("rows")))
            counted = part if counted is None else counted.unionByName(part)
    named = {kind: [t[0] for t in tests if t[1] == kind] for kind in ("not_null", "unique", "relationships")}
    fails = (F.col("test_name").isin(named["not_null"])
             | (F.col("test_name").isin(named["unique"]) & (F.col("rows") > 1)))
    for name, values in accepted.items():
        fails = fails | ((F.col("test_name") == name) & ~F.col("failing_value").isin(values))
    if named["relationships"]:
        parents = models["dim_accounts"].where("account_code is not null").select(
            F.explode(F.array(*map(F.lit, named["relationships"]))).alias("test_name"),
            F.col("account_code").cast("string").alias("failing_value"), F.lit(True).alias("is_parent"))
        counted = counted.join(parents, ["test_name", "failing_value"], "left")
        fails = fails | (F.col("test_name").isin(named["relationships"]) & F.col("is_parent").isNull())
    return counted.where(fails).select("test_name", "failing_value", "rows")


FAILURE_SCHEMA = "test_name string, failing_value string, rows bigint"


def stored_failures(spark: SparkSession, root: str, models: dict[str, DataFrame],
                    tests: list[tuple[str, str, str, str]]) -> DataFrame:
    """The failing values of ``tests``, written to one folder for each failing test and read back."""
    if not tests:
        return spark.createDataFrame([], FAILURE_SCHEMA)
    declared = {m: {c.column_name: c for c in _contract(spark, root, node)} for m, node in MODEL_NODES.items()}
    accepted = {name: list(declared[model][column].accepted_values or [])
                for name, kind, model, column in tests if kind == "accepted_values"}
    table = ParquetTable(spark, fresh_path(spark, "test_failures"), partition_col="test_name")
    table.overwrite(failing_values(models, tests, accepted))
    return table.read()


def tested_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tested models; the account table is written down, as it is also the parent of other columns."""
    dim = ParquetTable(spark, fresh_path(spark, "tested_dim_accounts"))
    dim.overwrite(dim_accounts(spark, root))
    return {"dim_accounts": dim.read(), "fct_ledger_entries": ledger_fact(spark, root)}


def data_test_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failing values of every generic data test, each test's values written to its own failure folder."""
    return stored_failures(spark, root, tested_models(spark, root), declared_tests(spark, root))


def summarised(failures: DataFrame, tests: list[tuple[str, str, str, str]]) -> DataFrame:
    """``test_name, model, column_name, failures, status`` of ``tests``.

    A unique test counts surplus rows: the rows of repeated values minus one for each value.
    """
    counts = failures.groupBy("test_name").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("values"))
    listed = failures.sparkSession.createDataFrame(tests, "test_name string, kind string, model string, column_name string")
    number = F.col("rows") - F.when(F.col("kind") == "unique", F.col("values")).otherwise(0)
    return listed.join(counts, "test_name", "left").select(
        "test_name", "model", "column_name", F.coalesce(number, F.lit(0)).cast("bigint").alias("failures"),
        F.when(F.coalesce(number, F.lit(0)) == 0, "pass").otherwise("fail").alias("status"))


def data_tests_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failures per generic data test and its pass/fail status."""
    return summarised(data_test_failures(spark, root), declared_tests(spark, root))


def contract_violation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Account rows breaking the contract, with the rules each breaks; only passing rows reach the model."""
    contract = _contract(spark, root, DIM_NODE)
    marked = dim_accounts(spark, root).withColumn("failed_rules", Q.failed_rules(contract))
    base = fresh_path(spark, "dim_accounts_quarantine")
    quarantine = ParquetTable(spark, f"{base}/quarantine")
    quarantine.overwrite(marked.where(F.size("failed_rules") > 0))
    ParquetTable(spark, f"{base}/model").overwrite(marked.where(F.size("failed_rules") == 0).drop("failed_rules"))
    return quarantine.read().select("account_code", "failed_rules", "segment", "status", "credit_limit")
