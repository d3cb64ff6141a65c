"""Generic data tests on hand-built models and, over the test tables, against pandas."""

from __future__ import annotations

import pandas as pd

from frugal.plans import quality

TESTS = [("t_null", "not_null", "fct_ledger_entries", "amount"), ("t_unique", "unique", "fct_ledger_entries", "entry_id"),
         ("t_values", "accepted_values", "fct_ledger_entries", "currency"), ("t_none", "not_null", "dim_accounts", "account_code"),
         ("t_parent", "relationships", "fct_ledger_entries", "account_code")]


def test_failing_values_and_their_summary(spark):
    models = {
        "dim_accounts": spark.createDataFrame([("A",), ("B",)], "account_code string"),
        "fct_ledger_entries": spark.createDataFrame(
            [(1, "A", None, "EUR"), (1, "a", 2, "eur"), (1, None, None, None), (2, "B", 3, "EUR"), (None, "X", 1, "EUR"),
             (None, "X", 1, "EUR")], "entry_id int, account_code string, amount int, currency string")}
    failing = quality.failing_values(models, TESTS, {"t_values": ["EUR"]})
    assert sorted(map(tuple, failing.collect()), key=str) == sorted(
        [("t_null", None, 2), ("t_unique", "1", 3), ("t_values", "eur", 1), ("t_parent", "a", 1), ("t_parent", "X", 2)], key=str)
    summary = {r["test_name"]: (r["failures"], r["status"]) for r in quality.summarised(failing, TESTS).collect()}
    assert summary == {"t_null": (2, "fail"), "t_unique": (2, "fail"), "t_values": (1, "fail"), "t_none": (0, "pass"),
                       "t_parent": (3, "fail")}


def test_summary_over_the_tables_matches_pandas(spark, sf0001):
    accounts = pd.read_parquet(f"{sf0001}/account_extracts.parquet").sort_values(["extract_date", "source_updated_at"],
                                                                                na_position="first")
    accounts = accounts.groupby("account_code").tail(1)
    ledger = pd.read_parquet(f"{sf0001}/ledger_entries.parquet").sort_values(["delivered_at", "batch_id"])
    ledger = ledger.groupby("entry_id").tail(1)
    contract = pd.read_parquet(f"{sf0001}/contract_columns.parquet").set_index(["node_id", "column_name"]).accepted_values
    models = {"dim_accounts": accounts, "fct_ledger_entries": ledger}
    got = quality.data_tests_summary(spark, sf0001).collect()
    assert {r["test_name"] for r in got} == {
        n for n in pd.read_parquet(f"{sf0001}/node_catalog.parquet").node_name
        if n.split("_dim_accounts_")[0] in ("not_null", "unique", "accepted_values", "relationships")
        or n.split("_fct_ledger_entries_")[0] in ("not_null", "unique", "accepted_values", "relationships")}
    for r in got:
        column = models[r["model"]][r["column_name"]]
        values = column.dropna()
        if r["test_name"].startswith("not_null"):
            expected = column.isna().sum()
        elif r["test_name"].startswith("unique"):
            expected = len(values) - values.nunique()
        elif r["test_name"].startswith("accepted_values"):
            expected = (~values.isin(contract[f"model.finance.{r['model']}", r["column_name"]])).sum()
        else:
            expected = (~values.isin(accounts.account_code)).sum()
        assert (r["failures"], r["status"]) == (expected, "fail" if expected else "pass"), r
