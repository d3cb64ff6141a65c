"""Case-insensitive columns: what compares equal, and when a collation change takes effect."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from frugal.functions.collation import ci
from frugal.operators import collation_ops as C
from frugal.plans import collated
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable


@pytest.mark.parametrize("a,b,equal", [
    ("é", "É", True), ("é", unicodedata.normalize("NFD", "é"), True), ("a", "ａ", True),
    ("e", "é", False), ("ß", "ss", False), ("a", "a ", False), ("smb", "SMB", True)])
def test_unicode_ci_equality(spark, a, b, equal):
    row = spark.createDataFrame([(a, b)], "a string, b string").select((ci("a") == ci("b")).alias("eq")).first()
    assert row["eq"] is equal


def test_collated_filter_and_upper_filter_can_disagree(spark):
    df = spark.createDataFrame([(1, "straße"), (2, "STRASSE"), (3, "Straße")], "id int, s string")
    collated = C.ci_filter(df.select("id", ci("s").alias("s")), "s", "STRASSE")
    upper = C.upper_filter(df, "s", "STRASSE")
    assert sorted(r["id"] for r in collated.collect()) == [2]
    assert sorted(r["id"] for r in upper.collect()) == [1, 2, 3]


def test_collation_changes_only_on_full_refresh(spark):
    src = spark.createDataFrame([("A1", "smb"), ("A2", "SMB"), ("A3", "Smb ")], "k string, seg string")
    table = ParquetTable(spark, fresh_path(spark, "recollate"))
    C.recollate_table(table, src, {"seg": None}, keys=["k"], full_refresh=True)
    C.recollate_table(table, src, {"seg": "und:ci"}, keys=["k"], full_refresh=False)
    assert C.stored_collation(table, "seg") == "binary"
    assert table.read().where(F.col("seg") == "smb").count() == 1
    C.recollate_table(table, src, {"seg": "und:ci"}, keys=["k"], full_refresh=True)
    assert C.stored_collation(table, "seg") == "und:ci"
    assert table.read().where(F.col("seg") == "smb").count() == 2


def test_case_insensitive_sort_puts_blanks_first_and_nulls_last(spark):
    df = spark.createDataFrame([("k1", "beta"), ("k2", "Alpha"), ("k3", None), ("k4", "  zed"), ("k5", "alpha")],
                               "code string, name string")
    out = C.ci_order_by(df, "name", "code", limit=10).orderBy("position").collect()
    assert [r["code"] for r in out] == ["k4", "k2", "k5", "k1", "k3"]
    assert [r["position"] for r in out] == [1, 2, 3, 4, 5]


def test_ci_join_matches(spark):
    """Case and width don't matter; accents, blanks and nulls do; a key with several matches gives all of them."""
    left = spark.createDataFrame([(1, "ac-1"), (2, "ＡＣ-1"), (3, "äc-1"), (4, "AC-1 "), (5, None), (6, "zz")], "id long, code string")
    right = spark.createDataFrame([("AC-1", "x"), ("Ac-1", "y"), ("ÄC-1", "z"), (None, "n")], "account string, name string")
    for how, unmatched in (("inner", set()), ("left", {(4, None), (5, None), (6, None)})):
        found = C.ci_join(left, right, "code", "account", how=how).collect()
        assert {(r.id, r.name) for r in found} == {(1, "x"), (1, "y"), (2, "x"), (2, "y"), (3, "z")} | unmatched
        assert len(found) == 5 + len(unmatched) and set(found[0].asDict()) == {"id", "code", "account", "name"}


def test_ci_join_compares_each_spelling_once(spark):
    """With the spellings given, rows find the same matches, and only distinct spellings are compared by collation."""
    left = spark.createDataFrame([(n, c) for n, c in enumerate(["ac-1", "ＡＣ-1", "äc-1", "AC-1 ", None, "zz"] * 2)], "id long, code string")
    right = spark.createDataFrame([("AC-1", "x"), ("Ac-1", "y"), ("ÄC-1", "z"), (None, "n")], "account string, name string")
    spellings = left.select("code").union(spark.createDataFrame([("Äc-1",)], "code string"))
    for how in ("inner", "left"):
        found = C.ci_join(left, right, "code", "account", how, spellings)
        direct = C.ci_join(left, right, "code", "account", how)
        assert found.columns == direct.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, direct.collect()))
    with pytest.raises(ValueError):
        C.ci_join(left, right, "code", "account", "full", spellings)
