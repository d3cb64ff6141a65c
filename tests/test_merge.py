"""Keyed merges: change detection edge cases, key validation, replay and plan equivalence."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frugal.functions.collation import collate_columns
from frugal.operators.merge import MergeKeyError, MergeSpec, append_changes, classify, current_rows, merge, merge_into
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable

SCHEMA = "id bigint, name string, amount double, attrs map<string,int>"


def _actions(spark, target_rows, source_rows, schema=SCHEMA, collations=None):
    t = spark.createDataFrame(target_rows, schema)
    s = spark.createDataFrame(source_rows, schema)
    if collations:
        t, s = collate_columns(t, collations), collate_columns(s, collations)
    out = classify(t, s, MergeSpec(keys=["id"], when_changed=True))
    return {r["id"]: r["_action"] for r in out.select("id", "_action").collect()}


def test_null_and_value_transitions(spark):
    acts = _actions(spark, [(1, None, 1.0, {}), (2, "b", 1.0, {}), (3, None, None, None)],
                    [(1, "a", 1.0, {}), (2, None, 1.0, {}), (3, None, None, None)])
    assert acts == {1: "updated", 2: "updated", 3: "unchanged"}


def test_nan_equals_nan_and_map_order_is_ignored(spark):
    nan = float("nan")
    acts = _actions(spark, [(1, "a", nan, {"x": 1, "y": 2})], [(1, "a", nan, {"y": 2, "x": 1})])
    assert acts == {1: "unchanged"}


def test_case_only_edit_in_collated_column_is_a_change(spark):
    acts = _actions(spark, [(1, "ann", 1.0, {})], [(1, "Ann", 1.0, {})], collations={"name": "und:ci"})
    assert acts == {1: "updated"}


def test_inserted_and_retained(spark):
    acts = _actions(spark, [(1, "a", 1.0, {})], [(2, "b", 1.0, {})])
    assert acts == {1: "retained", 2: "inserted"}


@pytest.mark.parametrize("rows", [[(1, "a", 1.0, {}), (1, "b", 2.0, {})], [(None, "a", 1.0, {})]])
def test_bad_keys_raise_and_leave_table_unchanged(spark, rows):
    table = ParquetTable(spark, fresh_path(spark, "merge_bad_keys"))
    spec = MergeSpec(keys=["id"], when_changed=True)
    merge_into(table, spark.createDataFrame([(1, "x", 0.0, {})], SCHEMA), spec)
    before = table.version
    with pytest.raises(MergeKeyError):
        merge_into(table, spark.createDataFrame(rows, SCHEMA), spec)
    assert table.version == before
    assert [r["name"] for r in table.read().collect()] == ["x"]


def test_empty_source_and_empty_target(spark):
    spec = MergeSpec(keys=["id"], when_changed=True, audit_col="ts", run_ts="2024-01-02 00:00:00")
    table = ParquetTable(spark, fresh_path(spark, "merge_empty"))
    merge_into(table, spark.createDataFrame([(1, "a", 1.0, {}), (2, "b", 2.0, {})], SCHEMA), spec)
    assert table.read().count() == 2
    merge_into(table, spark.createDataFrame([], SCHEMA), spec)
    assert sorted(r["id"] for r in table.read().collect()) == [1, 2]


def _run(spark, table, rows, when_changed, ts):
    spec = MergeSpec(keys=["id"], when_changed=when_changed, audit_col="ts", run_ts=ts)
    merge_into(table, spark.createDataFrame(rows, "id bigint, name string, amount double"), spec)
    return {r["id"]: (r["name"], r["amount"], r["ts"]) for r in table.read().collect()}


def test_replaying_a_change_aware_run_changes_nothing(spark):
    table = ParquetTable(spark, fresh_path(spark, "merge_replay"))
    _run(spark, table, [(1, "a", 1.0), (2, "b", 2.0)], True, "2024-01-01 06:00:00")
    first = _run(spark, table, [(1, "a", 1.5), (3, "c", 3.0)], True, "2024-01-02 06:00:00")
    again = _run(spark, table, [(1, "a", 1.5), (3, "c", 3.0)], True, "2024-01-03 06:00:00")
    assert first == again
    assert str(again[2][2]) == "2024-01-01 06:00:00"


def test_default_merge_stamps_every_matched_row(spark):
    table = ParquetTable(spark, fresh_path(spark, "merge_default"))
    _run(spark, table, [(1, "a", 1.0)], False, "2024-01-01 06:00:00")
    out = _run(spark, table, [(1, "a", 1.0)], False, "2024-01-02 06:00:00")
    assert str(out[1][2]) == "2024-01-02 06:00:00"


rows_strategy = st.lists(st.tuples(st.integers(0, 6), st.sampled_from([None, "a", "b", "B"]),
                                   st.sampled_from([None, 0.0, 1.5, float("nan")])), max_size=8)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows_strategy, source=rows_strategy)
def test_merged_rows_agree_with_a_plain_merge(spark, target, source):
    same = lambda a, b: a == b or (a != a and b != b)
    held = {r[0]: r[1:] for r in target}
    new = {r[0]: r[1:] for r in source}
    t = spark.createDataFrame([(i, *v, None) for i, v in held.items()],
                              "id bigint, name string, amount double, ts timestamp_ntz")
    s = spark.createDataFrame([(i, *v) for i, v in new.items()], "id bigint, name string, amount double")
    for when_changed in (True, False):
        spec = MergeSpec(keys=["id"], when_changed=when_changed, audit_col="ts", run_ts="2024-01-01 00:00:00")
        got = {r["id"]: (r["name"], str(r["amount"]), r["ts"] is not None) for r in merge(t, s, spec).collect()}
        stamped = {i for i in new if not when_changed or i not in held or not all(map(same, new[i], held[i]))}
        assert got == {i: (v[0], str(v[1]), i in stamped) for i, v in {**held, **new}.items()}


def test_append_changes_writes_only_inserted_and_changed_rows(spark):
    table = ParquetTable(spark, fresh_path(spark, "append_changes"))
    for ts, rows in (("2024-01-01", [(1, "a"), (2, None)]), ("2024-01-02", [(1, "a"), (2, "b"), (3, "c")]),
                     ("2024-01-03", [(1, "A")]), ("2024-01-04", [(1, "A"), (2, "b")])):
        append_changes(table, spark.createDataFrame(rows, "id bigint, name string"),
                       MergeSpec(keys=["id"], when_changed=True, audit_col="ts", run_ts=ts))
    day = lambda r: (r["id"], r["name"], r["ts"].day)
    assert sorted(map(day, table.read().collect()), key=str) == [(1, "A", 3), (1, "a", 1), (2, "b", 2), (2, None, 1), (3, "c", 2)]
    assert sorted(map(day, current_rows(table, ["id"], "ts").collect())) == [(1, "A", 3), (2, "b", 2), (3, "c", 2)]
    with pytest.raises(MergeKeyError):
        append_changes(table, spark.createDataFrame([(1, "x"), (1, "y")], "id bigint, name string"),
                       MergeSpec(keys=["id"], when_changed=True, audit_col="ts", run_ts="2024-01-05"))
