"""Daily replays equal their one-pass rebuilds, and a replay resumes after its last completed run."""

from __future__ import annotations

from frugal.operators.merge import current_rows
from frugal.plans import accounts, history
from frugal.sources.parquet_table import ParquetTable


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_account_merge_replay_equals_rebuild_and_resumes(spark, sf0001):
    table = accounts.replay_account_merges(spark, sf0001, when_changed=True)
    got = current_rows(table, [accounts.ACCOUNT_KEY], "updated_at").select(*accounts.DIM_COLUMNS)
    _same(got, accounts.dim_accounts(spark, sf0001, True).select(*accounts.DIM_COLUMNS))
    version = table.version
    again = accounts.replay_account_merges(spark, sf0001, when_changed=True, table=ParquetTable(spark, table.path))
    assert again.version == version


def test_snapshot_replay_equals_one_pass_history(spark, sf0001):
    replayed = history.account_snapshot_scd2(spark, sf0001)
    _same(replayed, history.account_history(spark, sf0001).select(*replayed.columns))
