"""Seed files round-trip to the same rows; a reordered header or a malformed number fails the load."""

from __future__ import annotations

import pytest

from frugal.session import fresh_path
from frugal.sources.raw import SCHEMAS, read_raw
from frugal.sources.seeds import seed_load, seed_write


def test_seed_round_trip_and_failures(spark, sf001):
    ledger = read_raw(spark, sf001, "ledger_entries")
    path = fresh_path(spark, "seed_ledger")
    seed_write(ledger, path)
    back = seed_load(spark, path, SCHEMAS["ledger_entries"])
    assert back.exceptAll(ledger).count() == 0 and ledger.exceptAll(back).count() == 0

    reordered = fresh_path(spark, "seed_reordered")
    cols = ledger.columns
    seed_write(ledger.select(cols[1], cols[0], *cols[2:]), reordered)
    with pytest.raises(Exception):
        seed_load(spark, reordered, SCHEMAS["ledger_entries"]).count()

    bad = fresh_path(spark, "seed_bad_number")
    seed_write(ledger.limit(5).selectExpr("cast(entry_id as string) || 'x' as entry_id", *cols[1:]), bad)
    with pytest.raises(Exception):
        seed_load(spark, bad, SCHEMAS["ledger_entries"]).collect()
