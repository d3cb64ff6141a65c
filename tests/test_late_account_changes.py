"""Account changes that an earlier extract should have had, found by going through each account's rows in turn."""

from __future__ import annotations

import pytest

from frugal.plans import accounts

ABOUT_THE_EXTRACT = ("extract_date", "extract_kind", "extracted_at", "copies", "conflicting")


def test_late_changes_found_row_by_row(spark, sf0001):
    rows = [r.asDict() for r in accounts.account_extract_ingest(spark, sf0001).collect()]
    cut = {}
    for r in rows:
        cut[r["extract_date"]] = max(r["extracted_at"], cut.get(r["extract_date"], r["extracted_at"]))
    days = sorted(cut)
    before = dict(zip(days[1:], days))
    expected, last = {}, {}
    for r in sorted(rows, key=lambda r: r["extract_date"]):
        values = {k: v for k, v in r.items() if k not in ABOUT_THE_EXTRACT}
        code, day, changed_at = r["account_code"], r["extract_date"], r["source_updated_at"]
        if code in last and values != last[code] and changed_at is not None and changed_at < cut[before[day]]:
            expected[code, day] = (r["extracted_at"] - changed_at).total_seconds() / 3600
        last[code] = values
    got = {(r["account_code"], r["extract_date"]): r["lag_hours"]
           for r in accounts.late_account_changes(spark, sf0001).collect()}
    assert expected and got == pytest.approx(expected)
