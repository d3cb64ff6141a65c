"""How the delivery report shuffles its rows."""

from __future__ import annotations

import re

from frugal.plans.ledger import ledger_delivery_ingest


def test_the_report_shuffles_whole_rows_by_entry_only(spark, sf0001):
    plan = ledger_delivery_ingest(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    keys = {re.sub(r"#\d+L?", "", k) for k in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)}
    assert keys == {"entry_id", "batch_id"}
