"""The drift of deliveries against exact distributions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from frugal.plans.drift import ledger_delivery_drift


def test_drift_is_close_to_the_exact_gap(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/ledger_entries.parquet").drop_duplicates()
    raw["day"], raw["value"] = raw.delivered_at.dt.date, raw.amount.astype(float)
    found = {(r.delivery_date, r.entry_type): r for r in ledger_delivery_drift(spark, sf001).collect()}
    groups = raw.groupby(["day", "entry_type"], dropna=False)
    assert len(found) == groups.ngroups
    for (day, kind), now in groups:
        kind = None if pd.isna(kind) else kind
        same = raw.entry_type.isna() if kind is None else raw.entry_type == kind
        a, b = np.sort(now.value.dropna()), np.sort(raw[same & (raw.day < day)].value.dropna())
        r = found[day, kind]
        assert (r.rows, r.null_amounts) == (len(now), now.value.isna().sum())
        if len(a) and len(b):
            x = np.concatenate([a, b])
            exact = np.abs(np.searchsorted(a, x, side="right") / len(a) - np.searchsorted(b, x, side="right") / len(b)).max()
            assert abs(r.amount_drift - exact) < 0.01
        else:
            assert r.amount_drift is None
