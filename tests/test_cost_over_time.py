"""Cost alarms and trends per model, recomputed day by day."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import numpy as np
import pytest

from frugal.plans import costs


@pytest.fixture(scope="module")
def daily(spark, sf0001):
    """The cost of each model on each day on which it had jobs."""
    out = defaultdict(lambda: defaultdict(float))
    for job in costs.job_cost(spark, sf0001).collect():
        if job["resource_type"] == "model" and job["model_name"] is not None:
            out[job["model_name"]][job["submitted_at"].date()] += job["cost_usd"]
    assert out
    return out


def test_days_far_above_the_week_before_are_flagged(spark, sf0001, daily):
    got = {(r["model_name"], r["usage_date"]): r for r in costs.cost_anomaly_flags(spark, sf0001).collect()}
    assert set(got) == {(model, day) for model, days in daily.items() for day in days}
    for (model, day), row in got.items():
        prior = [c for d, c in daily[model].items() if day - dt.timedelta(days=7) <= d < day]
        assert row["prior_days"] == len(prior)
        if prior:
            mean, std = statistics.fmean(prior), statistics.pstdev(prior)
            assert (row["prior_mean"], row["prior_std"]) == pytest.approx((mean, std), rel=1e-6, abs=1e-12)
            assert row["flagged"] == (len(prior) >= 3 and daily[model][day] > mean + 3 * std)
        else:
            assert (row["prior_mean"], row["prior_std"], row["flagged"]) == (None, None, False)


def test_trend_is_the_least_squares_line(spark, sf0001, daily):
    got = {r["model_name"]: r for r in costs.cost_trend_fit(spark, sf0001).collect()}
    assert set(got) == set(daily)
    for model, days in daily.items():
        row = got[model]
        assert (row["days"], row["total_cost_usd"]) == (len(days), pytest.approx(sum(days.values())))
        if len(days) < 2:
            assert (row["slope"], row["intercept"]) == (None, None)
        else:
            x = [(day - dt.date(2024, 3, 1)).days for day in days]
            slope, intercept = np.polyfit(x, list(days.values()), 1)
            assert (row["slope"], row["intercept"]) == pytest.approx((slope, intercept), rel=1e-6, abs=1e-9)
