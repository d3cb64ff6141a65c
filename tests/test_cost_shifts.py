"""Cost levels and the work behind unlabelled jobs against plain versions."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from frugal.plans import cost_shifts, costs, runlog
from frugal.sources import event_log as E
from tests.conftest import data_dir
from tests.helpers import duck


def every_split(n: int):
    for cuts in range(n // 3):
        for starts in itertools.combinations(range(3, n - 2), cuts):
            bounds = [0, *starts, n]
            if all(b - a >= 3 for a, b in zip(bounds, bounds[1:])):
                yield list(bounds[:-1])


def total(values: np.ndarray, starts: list[int]) -> float:
    penalty = 3 * math.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
    return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, starts[1:])) + penalty * (len(starts) - 1)


def test_levels_are_the_best_split():
    rng = random.Random(3)
    for _ in range(150):
        n, level, values = rng.randint(1, 14), 5.0, []
        for _ in range(n):
            level = rng.choice([level] * 4 + [1.0, 9.0, 20.0])
            values.append(level + rng.choice([0.0, 0.1, 1.0]) * rng.random())
        values = np.array(values)
        starts = cost_shifts.level_starts(values)
        best = min((total(values, s) for s in every_split(n)), default=None) if n >= 6 else None
        assert starts == [0] if best is None else total(values, starts) <= best + 1e-8 * (values ** 2).sum()
    assert cost_shifts.level_starts(np.full(30, 7.5)) == [0]
    assert cost_shifts.level_starts(np.array([1.0, 1.1] * 10 + [5.0, 5.1] * 10)) == [0, 20]


def test_cost_level_shifts(spark, sf001):
    series = defaultdict(lambda: defaultdict(list))
    for r in costs.job_cost(spark, sf001).where("resource_type = 'model'").collect():
        if r.model_name is not None and r.run_id is not None:
            series[r.env, r.model_name][r.run_id].append((r.submitted_at, r.cost_usd or 0.0))
    found = defaultdict(list)
    for r in sorted(cost_shifts.cost_level_shifts(spark, sf001).collect(), key=lambda r: r.segment_no):
        found[r.env, r.model_name].append(r)
    assert set(found) == set(series)
    for key, runs in series.items():
        order = sorted((min(t for t, _ in jobs), run, sum(c for _, c in jobs)) for run, jobs in runs.items())
        at, before = 0, None
        for no, r in enumerate(found[key], 1):
            mean = np.mean([c for _, _, c in order[at:at + r.runs]])
            assert (r.segment_no, r.first_run_id, r.first_run_at) == (no, order[at][1], order[at][0])
            assert math.isclose(r.mean_cost_usd, mean) and (before is None) == (r.change_usd is None)
            assert before is None or math.isclose(r.change_usd, mean - before, abs_tol=1e-12)
            at, before = at + r.runs, mean
        assert at == len(order)


@pytest.mark.parametrize("bucket", [7, 900])
def test_overlaps(spark, bucket):
    rng = random.Random(bucket)

    def spans(n):
        return [(rng.choice("ab"), k, rng.choice([None, "r1", "r2"]), s := rng.randrange(3000), s + rng.choice([0, 1, 50, 2000])) for k in range(n)]

    jobs, nodes = spans(60), [(log, k, run or "r3", a, b) for log, k, run, a, b in spans(60)]
    left = spark.createDataFrame([(log, "app", k, run, a * 10 ** 6, b * 10 ** 6) for log, k, run, a, b in jobs],
                                 "log string, app_id string, job_id long, run_id string, start_us long, stop_us long")
    right = spark.createDataFrame([(log, run, str(k), a * 10 ** 6, b * 10 ** 6) for log, k, run, a, b in nodes],
                                  "log string, run_id string, node_id string, start_us long, stop_us long")
    expected = sorted((k, str(n), float(min(b, d) - max(a, c))) for log, k, run, a, b in jobs for other, n, of, c, d in nodes
                      if log == other and run in (None, of) and min(b, d) > max(a, c))
    assert sorted((r.job_id, r.node_id, r.overlap_seconds) for r in cost_shifts.overlaps(left, right, bucket).collect()) == expected


def test_unlabelled_job_attribution(spark):
    root = data_dir("sf0.1")  # the smaller tables hold no such job beside a node run
    runs = {"listener_lines": [(r["run_id"], r["node_id"], r["started_at"], r["completed_at"])
                               for r in duck(root, runlog.RUN_LOG_NODE_RUNS_SQL).to_dict("records")],
            "build_event_lines": [tuple(r) for r in duck(root, """SELECT run_id, node_id, started_at, completed_at FROM build_run_log
                QUALIFY row_number() OVER (PARTITION BY run_id, node_id ORDER BY log_id DESC) = 1""").itertuples(index=False)]}
    expected = {}
    for log, nodes in runs.items():
        for j in costs.priced_jobs(spark, root, E.jobs(costs.events(spark, root, log))).collect():
            if None not in (j.run_id, j.resource_type, j.model_name):
                continue
            met = {(run, node): (min(b.to_pydatetime(), j.completed_at) - max(a.to_pydatetime(), j.submitted_at)).total_seconds()
                   for run, node, a, b in nodes if a == a and b == b and j.completed_at and j.run_id in (None, run)}
            met = {k: s for k, s in met.items() if s > 0}
            for (run, node), s in (met or {(j.run_id, None): 0.0}).items():
                expected[j.app_id, j.job_id, run, node] = s, j.cost_usd and j.cost_usd * (s / sum(met.values()) if met else 1)
    found = cost_shifts.unlabelled_job_attribution(spark, root).collect()
    assert {tuple(r)[:4] for r in found} == set(expected) and len(found) == len(expected) > 0
    assert any(r.node_id for r in found)
    for r in found:
        seconds, cost = expected[tuple(r)[:4]]
        assert math.isclose(r.overlap_seconds, seconds, abs_tol=1e-6)
        assert r.cost_usd == cost or math.isclose(r.cost_usd, cost, abs_tol=1e-12)
