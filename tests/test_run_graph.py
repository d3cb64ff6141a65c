"""Needless runs and critical paths against plain recursion over the logged runs, and on a made-up history."""

from __future__ import annotations

import datetime as dt
import math
from functools import cache

import pytest

from frugal.plans import run_graph, runlog
from tests.conftest import data_dir
from tests.helpers import duck


@pytest.fixture(scope="module")
def root() -> str:
    return data_dir("sf0.1")  # the smaller tables hold no needless run


@pytest.fixture(scope="module")
def logged(root):
    """The logged node runs, each with its environment, and the ancestors of every catalog node."""
    runs = duck(root, runlog.RUN_LOG_RUNS_SQL).set_index("run_id").env.to_dict()
    rows = [r | {"env": runs[r["run_id"]]} for r in duck(root, runlog.RUN_LOG_NODE_RUNS_SQL).astype(object).to_dict("records")]
    catalog = duck(root, "SELECT node_id, resource_type, depends_on FROM node_catalog").set_index("node_id")
    parents = {n: [p for p in deps if p in catalog.index] for n, deps in catalog.depends_on.items()}

    def above(node, seen):
        for p in parents.get(node, []):
            if p not in seen:
                seen.add(p)
                above(p, seen)
        return seen

    return rows, {n: above(n, set()) - {n} for n in catalog.index}, catalog.resource_type.to_dict()


def test_needless_node_runs(spark, root, logged):
    rows, ancestors, kinds = logged
    done = [r for r in rows if r["node_id"] in kinds and r["status"] not in (None, "error", "skipped")
            and r["started_at"] == r["started_at"] and r["completed_at"] == r["completed_at"]]
    for r in done:
        r["previous"] = max((o["started_at"] for o in done if (o["node_id"], o["env"]) == (r["node_id"], r["env"])
                             and o["started_at"] < r["started_at"]), default=None)

    @cache
    def needless(k):
        r = done[k]
        return kinds[r["node_id"]] != "seed" and r["previous"] is not None and all(
            needless(j) for j, o in enumerate(done) if o["env"] == r["env"] and o["node_id"] in ancestors[r["node_id"]]
            and r["previous"] < o["completed_at"] <= r["started_at"])

    cost = {(r.run_id, r.node_id): r.cost_usd + r.hook_cost_usd for r in runlog.node_cost_history(spark, root).collect()}
    expected = {(r["run_id"], r["node_id"]): (r["env"], r["previous"].to_pydatetime()) for k, r in enumerate(done) if needless(k)}
    found = run_graph.needless_node_runs(spark, root).collect()
    assert {(r.run_id, r.node_id): (r.env, r.previous_started_at) for r in found} == expected and len(found) == len(expected) > 0
    assert all(math.isclose(r.wasted_cost_usd, cost[r.run_id, r.node_id], abs_tol=1e-12) for r in found)


def test_news_spreads_past_a_node_that_did_not_run(spark):
    """Made-up history of the graph a -> b -> c: b is needed by the new load of a, and c twice by one run of b or a."""
    def at(hour):
        return dt.datetime(2024, 3, 1, hour)
    history = [("a", 0, 1, True), ("b", 1, 2, False), ("c", 2, 3, False), ("c", 4, 5, False),  # nothing new for the second c
               ("a", 5, 6, True), ("c", 6, 7, False), ("b", 8, 9, False), ("c", 9, 10, False), ("b", 10, 11, False),
               ("c", 11, 12, False)]
    runs, last = [], {}
    for node, start, stop, seed in history:
        runs.append(("null", node, at(start), at(stop), seed, last.get(node)))
        last[node] = at(start)
    df = spark.createDataFrame(runs, "env_key string, node_id string, started_at timestamp_ntz, completed_at timestamp_ntz, "
                                     "is_seed boolean, previous_started_at timestamp_ntz")
    ancestors = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c")], "src string, dst string")
    found = {(r.node_id, r.started_at.hour) for r in run_graph.needless_turns(df, ancestors).collect()}
    assert found == {("c", 4), ("b", 10), ("c", 11)}


def test_run_critical_path(spark, root, logged):
    rows, ancestors, _ = logged
    by_run: dict = {}
    for r in rows:
        by_run.setdefault(r["run_id"], {})[r["node_id"]] = r["execution_time"] if r["execution_time"] == r["execution_time"] and r["execution_time"] else 0.0
    found = {r.run_id: r for r in run_graph.run_critical_path(spark, root).collect()}
    assert set(found) == set(by_run)
    for run, seconds in by_run.items():
        @cache
        def longest(node):
            return seconds[node] + max((longest(a) for a in ancestors.get(node, ()) if a in seconds), default=0.0)

        r = found[run]
        assert r.nodes == len(seconds) and math.isclose(r.total_seconds, sum(seconds.values()), abs_tol=1e-6)
        assert math.isclose(r.critical_seconds, max(map(longest, seconds)), abs_tol=1e-6) and r.critical_seconds <= r.total_seconds
        assert math.isclose(sum(seconds[n] for n in r.critical_path), r.critical_seconds, abs_tol=1e-6)
        assert all(a in ancestors[b] for a, b in zip(r.critical_path, r.critical_path[1:]))
