"""Views of the account history, the run log and the job feed against SQL over the rows they are made from."""

from __future__ import annotations

import duckdb
import pytest

from frugal.plans import collated, costs, history, ledger, runlog
from frugal.sources.raw import read_raw
from tests.helpers import assert_same_rows, spark_pdf


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    """The rows that the views are made from, as DuckDB tables."""
    con = duckdb.connect()
    for name, df in {
        "history": history.account_history(spark, sf0001), "ledger": ledger.ledger_fact(spark, sf0001),
        "accounts": collated.accounts_table(spark, sf0001), "runs": runlog.logged_runs(spark, sf0001),
        "node_runs": runlog.logged_node_runs(spark, sf0001), "attempts": costs.task_attempt_feed(spark, sf0001),
        "jobs": costs.job_cost(spark, sf0001), "rates": read_raw(spark, sf0001, "rate_card"),
        "nodes": read_raw(spark, sf0001, "node_catalog"),
    }.items():
        arrow = df.toArrow()
        con.register("rows_in", arrow)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM rows_in")
    return con


STATEMENTS = {
    history.account_as_of: """
        SELECT account_code, valid_from, account_name, email, country_code, segment, status, credit_limit
        FROM history QUALIFY valid_from = max(valid_from) FILTER (valid_from <= TIMESTAMP '2024-04-01')
            OVER (PARTITION BY account_code) AND coalesce(valid_to > TIMESTAMP '2024-04-01', true)""",
    history.account_change_log: """
        WITH texts AS (
            SELECT account_code, valid_from, row_number() OVER (PARTITION BY account_code ORDER BY valid_from) AS n,
                   unnest(['account_name', 'parent_account_code', 'email', 'country_code', 'segment', 'status']) AS column_name,
                   unnest([account_name, parent_account_code, email, country_code, segment, status]) AS v
            FROM history)
        SELECT b.account_code, b.valid_from AS changed_at, b.column_name, a.v AS old_value, b.v AS new_value,
               coalesce(lower(a.v) = lower(b.v), false) AS case_only
        FROM texts a JOIN texts b ON a.account_code = b.account_code AND a.column_name = b.column_name AND b.n = a.n + 1
        WHERE a.v IS DISTINCT FROM b.v""",
    history.ledger_with_account_as_of: """
        SELECT entry_id, l.account_code, booked_at, amount,
               CASE WHEN coalesce(booked_at < valid_to, true) THEN valid_from END AS version_from,
               CASE WHEN coalesce(booked_at < valid_to, true) THEN segment END AS segment,
               CASE WHEN coalesce(booked_at < valid_to, true) THEN h.status END AS status
        FROM ledger l ASOF LEFT JOIN history h ON l.account_code = h.account_code AND l.booked_at >= h.valid_from""",
    collated.ledger_orphan_accounts: """
        SELECT l.account_code, count(*) AS entries,
               (SELECT min(a.account_code) FROM accounts a WHERE lower(a.account_code) = lower(l.account_code)) AS ci_account_code
        FROM ledger l WHERE l.account_code IS NULL OR l.account_code NOT IN (SELECT account_code FROM accounts)
        GROUP BY l.account_code""",
    costs.failed_attempt_waste: """
        WITH priced AS (
            SELECT j.model_name, a.failed, a.executor_ms, a.bytes_read,
                   a.bytes_read / 1099511627776.0 * (
                       SELECT unit_price::DOUBLE FROM rates r WHERE sku = 'bytes_read_tib' AND effective_from <= j.submitted_at
                       AND (effective_to IS NULL OR j.submitted_at < effective_to))
                   + a.executor_ms / 3600000.0 * (
                       SELECT unit_price::DOUBLE FROM rates r WHERE sku = 'executor_core_hour' AND effective_from <= j.submitted_at
                       AND (effective_to IS NULL OR j.submitted_at < effective_to)) AS cost
            FROM attempts a JOIN jobs j USING (app_id, job_id))
        SELECT p.model_name, count(*) AS failed_attempts, sum(executor_ms)::BIGINT AS failed_executor_ms,
               sum(bytes_read)::BIGINT AS failed_bytes_read, sum(cost) AS wasted_cost_usd,
               sum(cost) / any_value(m.cost_usd) AS share
        FROM priced p JOIN (SELECT model_name, sum(cost_usd) AS cost_usd FROM jobs GROUP BY ALL) m
            ON p.model_name IS NOT DISTINCT FROM m.model_name
        WHERE failed GROUP BY p.model_name""",
    runlog.model_freshness: """
        SELECT n.node_id, max(r.completed_at) AS last_success_at,
               epoch(TIMESTAMP '2024-04-30' - max(r.completed_at)) / 3600.0 AS hours_stale, count(r.node_id) AS successes
        FROM nodes n LEFT JOIN (
            SELECT * FROM node_runs WHERE status = 'success' AND run_id IN (SELECT run_id FROM runs WHERE env = 'prod')) r
            ON n.node_id = r.node_id
        WHERE n.resource_type <> 'test' GROUP BY n.node_id""",
}


@pytest.mark.parametrize("view", STATEMENTS, ids=lambda view: view.__name__)
def test_view_returns_what_its_statement_does(spark, sf0001, inputs, view):
    expected = inputs.execute(STATEMENTS[view]).df()
    assert len(expected)
    assert_same_rows(spark_pdf(view(spark, sf0001)), expected)


def test_failure_streaks_counted_run_by_run(spark, sf0001, inputs):
    rows = inputs.execute("""SELECT node_id, env, status FROM node_runs JOIN runs USING (run_id)
                             WHERE status IS DISTINCT FROM 'skipped' ORDER BY runs.generated_at, run_id""").fetchall()
    expected = {}
    for node, env, status in rows:
        runs, failures, longest, current = expected.get((node, env), (0, 0, 0, 0))
        failed = status in ("error", "fail")
        current = current + 1 if failed else 0
        expected[node, env] = runs + 1, failures + failed, max(longest, current), current
    got = {(r["node_id"], r["env"]): tuple(r)[2:] for r in runlog.node_failure_streaks(spark, sf0001).collect()}
    assert got == expected
