"""Event-log attribution: retries, shared stages, unlabelled jobs and unreadable lines."""

from __future__ import annotations

import json

from frugal.sources import event_log as E


def _line(**kw):
    return json.dumps(kw)


def test_attribution_rules(spark):
    # Made-up event-log lines for the test.
    props = {"app": "a", "project": "p", "env": "prod", "resource_type": "model", "model_name": "m", "run_id": "r"}
    lines = [
        _line(Event="SparkListenerJobStart", **{"Job ID": 0, "Submission Time": 1000, "Stage IDs": [0, 1],
                                                  "Properties": props}),
        _line(Event="SparkListenerJobStart", **{"Job ID": 1, "Submission Time": 2000, "Stage IDs": [1, 2, 9]}),
        _line(Event="SparkListenerJobStart", **{"Job ID": 2, "Submission Time": 3000, "Stage IDs": []}),
        _line(Event="SparkListenerTaskEnd", **{"Stage ID": 1, "Task Info": {"Task ID": 1, "Attempt": 0, "Failed": True},
                                                 "Task Metrics": {"Executor Run Time": 10,
                                                                  "Input Metrics": {"Bytes Read": 100}}}),
        _line(Event="SparkListenerTaskEnd", **{"Stage ID": 1, "Task Info": {"Task ID": 2, "Attempt": 1, "Failed": False},
                                                 "Task Metrics": {"Executor Run Time": 20,
                                                                  "Input Metrics": {"Bytes Read": 200}}}),
        _line(Event="SparkListenerTaskEnd", **{"Stage ID": 2, "Task Info": {"Task ID": 3, "Attempt": 0, "Failed": False},
                                                 "Task Metrics": {"Executor Run Time": 5,
                                                                  "Input Metrics": {"Bytes Read": 1}}}),
        _line(Event="SparkListenerJobEnd", **{"Job ID": 0, "Completion Time": 4000,
                                               "Job Result": {"Result": "JobSucceeded"}}),
        '{"Event": "SparkListenerTaskEnd", "Stage ID": 2, "Task Info": {"Task ID": 4',
    ]
    df = spark.createDataFrame([("app-1", i + 1, l) for i, l in enumerate(lines)], "app_id string, line_no bigint, line string")
    jobs = {r["job_id"]: r for r in E.jobs(E.parsed_events(df)).collect()}
    assert (jobs[0]["tasks"], jobs[0]["bytes_read"], jobs[0]["executor_ms"]) == (2, 300, 30)
    assert (jobs[1]["tasks"], jobs[1]["bytes_read"], jobs[1]["executor_ms"]) == (1, 1, 5)
    assert (jobs[2]["tasks"], jobs[2]["executor_ms"]) == (0, 0)
    assert jobs[0]["succeeded"] is True and jobs[1]["succeeded"] is None
    assert jobs[1]["model_name"] is None and jobs[0]["model_name"] == "m"
    assert str(jobs[0]["submitted_at"]) == "1970-01-01 00:00:01"
    health = E.app_health(E.parsed_events(df)).first()
    assert (health["bad_lines"], health["has_end"], health["open_jobs"]) == (1, False, 2)
