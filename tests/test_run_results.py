"""Run-result uploads: valid and unreadable payloads, repeated uploads and repeated nodes."""

from __future__ import annotations

import datetime as dt
import json

from frugal.operators.run_log import RunLog
from frugal.session import fresh_path
from frugal.sources import run_results as RR


def _payload(env, results):
    return json.dumps({"metadata": {"invocation_id": "x", "generated_at": "2024-03-01T06:00:00Z", "env": env,
                                    "command": "build"}, "elapsed_time": 1.5, "results": results})


def test_choice_rejects_and_idempotent_log(spark):
    # Made-up uploads for the test: a re-upload, a truncated payload and one without a results array.
    node = {"unique_id": "model.finance.dim_accounts", "status": "success", "execution_time": 1.0,
            "started_at": "2024-03-01T05:59:00.000000Z", "completed_at": "2024-03-01T06:00:00Z",
            "rows_affected": 10, "failures": None, "message": None}
    later = dict(node, status="error", message="boom")
    t = dt.datetime(2024, 3, 1, 7)
    uploads = spark.createDataFrame([
        (1, "r1", t, _payload("prod", [node])),
        (2, "r1", t + dt.timedelta(minutes=5), _payload("prod", [node, later])),
        (3, "r2", t, _payload("dev", [node])[:60]),
        (4, "r3", t, json.dumps({"metadata": {}, "results": {"not": "a list"}})),
    ], "upload_id bigint, run_id string, uploaded_at timestamp_ntz, payload string")
    parsed = RR.parsed_uploads(uploads)
    runs = {r["run_id"]: r for r in RR.runs(parsed).collect()}
    assert set(runs) == {"r1"} and runs["r1"]["uploads"] == 2 and runs["r1"]["nodes"] == 2
    nodes = RR.node_runs(parsed).collect()
    assert [(n["node_id"], n["status"], n["message"]) for n in nodes] == [("model.finance.dim_accounts", "error", "boom")]
    assert str(nodes[0]["started_at"]) == "2024-03-01 05:59:00"
    rejects = {r["upload_id"]: r["run_has_valid_upload"] for r in RR.rejects(parsed).collect()}
    assert rejects == {3: False, 4: False}

    folder = fresh_path(spark, "runlog_test")
    off = RunLog(spark, folder, enabled=False)
    off.bootstrap()
    off.append(uploads)
    assert off.runs.read().count() == 0
    on = RunLog(spark, folder, enabled=True)
    on.append(uploads)
    on.append(uploads)
    assert on.runs.read().count() == 1 and on.node_runs.read().count() == 1 and on.rejects.read().count() == 2
