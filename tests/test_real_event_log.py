"""A real Spark event log: jobs run under labels are attributed by the job feed, post-hooks included."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import tempfile
import textwrap

from frugal.sources import event_log as E

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent("""
    import sys
    sys.path.insert(0, {root!r})
    from pyspark.sql import SparkSession, functions as F
    from frugal.plans.build import job_labels
    spark = (SparkSession.builder.master("local[2]").appName("labelled")
             .config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", {log_dir!r}).config("spark.eventLog.compress", "false")
             .config("spark.sql.shuffle.partitions", "2").getOrCreate())
    labels = dict(app="frugal_build", project="p", env="ci", run_id="run-1")
    with job_labels(spark, resource_type="model", model_name="m1", **labels):
        spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().collect()
    with job_labels(spark, resource_type="hook", model_name="m1", **labels):
        spark.range(10).count()
    spark.range(5).count()
    spark.stop()
""")


def test_labelled_jobs_and_hooks_are_attributed(spark):
    log_dir = tempfile.mkdtemp(prefix="frugal-eventlog-")
    code = SCRIPT.format(root=ROOT, log_dir="file://" + log_dir)
    subprocess.run([sys.executable, "-c", code], check=True, timeout=600, capture_output=True)
    files = [f for f in glob.glob(os.path.join(log_dir, "**", "*"), recursive=True) if os.path.isfile(f)]
    rows = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            rows += [("app-real", i + 1, line.rstrip("\n")) for i, line in enumerate(fh) if line.strip()]
    lines = spark.createDataFrame(rows, "app_id string, line_no bigint, line string")
    jobs = E.jobs(E.parsed_events(lines)).collect()
    model = [j for j in jobs if j["resource_type"] == "model"]
    hooks = [j for j in jobs if j["resource_type"] == "hook"]
    plain = [j for j in jobs if j["run_id"] is None]
    assert model and all(j["model_name"] == "m1" and j["run_id"] == "run-1" for j in model)
    assert hooks and all(j["model_name"] == "m1" for j in hooks)
    assert plain, "jobs outside a label scope stay in the feed with null labels"
    assert sum(j["tasks"] for j in model) > 0 and sum(j["executor_ms"] for j in jobs) >= 0
