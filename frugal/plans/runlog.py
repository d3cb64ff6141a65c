"""Run metadata jobs: the run log, and views of runs, nodes, tests and their cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frugal.functions.timeparts import hours_between
from frugal.operators.run_log import RunLog
from frugal.plans import costs
from frugal.session import fresh_path
from frugal.sources import event_log as E
from frugal.sources import run_results as RR
from frugal.sources.raw import read_raw


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return RR.parsed_uploads(read_raw(spark, root, "run_uploads"))


def logged_runs(spark: SparkSession, root: str) -> DataFrame:
    return RR.runs(_parsed(spark, root))


def logged_node_runs(spark: SparkSession, root: str) -> DataFrame:
    return RR.node_runs(_parsed(spark, root))


def build_run_log(spark: SparkSession, root: str) -> RunLog:
    """Bootstrap the metadata tables with logging off, then log all uploads."""
    folder = fresh_path(spark, "run_log")
    RunLog(spark, folder, enabled=False).bootstrap()
    log = RunLog(spark, folder, enabled=True)
    log.append(read_raw(spark, root, "run_uploads"))
    return log


def run_log_runs(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per logged run, from the upload that counts for it."""
    return build_run_log(spark, root).runs.read()


def run_log_node_runs(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per logged run and node."""
    return build_run_log(spark, root).node_runs.read()


def run_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Uploads that could not be read, kept in a quarantine table."""
    return build_run_log(spark, root).rejects.read()


STATUSES = ["success", "error", "skipped", "pass", "warn", "fail"]


def run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per logged run, node counts by status."""
    nodes = logged_node_runs(spark, root).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("nodes"), *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    out = logged_runs(spark, root).select("run_id", "env", "generated_at").join(nodes, "run_id", "left")
    return out.select("run_id", "env", "generated_at",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["nodes", *STATUSES]])


def node_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest and current run of consecutive failures per node and environment (skipped rows ignored)."""
    rows = logged_node_runs(spark, root).where(~F.col("status").eqNullSafe(F.lit("skipped"))) \
        .join(logged_runs(spark, root).select("run_id", "env", "generated_at"), "run_id")
    fail = F.col("status").isin("error", "fail")
    w = Window.partitionBy("node_id", "env").orderBy("generated_at", "run_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    # Failing rows sharing the count of passing rows before them form one streak.
    marked = rows.withColumn("is_fail", F.coalesce(fail, F.lit(False))) \
        .withColumn("ok_so_far", F.sum(F.when(F.col("is_fail"), 0).otherwise(1)).over(w))
    streaks = marked.groupBy("node_id", "env", "ok_so_far").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_fail").alias("streak"))
    return streaks.groupBy("node_id", "env").agg(
        F.sum("rows").cast("bigint").alias("runs"), F.sum("streak").cast("bigint").alias("failures"),
        F.max("streak").cast("bigint").alias("longest_streak"),
        F.max_by("streak", "ok_so_far").cast("bigint").alias("current_streak"))


def model_freshness(spark: SparkSession, root: str, period_end: str = "2024-04-30 00:00:00") -> DataFrame:
    """When each non-test node last built successfully in production, and hours stale at period end."""
    prod = logged_runs(spark, root).where(F.col("env") == "prod").select("run_id")
    ok = logged_node_runs(spark, root).join(prod, "run_id").where(F.col("status") == "success") \
        .groupBy("node_id").agg(F.max("completed_at").alias("last_success_at"),
                                F.count(F.lit(1)).alias("successes"))
    nodes = read_raw(spark, root, "node_catalog").where(~F.col("resource_type").eqNullSafe(F.lit("test"))) \
        .select("node_id")
    out = nodes.join(ok, "node_id", "left")
    end = F.lit(period_end).cast("timestamp_ntz")
    return out.select("node_id", "last_success_at", hours_between(end, F.col("last_success_at")).alias("hours_stale"),
                      F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"))


def slowest_nodes_per_run(spark: SparkSession, root: str) -> DataFrame:
    """The three slowest nodes of every logged run."""
    rows = logged_node_runs(spark, root).where(F.col("execution_time").isNotNull())
    w = Window.partitionBy("run_id").orderBy(F.col("execution_time").desc(), F.col("node_id"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= 3).select("run_id", "rank", "node_id", "execution_time", "status")


def test_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often each data test fails or warns across logged runs."""
    tests = logged_node_runs(spark, root).where(F.col("resource_type") == "test")
    g = tests.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "pass").alias("passes"),
        F.count_if(F.col("status") == "warn").alias("warns"),
        F.count_if(F.col("status").isin("fail", "error")).alias("fails"),
        F.count_if(F.col("status") == "skipped").alias("skips"),
        F.coalesce(F.sum(F.coalesce("failures", F.lit(0))), F.lit(0)).cast("bigint").alias("total_failures"))
    decided = F.col("runs") - F.col("skips")
    return g.select("node_id", "runs", "passes", "warns", "fails", "skips",
                    F.when(decided > 0, F.col("fails") / decided).alias("fail_rate"), "total_failures")


def classify_jobs(jc: DataFrame, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Tag each job 'unlabelled', 'run_not_logged', 'logged' or 'not_a_node'."""
    run_ids = runs.select("run_id", F.lit(True).alias("_run_logged")).distinct()
    node_keys = (nodes.select(
        "run_id", "resource_type", F.col("node_name").alias("model_name"), F.lit(True).alias("_node_logged"))
        .distinct())
    tagged = jc.join(run_ids, "run_id", "left").join(node_keys, ["run_id", "resource_type", "model_name"], "left")
    job_class = (F.when(F.col("run_id").isNull(), "unlabelled")
                 .when(F.col("_run_logged").isNull(), "run_not_logged")
                 .when(F.col("_node_logged").isNotNull(), "logged").otherwise("not_a_node"))
    return tagged.withColumn("job_class", job_class).drop("_run_logged", "_node_logged")


def cost_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Job cost by what run metadata can see: logged nodes, hooks and other non-nodes, unlogged runs."""
    tagged = classify_jobs(costs.job_cost(spark, root), logged_runs(spark, root), logged_node_runs(spark, root))
    return tagged.groupBy("job_class").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("bytes_read").alias("bytes_read"),
        F.sum("executor_ms").alias("executor_ms"), F.sum("cost_usd").alias("cost_usd"))


def build_run_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The daily build's run log beside the cost in its event logs: nodes without jobs and cost without a node.

    Jobs and logged nodes are counted together by their labels, so that null labels meet without a join.
    """
    labels = ["run_id", "resource_type", "model_name"]
    jobs = costs.priced_jobs(spark, root, E.jobs(costs.events(spark, root, "build_event_lines"))).select(
        *labels, "succeeded", "cost_usd", F.lit(None).cast("bigint").alias("log_id"), F.lit(None).cast("string").alias("status"))
    log = read_raw(spark, root, "build_run_log").select(
        "run_id", F.substring_index("node_id", ".", 1).alias("resource_type"),
        F.substring_index("node_id", ".", -1).alias("model_name"), F.lit(None).cast("boolean").alias("succeeded"),
        F.lit(None).cast("double").alias("cost_usd"), "log_id", "status")
    is_job, unlabelled = F.col("log_id").isNull(), F.lit(False)
    for label in labels:
        unlabelled = unlabelled | F.col(label).isNull()
    g = jobs.unionByName(log).groupBy(*labels).agg(
        F.max_by(F.struct("status"), "log_id")["status"].alias("status"), F.count_if(is_job).alias("jobs"),
        F.count_if(is_job & ~F.col("succeeded")).alias("failed_jobs"),
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd"), F.max(~is_job).alias("_logged"))
    finding = (F.when(F.col("_logged"), F.when(F.col("jobs") > 0, "matched").otherwise("no_jobs"))
               .when(unlabelled, "unlabelled").when(F.col("resource_type") == "hook", "hook").otherwise("not_logged"))
    return g.withColumn("finding", finding).drop("_logged")


def run_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cost, duration and failures of every run seen in the event logs, and whether it was logged."""
    priced = costs.priced_jobs(spark, root).where(F.col("run_id").isNotNull())
    g = priced.groupBy("run_id").agg(
        F.min_by("env", F.struct("app_id", "job_id")).alias("env"),
        F.count_distinct("app_id").alias("apps"), F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("succeeded") == F.lit(False)).alias("failed_jobs"),
        F.min("submitted_at").alias("first_submitted_at"), F.max("completed_at").alias("last_completed_at"),
        F.sum("cost_usd").alias("cost_usd"))
    runs = logged_runs(spark, root).select("run_id", F.lit(True).alias("logged"))
    return g.join(runs, "run_id", "left").withColumn("logged", F.coalesce("logged", F.lit(False)))


def node_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """Every logged node run beside the cost of its own jobs and of its hooks."""
    jc = costs.job_cost(spark, root).where(F.col("run_id").isNotNull() & F.col("model_name").isNotNull())
    per = jc.groupBy("run_id", "model_name", "resource_type").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("cost_usd").alias("cost_usd"))
    nodes = logged_node_runs(spark, root)
    own = per.select("run_id", F.col("model_name").alias("node_name"), "resource_type", "jobs", "cost_usd")
    hooks = per.where(F.col("resource_type") == "hook").select(
        "run_id", F.col("model_name").alias("node_name"), F.col("cost_usd").alias("hook_cost_usd"))
    out = nodes.join(own, ["run_id", "node_name", "resource_type"], "left").join(hooks, ["run_id", "node_name"], "left")
    return out.select("run_id", "node_id", "status", "execution_time", "rows_affected",
                      F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
                      F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"),
                      F.coalesce("hook_cost_usd", F.lit(0.0)).alias("hook_cost_usd"))


# SQL statements of what the jobs above return, over the raw tables as views (used to check them).

_CHOSEN_UPLOADS_CTE = """
u AS (SELECT *, json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                AND coalesce(json_type(payload::JSON -> 'results') = 'ARRAY', false) AS valid
      FROM run_uploads),
v AS (SELECT *, payload::JSON AS j, count(*) OVER (PARTITION BY run_id) AS uploads FROM u WHERE valid),
chosen AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY uploaded_at DESC,
                                                                           upload_id DESC) = 1)
"""

RUN_LOG_RUNS_SQL = "WITH " + _CHOSEN_UPLOADS_CTE + """
SELECT run_id, j -> 'metadata' ->> 'env' AS env, j -> 'metadata' ->> 'command' AS command,
       CAST(rtrim(j -> 'metadata' ->> 'generated_at', 'Z') AS TIMESTAMP) AS generated_at,
       CAST(j ->> 'elapsed_time' AS DOUBLE) AS elapsed_time, CAST(json_array_length(j -> 'results') AS BIGINT) AS nodes,
       CAST(uploads AS BIGINT) AS uploads
FROM chosen"""

RUN_LOG_NODE_RUNS_SQL = "WITH " + _CHOSEN_UPLOADS_CTE + """,
items AS (SELECT run_id, unnest(CAST(j -> 'results' AS JSON[])) AS r,
                 unnest(range(CAST(json_array_length(j -> 'results') AS BIGINT))) AS pos FROM chosen),
flat AS (SELECT run_id, pos, r ->> 'unique_id' AS node_id, r FROM items
         QUALIFY row_number() OVER (PARTITION BY run_id, r ->> 'unique_id' ORDER BY pos DESC) = 1)
SELECT run_id, node_id, split_part(node_id, '.', 1) AS resource_type,
       string_split(node_id, '.')[-1] AS node_name, r ->> 'status' AS status,
       CAST(r ->> 'execution_time' AS DOUBLE) AS execution_time, CAST(r ->> 'rows_affected' AS BIGINT) AS rows_affected,
       CAST(r ->> 'failures' AS BIGINT) AS failures,
       CAST(rtrim(r ->> 'started_at', 'Z') AS TIMESTAMP) AS started_at,
       CAST(rtrim(r ->> 'completed_at', 'Z') AS TIMESTAMP) AS completed_at, r ->> 'message' AS message
FROM flat"""

_NODE_RUNS_CTE = _CHOSEN_UPLOADS_CTE + """,
items AS (SELECT run_id, unnest(CAST(j -> 'results' AS JSON[])) AS r,
                 unnest(range(CAST(json_array_length(j -> 'results') AS BIGINT))) AS pos FROM chosen),
nr AS (SELECT run_id, r ->> 'unique_id' AS node_id, split_part(r ->> 'unique_id', '.', 1) AS resource_type,
              string_split(r ->> 'unique_id', '.')[-1] AS node_name, r ->> 'status' AS status,
              CAST(r ->> 'execution_time' AS DOUBLE) AS execution_time, CAST(r ->> 'failures' AS BIGINT) AS failures
       FROM items QUALIFY row_number() OVER (PARTITION BY run_id, r ->> 'unique_id' ORDER BY pos DESC) = 1)
"""

RUN_STATUS_SUMMARY_SQL = "WITH " + _NODE_RUNS_CTE + """
SELECT c.run_id, c.j -> 'metadata' ->> 'env' AS env,
       CAST(rtrim(c.j -> 'metadata' ->> 'generated_at', 'Z') AS TIMESTAMP) AS generated_at,
       count(nr.node_id) AS nodes, count(*) FILTER (WHERE status = 'success') AS success,
       count(*) FILTER (WHERE status = 'error') AS error, count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'pass') AS pass, count(*) FILTER (WHERE status = 'warn') AS warn,
       count(*) FILTER (WHERE status = 'fail') AS fail
FROM chosen c LEFT JOIN nr USING (run_id) GROUP BY 1, 2, 3"""

SLOWEST_NODES_PER_RUN_SQL = "WITH " + _NODE_RUNS_CTE + """,
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY execution_time DESC, node_id) AS INTEGER) AS rank
      FROM nr WHERE execution_time IS NOT NULL)
SELECT run_id, rank, node_id, execution_time, status FROM r WHERE rank <= 3"""

TEST_FAILURE_RATE_SQL = "WITH " + _NODE_RUNS_CTE + """,
g AS (SELECT node_id, count(*) AS runs, count(*) FILTER (WHERE status = 'pass') AS passes,
             count(*) FILTER (WHERE status = 'warn') AS warns,
             count(*) FILTER (WHERE status IN ('fail', 'error')) AS fails,
             count(*) FILTER (WHERE status = 'skipped') AS skips,
             CAST(coalesce(sum(coalesce(failures, 0)), 0) AS BIGINT) AS total_failures
      FROM nr WHERE resource_type = 'test' GROUP BY 1)
SELECT node_id, runs, passes, warns, fails, skips,
       CASE WHEN runs - skips > 0 THEN fails / (runs - skips) END AS fail_rate, total_failures FROM g"""


def model_cost_per_row(spark: SparkSession, root: str) -> DataFrame:
    """What each model costs per million rows it writes, over its successful logged runs.

    Cost is the model's own jobs plus its post-hooks in those runs (from the event logs); rows are the
    rows_affected the run metadata reports.  A model whose runs report no rows gets a null rate.
    """
    hist = node_cost_history(spark, root).where(F.col("node_id").startswith("model.")
                                                & (F.col("status") == "success"))
    g = hist.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("rows_affected"), F.lit(0)).cast("bigint").alias("rows_affected"),
        F.sum("cost_usd").alias("cost_usd"), F.sum("hook_cost_usd").alias("hook_cost_usd"))
    total = F.col("cost_usd") + F.col("hook_cost_usd")
    return g.withColumn("usd_per_million_rows",
                        F.when(F.col("rows_affected") > 0, total / F.col("rows_affected") * 1e6))
