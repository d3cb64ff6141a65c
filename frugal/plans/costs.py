"""Cost observability: the labelled job feed from event logs, priced with the rate card, and its views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frugal.functions.cost import attach_prices, cost
from frugal.session import fresh_path
from frugal.sources import event_log as E
from frugal.sources.parquet_table import ParquetTable
from frugal.sources.raw import read_raw

JOB_COST_COLUMNS = ["app_id", "job_id", "run_id", "env", "resource_type", "model_name", "submitted_at",
                    "bytes_read", "executor_ms", "cost_usd"]


def events(spark: SparkSession, root: str, *logs: str) -> DataFrame:
    """The event logs in narrow typed rows.

    Logs are by far the largest input and most jobs look at them several times, so they are parsed once and
    written down.
    """
    lines = [read_raw(spark, root, name) for name in logs or ("listener_lines",)]
    parsed = E.parsed_events(reduce(DataFrame.unionByName, lines))
    path = fresh_path(spark, "log_events")
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def jobs(spark: SparkSession, root: str) -> DataFrame:
    return E.jobs(events(spark, root))


def job_label_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per engine job with its six labels and its task attempts' resource use; written as a feed."""
    table = ParquetTable(spark, fresh_path(spark, "jobs_feed"))
    table.overwrite(jobs(spark, root))
    return table.read()


def task_attempt_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per task attempt, attributed to its stage and owning job."""
    return E.attributed_attempts(events(spark, root)).select(
        "app_id", "task_id", "attempt", "stage_id", "job_id", "failed", "reason", "launched_at", "finished_at",
        "executor_ms", "bytes_read", "records_read")


def event_log_incomplete_apps(spark: SparkSession, root: str) -> DataFrame:
    """Apps whose log has no application end or holds an unreadable line (cost figures are partial)."""
    health = E.app_health(events(spark, root))
    return health.where(~F.col("has_end") | (F.col("bad_lines") > 0))


def event_log_stage_waste(spark: SparkSession, root: str) -> DataFrame:
    """Per app of both deployments' logs, stages listed but never submitted and tasks of failed stage attempts."""
    return E.stage_waste(events(spark, root, "listener_lines", "build_event_lines"))


def priced_jobs(spark: SparkSession, root: str, feed: DataFrame | None = None) -> DataFrame:
    """The job feed with the unit prices in effect at submission and ``cost_usd``."""
    feed = jobs(spark, root) if feed is None else feed
    priced = attach_prices(feed, read_raw(spark, root, "rate_card"))
    return priced.withColumn("cost_usd", cost(F.col("bytes_read"), F.col("executor_ms"),
                                              F.col("price_bytes"), F.col("price_core")))


def job_cost(spark: SparkSession, root: str) -> DataFrame:
    """Every job priced with the rate card in effect when it was submitted."""
    return priced_jobs(spark, root).select(*JOB_COST_COLUMNS)


def _usage_date() -> F.Column:
    return F.to_date("submitted_at").alias("usage_date")


def cost_by_resource(spark: SparkSession, root: str) -> DataFrame:
    """Cost per day, environment, resource type and model (null labels are groups of their own)."""
    jc = job_cost(spark, root)
    return jc.groupBy(_usage_date(), "env", "resource_type", "model_name").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("bytes_read").alias("bytes_read"),
        F.sum("executor_ms").alias("executor_ms"), F.sum("cost_usd").alias("cost_usd"))


def cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Totals rolled up env -> resource type -> model with a grand total; ``level`` names the depth."""
    jc = job_cost(spark, root)
    r = jc.rollup("env", "resource_type", "model_name").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("jobs"), F.sum("cost_usd").alias("cost_usd"))
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return r.select(level.cast("int").alias("level"), "env", "resource_type", "model_name", "jobs", "cost_usd")


def hook_job_cost(spark: SparkSession, root: str) -> DataFrame:
    """Post-hook job cost attributed to the model that issued it, and its share of that model's cost."""
    jc = job_cost(spark, root).where(F.col("model_name").isNotNull())
    is_hook = F.col("resource_type") == "hook"
    is_node = ~F.col("resource_type").isin("hook", "test")
    g = jc.groupBy("model_name").agg(
        F.count_if(is_hook).alias("hook_jobs"),
        F.coalesce(F.sum(F.when(is_hook, F.col("cost_usd"))), F.lit(0.0)).alias("hook_cost_usd"),
        F.coalesce(F.sum(F.when(is_node, F.col("cost_usd"))), F.lit(0.0)).alias("node_cost_usd"))
    total = F.col("hook_cost_usd") + F.col("node_cost_usd")
    return g.where(F.col("hook_jobs") > 0).withColumn(
        "hook_share", F.when(total != 0, F.col("hook_cost_usd") / total))


def model_daily_cost(jc: DataFrame) -> DataFrame:
    """Cost and jobs per model and day, over model jobs with a model name."""
    models = jc.where((F.col("resource_type") == "model") & F.col("model_name").isNotNull())
    return models.groupBy(_usage_date(), "model_name").agg(
        F.sum("cost_usd").alias("cost_usd"), F.count(F.lit(1)).alias("jobs"))


def top_costly_models_daily(spark: SparkSession, root: str) -> DataFrame:
    """The five most expensive models of each day."""
    daily = model_daily_cost(job_cost(spark, root))
    w = Window.partitionBy("usage_date").orderBy(F.col("cost_usd").desc_nulls_last(), F.col("model_name"))
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= 5).select("usage_date", "rank", "model_name", "cost_usd", "jobs")


def cost_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily cost per environment with its cumulative total since the first day."""
    daily = job_cost(spark, root).groupBy("env", _usage_date()).agg(F.sum("cost_usd").alias("day_cost_usd"))
    w = Window.partitionBy("env").orderBy("usage_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_cost_usd", F.sum("day_cost_usd").over(w))


def failed_attempt_waste(spark: SparkSession, root: str) -> DataFrame:
    """Cost of failed task attempts per model, priced at their job's submission."""
    ev = events(spark, root)
    priced = priced_jobs(spark, root, E.jobs(ev))
    attempts = E.attributed_attempts(ev).where(F.col("job_id").isNotNull()).join(
        priced.select("app_id", "job_id", "model_name", "price_bytes", "price_core"), ["app_id", "job_id"])
    failed = attempts.where(F.col("failed"))
    waste = failed.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.sum("executor_ms").alias("failed_executor_ms"),
        F.sum("bytes_read").alias("failed_bytes_read"),
        F.sum(cost(F.col("bytes_read"), F.col("executor_ms"), F.col("price_bytes"), F.col("price_core")))
        .alias("wasted_cost_usd"))
    model_cost = priced.groupBy("model_name").agg(F.sum("cost_usd").alias("_model_cost"))
    joined = waste.join(model_cost, waste["model_name"].eqNullSafe(model_cost["model_name"]), "left") \
        .drop(model_cost["model_name"])
    return joined.select("model_name", "failed_attempts", "failed_executor_ms", "failed_bytes_read",
                         "wasted_cost_usd", F.try_divide("wasted_cost_usd", "_model_cost").alias("share"))


def cost_by_owner(spark: SparkSession, root: str) -> DataFrame:
    """Job cost charged back to the owner of the catalog node named by the job's model_name."""
    nodes = (read_raw(spark, root, "node_catalog").select(
        F.col("node_name").alias("model_name"), "owner", F.col("node_name").alias("matched_node")).distinct())
    jc = job_cost(spark, root).join(nodes, "model_name", "left")
    return jc.groupBy("owner", F.date_format("submitted_at", "yyyy-MM").alias("usage_month")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("cost_usd").alias("cost_usd"),
        F.count_distinct("matched_node").alias("models"))


def cost_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Model-days whose cost exceeds the mean of the model's prior week by three standard deviations."""
    daily = model_daily_cost(job_cost(spark, root)).withColumn("_day", F.unix_date("usage_date"))
    w = Window.partitionBy("model_name").orderBy("_day").rangeBetween(-7, -1)
    stats = daily.select(
        "model_name", "usage_date", "cost_usd",
        F.count("*").over(w).cast("int").alias("prior_days"),
        F.avg("cost_usd").over(w).alias("prior_mean"),
        F.stddev_pop("cost_usd").over(w).alias("prior_std"))
    return stats.withColumn("flagged", (F.col("prior_days") >= 3)
                            & (F.col("cost_usd") > F.col("prior_mean") + 3 * F.col("prior_std"))) \
        .withColumn("flagged", F.coalesce("flagged", F.lit(False)))


def cost_trend_fit(spark: SparkSession, root: str, origin: str = "2024-03-01") -> DataFrame:
    """Least-squares line of each model's daily cost against days since ``origin``."""
    daily = model_daily_cost(job_cost(spark, root)).withColumn(
        "x", F.datediff("usage_date", F.lit(origin).cast("date")).cast("double"))
    g = daily.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope("cost_usd", "x").alias("slope"),
        F.regr_intercept("cost_usd", "x").alias("intercept"), F.sum("cost_usd").alias("total_cost_usd"))
    enough = F.col("days") >= 2
    return g.select("model_name", "days", F.when(enough, F.col("slope")).alias("slope"),
                    F.when(enough, F.col("intercept")).alias("intercept"), "total_cost_usd")


def approx_job_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of job cost per resource type (rank error <= 0.01 n)."""
    jc = job_cost(spark, root).where(F.col("cost_usd").isNotNull())
    q = jc.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.percentile_approx("cost_usd", [0.5, 0.9, 0.99], 10000).alias("q"))
    return q.select("resource_type", "jobs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


# SQL statements of what the jobs above return, over the raw tables as views (used to check them).

_JOB_FEED_CTE = """
e AS (SELECT app_id, line_no, line::JSON AS j, line::JSON ->> 'Event' AS event
      FROM listener_lines WHERE json_valid(line)),
starts AS (
  SELECT app_id, CAST(j ->> 'Job ID' AS BIGINT) AS job_id, CAST(j ->> 'Submission Time' AS BIGINT) AS sub_ms,
         CAST(j -> 'Stage IDs' AS BIGINT[]) AS stage_ids, j -> 'Properties' ->> 'app' AS app,
         j -> 'Properties' ->> 'project' AS project, j -> 'Properties' ->> 'env' AS env,
         j -> 'Properties' ->> 'resource_type' AS resource_type,
         j -> 'Properties' ->> 'model_name' AS model_name, j -> 'Properties' ->> 'run_id' AS run_id
  FROM e WHERE event = 'SparkListenerJobStart'
  QUALIFY row_number() OVER (PARTITION BY app_id, CAST(j ->> 'Job ID' AS BIGINT) ORDER BY line_no) = 1),
ends AS (
  SELECT app_id, CAST(j ->> 'Job ID' AS BIGINT) AS job_id, CAST(j ->> 'Completion Time' AS BIGINT) AS comp_ms,
         (j -> 'Job Result' ->> 'Result') = 'JobSucceeded' AS succeeded
  FROM e WHERE event = 'SparkListenerJobEnd'
  QUALIFY row_number() OVER (PARTITION BY app_id, CAST(j ->> 'Job ID' AS BIGINT) ORDER BY line_no DESC) = 1),
owners AS (SELECT app_id, sid AS stage_id, min(job_id) AS job_id
           FROM starts, unnest(stage_ids) AS u(sid) GROUP BY 1, 2),
tasks AS (SELECT app_id, CAST(j ->> 'Stage ID' AS BIGINT) AS stage_id,
                 CAST(j -> 'Task Metrics' -> 'Input Metrics' ->> 'Bytes Read' AS BIGINT) AS br,
                 CAST(j -> 'Task Metrics' ->> 'Executor Run Time' AS BIGINT) AS ms
          FROM e WHERE event = 'SparkListenerTaskEnd'),
per_job AS (SELECT o.app_id, o.job_id, count(*) AS tasks, sum(br) AS br, sum(ms) AS ms
            FROM tasks t JOIN owners o USING (app_id, stage_id) GROUP BY 1, 2),
feed AS (
  SELECT s.app_id, s.job_id, app, project, env, resource_type, model_name, run_id,
         make_timestamp(sub_ms * 1000) AS submitted_at, make_timestamp(comp_ms * 1000) AS completed_at, succeeded,
         CAST(coalesce(tasks, 0) AS BIGINT) AS tasks, CAST(coalesce(br, 0) AS BIGINT) AS bytes_read,
         CAST(coalesce(ms, 0) AS BIGINT) AS executor_ms
  FROM starts s LEFT JOIN ends USING (app_id, job_id) LEFT JOIN per_job USING (app_id, job_id)),
priced AS (
  SELECT f.*, f.bytes_read / 1099511627776.0 * CAST(b.unit_price AS DOUBLE)
              + f.executor_ms / 3600000.0 * CAST(c.unit_price AS DOUBLE) AS cost_usd
  FROM feed f
  LEFT JOIN rate_card b ON b.sku = 'bytes_read_tib' AND b.effective_from <= f.submitted_at
                        AND (b.effective_to IS NULL OR f.submitted_at < b.effective_to)
  LEFT JOIN rate_card c ON c.sku = 'executor_core_hour' AND c.effective_from <= f.submitted_at
                        AND (c.effective_to IS NULL OR f.submitted_at < c.effective_to))
"""

EVENT_LOG_STAGE_WASTE_SQL = """
WITH e AS (SELECT app_id, line::JSON AS j, line::JSON ->> 'Event' AS event
           FROM (SELECT * FROM listener_lines UNION ALL SELECT * FROM build_event_lines) WHERE json_valid(line)),
listed AS (SELECT DISTINCT app_id, unnest(CAST(j -> 'Stage IDs' AS BIGINT[])) AS stage_id
           FROM e WHERE event = 'SparkListenerJobStart'),
submitted AS (SELECT DISTINCT app_id, CAST(j -> 'Stage Info' ->> 'Stage ID' AS BIGINT) AS stage_id
              FROM e WHERE event = 'SparkListenerStageSubmitted'),
failed AS (SELECT DISTINCT app_id, CAST(j -> 'Stage Info' ->> 'Stage ID' AS BIGINT) AS stage_id,
                  CAST(j -> 'Stage Info' ->> 'Stage Attempt ID' AS BIGINT) AS attempt
           FROM e WHERE event = 'SparkListenerStageCompleted' AND (j -> 'Stage Info' ->> 'Failure Reason') IS NOT NULL),
tasks AS (SELECT app_id, CAST(j ->> 'Stage ID' AS BIGINT) AS stage_id, CAST(j ->> 'Stage Attempt ID' AS BIGINT) AS attempt,
                 CAST(j -> 'Task Metrics' ->> 'Executor Run Time' AS BIGINT) AS ms,
                 CAST(j -> 'Task Metrics' -> 'Input Metrics' ->> 'Bytes Read' AS BIGINT) AS br
          FROM e WHERE event = 'SparkListenerTaskEnd'),
a AS (SELECT app_id, count(*) AS stages_listed, count(*) FILTER (WHERE s.stage_id IS NULL) AS never
      FROM listed l LEFT JOIN submitted s USING (app_id, stage_id) GROUP BY 1),
b AS (SELECT app_id, count(*) AS attempts FROM failed GROUP BY 1),
c AS (SELECT app_id, count(*) AS tasks, sum(ms) AS ms, sum(br) AS br
      FROM tasks JOIN failed USING (app_id, stage_id, attempt) GROUP BY 1)
SELECT app_id, coalesce(stages_listed, 0) AS stages_listed, coalesce(never, 0) AS stages_never_submitted,
       coalesce(attempts, 0) AS failed_stage_attempts, coalesce(tasks, 0) AS failed_attempt_tasks,
       CAST(coalesce(ms, 0) AS BIGINT) AS executor_ms, CAST(coalesce(br, 0) AS BIGINT) AS bytes_read
FROM (SELECT DISTINCT app_id FROM e) LEFT JOIN a USING (app_id) LEFT JOIN b USING (app_id) LEFT JOIN c USING (app_id)
"""

BUILD_RUN_RECONCILE_SQL = "WITH " + _JOB_FEED_CTE.replace("listener_lines", "build_event_lines") + """,
log AS (SELECT run_id, split_part(node_id, '.', 1) AS resource_type, string_split(node_id, '.')[-1] AS model_name,
               status FROM build_run_log
        QUALIFY row_number() OVER (PARTITION BY run_id, node_id ORDER BY log_id DESC) = 1),
job AS (SELECT run_id, resource_type, model_name, count(*) AS jobs, count(*) FILTER (WHERE NOT succeeded) AS failed_jobs,
               coalesce(sum(cost_usd), 0) AS cost_usd FROM priced GROUP BY 1, 2, 3)
SELECT coalesce(l.run_id, j.run_id) AS run_id, coalesce(l.resource_type, j.resource_type) AS resource_type,
       coalesce(l.model_name, j.model_name) AS model_name, status, coalesce(jobs, 0) AS jobs,
       coalesce(failed_jobs, 0) AS failed_jobs, coalesce(cost_usd, 0) AS cost_usd,
       CASE WHEN l.run_id IS NOT NULL AND jobs IS NOT NULL THEN 'matched' WHEN jobs IS NULL THEN 'no_jobs'
            WHEN j.run_id IS NULL OR j.resource_type IS NULL OR j.model_name IS NULL THEN 'unlabelled'
            WHEN j.resource_type = 'hook' THEN 'hook' ELSE 'not_logged' END AS finding
FROM log l FULL JOIN job j ON l.run_id = j.run_id AND l.resource_type = j.resource_type AND l.model_name = j.model_name
"""

JOB_LABEL_FEED_SQL = "WITH " + _JOB_FEED_CTE + "SELECT * FROM feed"

JOB_COST_SQL = "WITH " + _JOB_FEED_CTE + """
SELECT app_id, job_id, run_id, env, resource_type, model_name, submitted_at, bytes_read, executor_ms, cost_usd
FROM priced"""

COST_BY_RESOURCE_SQL = "WITH " + _JOB_FEED_CTE + """
SELECT CAST(submitted_at AS DATE) AS usage_date, env, resource_type, model_name, count(*) AS jobs,
       CAST(sum(bytes_read) AS BIGINT) AS bytes_read, CAST(sum(executor_ms) AS BIGINT) AS executor_ms,
       sum(cost_usd) AS cost_usd
FROM priced GROUP BY 1, 2, 3, 4"""

COST_RUNNING_TOTAL_SQL = "WITH " + _JOB_FEED_CTE + """,
d AS (SELECT env, CAST(submitted_at AS DATE) AS usage_date, sum(cost_usd) AS day_cost_usd FROM priced GROUP BY 1, 2)
SELECT env, usage_date, day_cost_usd,
       sum(day_cost_usd) OVER (PARTITION BY env ORDER BY usage_date) AS cumulative_cost_usd
FROM d"""

TASK_ATTEMPT_FEED_SQL = "WITH " + _JOB_FEED_CTE + """
SELECT t.app_id, CAST(j -> 'Task Info' ->> 'Task ID' AS BIGINT) AS task_id,
       CAST(j -> 'Task Info' ->> 'Attempt' AS INTEGER) AS attempt, CAST(j ->> 'Stage ID' AS BIGINT) AS stage_id,
       o.job_id, CAST(j -> 'Task Info' ->> 'Failed' AS BOOLEAN) AS failed, j -> 'Task End Reason' ->> 'Reason' AS reason,
       make_timestamp(CAST(j -> 'Task Info' ->> 'Launch Time' AS BIGINT) * 1000) AS launched_at,
       make_timestamp(CAST(j -> 'Task Info' ->> 'Finish Time' AS BIGINT) * 1000) AS finished_at,
       CAST(j -> 'Task Metrics' ->> 'Executor Run Time' AS BIGINT) AS executor_ms,
       CAST(j -> 'Task Metrics' -> 'Input Metrics' ->> 'Bytes Read' AS BIGINT) AS bytes_read,
       CAST(j -> 'Task Metrics' -> 'Input Metrics' ->> 'Records Read' AS BIGINT) AS records_read
FROM e t LEFT JOIN owners o ON o.app_id = t.app_id AND o.stage_id = CAST(j ->> 'Stage ID' AS BIGINT)
WHERE event = 'SparkListenerTaskEnd'"""

EVENT_LOG_INCOMPLETE_APPS_SQL = """
WITH l AS (SELECT app_id, line_no, json_valid(line) AS ok,
                  CASE WHEN json_valid(line) THEN line::JSON ->> 'Event' END AS event,
                  CASE WHEN json_valid(line) THEN CAST(line::JSON ->> 'Job ID' AS BIGINT) END AS job_id
           FROM listener_lines),
j AS (SELECT app_id, job_id, bool_or(event = 'SparkListenerJobStart') AS started,
             bool_or(event = 'SparkListenerJobEnd') AS ended
      FROM l WHERE event IN ('SparkListenerJobStart', 'SparkListenerJobEnd') GROUP BY 1, 2),
a AS (SELECT app_id, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS bad_lines, max(line_no) AS last_line_no,
             coalesce(bool_or(event = 'SparkListenerApplicationEnd'), false) AS has_end
      FROM l GROUP BY 1)
SELECT a.*, CAST(coalesce((SELECT count(*) FROM j WHERE j.app_id = a.app_id AND started AND NOT ended), 0) AS BIGINT)
       AS open_jobs
FROM a WHERE NOT has_end OR bad_lines > 0"""

HOOK_JOB_COST_SQL = "WITH " + _JOB_FEED_CTE + """,
g AS (SELECT model_name, count(*) FILTER (WHERE resource_type = 'hook') AS hook_jobs,
             coalesce(sum(cost_usd) FILTER (WHERE resource_type = 'hook'), 0) AS hook_cost_usd,
             coalesce(sum(cost_usd) FILTER (WHERE resource_type NOT IN ('hook', 'test')), 0) AS node_cost_usd
      FROM priced WHERE model_name IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN hook_cost_usd + node_cost_usd <> 0 THEN hook_cost_usd / (hook_cost_usd + node_cost_usd) END
       AS hook_share
FROM g WHERE hook_jobs > 0"""

TOP_COSTLY_MODELS_DAILY_SQL = "WITH " + _JOB_FEED_CTE + """,
d AS (SELECT CAST(submitted_at AS DATE) AS usage_date, model_name, sum(cost_usd) AS cost_usd, count(*) AS jobs
      FROM priced WHERE resource_type = 'model' AND model_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY usage_date ORDER BY cost_usd DESC NULLS LAST, model_name)
                     AS INTEGER) AS rank FROM d)
SELECT usage_date, rank, model_name, cost_usd, jobs FROM r WHERE rank <= 5"""

COST_BY_OWNER_SQL = "WITH " + _JOB_FEED_CTE + """,
n AS (SELECT DISTINCT node_name, owner FROM node_catalog)
SELECT n.owner, strftime(p.submitted_at, '%Y-%m') AS usage_month, count(*) AS jobs, sum(p.cost_usd) AS cost_usd,
       count(DISTINCT n.node_name) AS models
FROM priced p LEFT JOIN n ON n.node_name = p.model_name GROUP BY 1, 2"""
