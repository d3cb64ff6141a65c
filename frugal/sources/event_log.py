"""Engine listener event logs (one JSON event per line) as jobs, stage ownership and task attempts.

Each line is parsed once with ``try_parse_json`` into a few typed columns; a line that is not valid JSON
(a log cut off mid-write) has none of them and is ignored.

Attribution rules:

* a job is a ``SparkListenerJobStart``; its labels are its ``Properties``;
* a task attempt (``SparkListenerTaskEnd``, failed attempts included) belongs to the job with the lowest
  Job ID in the same application whose Stage IDs contain the attempt's stage; a stage listed by several
  jobs is therefore counted once;
* job, stage and task ids are unique only within an application, so every join includes ``app_id``.

Task attempts are the bulk of a log.  They are reduced to one row per (app_id, stage_id) before being
joined to stage owners, so the join and the shuffle before it carry stages, not tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frugal.functions.timeparts import from_epoch_ms
from frugal.operators.latest import latest_per_key

LABELS = ["app", "project", "env", "resource_type", "model_name", "run_id"]
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"
APP_END = "SparkListenerApplicationEnd"


def _get(path: str, dtype: str) -> Column:
    return F.try_variant_get(F.col("v"), path, dtype)


def parsed_events(lines: DataFrame) -> DataFrame:
    """Every line as ``app_id, line_no, valid, event`` and the fields used here, null where an event lacks them."""
    return lines.select("app_id", "line_no", F.try_parse_json("line").alias("v")).select(
        "app_id", "line_no", F.col("v").isNotNull().alias("valid"), _get("$.Event", "string").alias("event"),
        _get("$['Job ID']", "bigint").alias("job_id"),
        from_epoch_ms(_get("$['Submission Time']", "bigint")).alias("submitted_at"),
        from_epoch_ms(_get("$['Completion Time']", "bigint")).alias("completed_at"),
        (_get("$['Job Result'].Result", "string") == "JobSucceeded").alias("succeeded"),
        _get("$['Stage IDs']", "array<bigint>").alias("stage_ids"),
        *[_get(f"$.Properties['{k}']", "string").alias(k) for k in LABELS],
        F.coalesce(_get("$['Stage ID']", "bigint"), _get("$['Stage Info']['Stage ID']", "bigint")).alias("stage_id"),
        F.coalesce(_get("$['Stage Attempt ID']", "int"), _get("$['Stage Info']['Stage Attempt ID']", "int"))
        .alias("stage_attempt"),
        _get("$['Stage Info']['Failure Reason']", "string").alias("stage_failure"),
        _get("$['Task Info']['Task ID']", "bigint").alias("task_id"),
        _get("$['Task Info'].Attempt", "int").alias("attempt"),
        _get("$['Task Info'].Failed", "boolean").alias("failed"),
        _get("$['Task End Reason'].Reason", "string").alias("reason"),
        from_epoch_ms(_get("$['Task Info']['Launch Time']", "bigint")).alias("launched_at"),
        from_epoch_ms(_get("$['Task Info']['Finish Time']", "bigint")).alias("finished_at"),
        _get("$['Task Metrics']['Executor Run Time']", "bigint").alias("executor_ms"),
        _get("$['Task Metrics']['Input Metrics']['Bytes Read']", "bigint").alias("bytes_read"),
        _get("$['Task Metrics']['Input Metrics']['Records Read']", "bigint").alias("records_read"))


def start_lines(events: DataFrame) -> DataFrame:
    """Every JobStart line: ``app_id, line_no, job_id, submitted_at, stage_ids`` and the labels."""
    return events.where(F.col("event") == JOB_START).select(
        "app_id", "line_no", "job_id", "submitted_at", "stage_ids", *LABELS)


def end_lines(events: DataFrame) -> DataFrame:
    """Every JobEnd line: ``app_id, line_no, job_id, completed_at, succeeded``."""
    return events.where(F.col("event") == JOB_END).select(
        "app_id", "line_no", "job_id", "completed_at", "succeeded")


def job_starts(events: DataFrame) -> DataFrame:
    """One row per (app_id, job_id): submission time, listed stages and labels (first start line wins)."""
    return first_starts(start_lines(events))


def first_starts(starts: DataFrame) -> DataFrame:
    first = latest_per_key(starts, ["app_id", "job_id"], ["line_no"], earliest=True)
    return first.select("app_id", "job_id", "submitted_at", "stage_ids", *LABELS)


def job_ends(events: DataFrame) -> DataFrame:
    """One row per (app_id, job_id) with a JobEnd: completion time and whether it succeeded."""
    return last_ends(end_lines(events))


def last_ends(ends: DataFrame) -> DataFrame:
    return latest_per_key(ends, ["app_id", "job_id"], ["line_no"]).drop("line_no")


def stage_owners(starts: DataFrame) -> DataFrame:
    """(app_id, stage_id) -> the lowest job id listing that stage."""
    listed = starts.select("app_id", "job_id", F.explode("stage_ids").alias("stage_id"))
    return listed.groupBy("app_id", "stage_id").agg(F.min("job_id").alias("job_id"))


def task_attempts(events: DataFrame) -> DataFrame:
    """One row per TaskEnd line: the attempt's identity, outcome, times and metrics."""
    return events.where(F.col("event") == TASK_END).select(
        "app_id", "task_id", "attempt", "stage_id", "failed", "reason", "launched_at", "finished_at", "executor_ms",
        "bytes_read", "records_read")


def stage_totals(events: DataFrame) -> DataFrame:
    """Task attempts reduced to one row per (app_id, stage_id): attempts, bytes read, executor time."""
    return task_attempts(events).groupBy("app_id", "stage_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("bytes_read").alias("bytes_read"),
        F.sum("executor_ms").alias("executor_ms"))


def attributed_attempts(events: DataFrame) -> DataFrame:
    """Task attempts with the owning job id (null when no job lists the stage)."""
    owners = stage_owners(job_starts(events))
    return task_attempts(events).join(owners, ["app_id", "stage_id"], "left")


def jobs_from_parts(starts: DataFrame, ends: DataFrame, totals: DataFrame) -> DataFrame:
    """The job feed from start lines, end lines and per-stage task totals (batch and stream alike)."""
    first = first_starts(starts)
    per_job = totals.join(stage_owners(first), ["app_id", "stage_id"]).groupBy("app_id", "job_id").agg(
        F.sum("tasks").alias("tasks"), F.sum("bytes_read").alias("bytes_read"),
        F.sum("executor_ms").alias("executor_ms"))
    out = first.join(last_ends(ends), ["app_id", "job_id"], "left").join(per_job, ["app_id", "job_id"], "left")
    return out.select(
        "app_id", "job_id", *LABELS, "submitted_at", "completed_at", "succeeded",
        F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"),
        F.coalesce("bytes_read", F.lit(0)).cast("bigint").alias("bytes_read"),
        F.coalesce("executor_ms", F.lit(0)).cast("bigint").alias("executor_ms"))


def jobs(events: DataFrame) -> DataFrame:
    """One row per job with labels, timing, outcome and the summed use of its task attempts."""
    return jobs_from_parts(start_lines(events), end_lines(events), stage_totals(events))


def stage_waste(events: DataFrame) -> DataFrame:
    """Per app, the stages its jobs list but never submit, and the tasks of stage attempts that failed.

    Lines are counted per stage attempt, then per stage, then per app, so that no events are joined.
    """
    is_task = F.col("event") == TASK_END
    stage = F.explode_outer(F.when(F.col("event") == JOB_START, F.col("stage_ids")).otherwise(F.array("stage_id")))
    attempts = (
        events.where("valid").select("app_id", "event", stage.alias("stage_id"), "stage_attempt", "stage_failure",
                                     "executor_ms", "bytes_read")
        .groupBy("app_id", "stage_id", "stage_attempt").agg(
            F.max(F.col("event") == JOB_START).alias("listed"),
            F.max(F.col("event") == STAGE_SUBMITTED).alias("submitted"),
            F.max((F.col("event") == STAGE_COMPLETED) & F.col("stage_failure").isNotNull()).alias("failed"),
            F.count_if(is_task).alias("tasks"), F.sum(F.when(is_task, F.col("executor_ms"))).alias("executor_ms"),
            F.sum(F.when(is_task, F.col("bytes_read"))).alias("bytes_read"))
    )
    of_failed = [F.coalesce(F.sum(F.when(F.col("failed"), F.col(c))), F.lit(0)).alias(c)
                 for c in ("tasks", "executor_ms", "bytes_read")]
    stages = attempts.groupBy("app_id", "stage_id").agg(
        F.max("listed").alias("listed"), F.max("submitted").alias("submitted"),
        F.count_if("failed").alias("failed_attempts"), *of_failed)
    listed = F.col("listed") & F.col("stage_id").isNotNull()
    return stages.groupBy("app_id").agg(
        F.count_if(listed).alias("stages_listed"), F.count_if(listed & ~F.col("submitted")).alias("stages_never_submitted"),
        F.sum("failed_attempts").alias("failed_stage_attempts"), F.sum("tasks").alias("failed_attempt_tasks"),
        F.sum("executor_ms").alias("executor_ms"), F.sum("bytes_read").alias("bytes_read"))


def app_health(events: DataFrame) -> DataFrame:
    """Per app: line counts, unreadable lines, last line, whether it ended, and jobs left open."""
    per_app = events.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("bad_lines"),
        F.max("line_no").alias("last_line_no"),
        F.max(F.col("event") == APP_END).alias("has_end"))
    ids = events.where(F.col("event").isin(JOB_START, JOB_END)).select(
        "app_id", "event", "job_id")
    per_job = ids.groupBy("app_id", "job_id").agg(
        F.max(F.col("event") == JOB_START).alias("started"), F.max(F.col("event") == JOB_END).alias("ended"))
    open_jobs = per_job.groupBy("app_id").agg(F.count_if(F.col("started") & ~F.col("ended")).alias("open_jobs"))
    return per_app.join(open_jobs, "app_id", "left").select(
        "app_id", "lines", "bad_lines", "last_line_no", F.coalesce("has_end", F.lit(False)).alias("has_end"),
        F.coalesce("open_jobs", F.lit(0)).cast("bigint").alias("open_jobs"))
