"""Uploaded run results (JSON text, one document per upload) as run and node-run metadata.

An upload is valid when its payload parses as a JSON object holding a ``results`` array; truncated
payloads are rejects.  A run may be uploaded more than once: the valid upload with the latest
``uploaded_at`` (then the greatest ``upload_id``) is the one that counts.  Within it, a node listed twice
is taken from its later element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frugal.functions.timeparts import from_iso_utc
from frugal.operators.latest import latest_per_key

NODE_RUN_COLUMNS = ["run_id", "node_id", "resource_type", "node_name", "status", "execution_time",
                    "rows_affected", "failures", "started_at", "completed_at", "message"]
RUN_COLUMNS = ["run_id", "env", "command", "generated_at", "elapsed_time", "nodes", "uploads"]


def _get(c: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(c, path, dtype)


def parsed_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads with ``v`` (the parsed payload or null), ``results`` (array of variants) and ``valid``."""
    v = F.try_parse_json("payload")
    out = uploads.withColumn("v", v).withColumn("results", _get(F.col("v"), "$.results", "array<variant>"))
    return out.withColumn("valid", F.col("results").isNotNull())


def chosen_uploads(parsed: DataFrame) -> DataFrame:
    """The upload that counts for each run, with the number of valid uploads of the run."""
    valid = parsed.where("valid").select("run_id", "uploaded_at", "upload_id", "v", "results")
    picked = latest_per_key(valid.drop("v", "results").withColumn("payload_ref", F.col("upload_id")),
                            ["run_id"], ["uploaded_at", "upload_id"], F.count(F.lit(1)).alias("uploads"))
    return picked.join(valid.select("upload_id", "v", "results"), "upload_id")


def runs(parsed: DataFrame) -> DataFrame:
    chosen = chosen_uploads(parsed)
    v = F.col("v")
    return chosen.select(
        "run_id", _get(v, "$.metadata.env", "string").alias("env"),
        _get(v, "$.metadata.command", "string").alias("command"),
        from_iso_utc(_get(v, "$.metadata.generated_at", "string")).alias("generated_at"),
        _get(v, "$.elapsed_time", "double").alias("elapsed_time"),
        F.size("results").cast("bigint").alias("nodes"), F.col("uploads").cast("bigint").alias("uploads"))


def node_runs(parsed: DataFrame) -> DataFrame:
    chosen = chosen_uploads(parsed)
    items = chosen.select("run_id", F.posexplode("results").alias("pos", "r"))
    r = F.col("r")
    node_id = _get(r, "$.unique_id", "string")
    flat = items.select(
        "run_id", "pos", node_id.alias("node_id"),
        F.substring_index(node_id, ".", 1).alias("resource_type"),
        F.substring_index(node_id, ".", -1).alias("node_name"),
        _get(r, "$.status", "string").alias("status"),
        _get(r, "$.execution_time", "double").alias("execution_time"),
        _get(r, "$.rows_affected", "bigint").alias("rows_affected"),
        _get(r, "$.failures", "bigint").alias("failures"),
        from_iso_utc(_get(r, "$.started_at", "string")).alias("started_at"),
        from_iso_utc(_get(r, "$.completed_at", "string")).alias("completed_at"),
        _get(r, "$.message", "string").alias("message"))
    # A node listed twice in one run: the later element wins.
    last = latest_per_key(flat, ["run_id", "node_id"], ["pos"])
    return last.select(*NODE_RUN_COLUMNS)


def rejects(parsed: DataFrame) -> DataFrame:
    """Uploads whose payload is not a JSON object with a results array."""
    has_valid = parsed.groupBy("run_id").agg(F.max("valid").alias("run_has_valid_upload"))
    bad = parsed.where(~F.col("valid")).join(has_valid, "run_id")
    return bad.select("upload_id", "run_id", "uploaded_at", F.length("payload").cast("bigint").alias("payload_chars"),
                      "run_has_valid_upload")
