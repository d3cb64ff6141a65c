"""Append-only run metadata tables, with a switch for bootstrapping a fresh dataset.

``RunLog`` keeps three prefixed tables under one folder: ``<prefix>runs``, ``<prefix>node_runs`` and
``<prefix>upload_rejects``.  With logging disabled, ``bootstrap`` creates the empty tables and ``append``
writes nothing, so a new dataset can be built before it starts logging.  Appends are idempotent: a run
already in ``runs`` and a (run_id, node_id) already in ``node_runs`` are never appended again, so
replaying the same uploads changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from frugal.sources import run_results as RR
from frugal.sources.parquet_table import ParquetTable

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("env", T.StringType()),
    T.StructField("command", T.StringType()), T.StructField("generated_at", T.TimestampNTZType()),
    T.StructField("elapsed_time", T.DoubleType()), T.StructField("nodes", T.LongType()),
    T.StructField("uploads", T.LongType())])
NODE_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("node_id", T.StringType()),
    T.StructField("resource_type", T.StringType()), T.StructField("node_name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("execution_time", T.DoubleType()),
    T.StructField("rows_affected", T.LongType()), T.StructField("failures", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("completed_at", T.TimestampNTZType()),
    T.StructField("message", T.StringType())])
REJECTS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()), T.StructField("payload_chars", T.LongType()),
    T.StructField("run_has_valid_upload", T.BooleanType())])


class RunLog:
    def __init__(self, spark: SparkSession, folder: str, enabled: bool, prefix: str = "meta_"):
        self.spark = spark
        self.enabled = enabled
        self.runs = ParquetTable(spark, f"{folder}/{prefix}runs")
        self.node_runs = ParquetTable(spark, f"{folder}/{prefix}node_runs")
        self.rejects = ParquetTable(spark, f"{folder}/{prefix}upload_rejects")

    def bootstrap(self) -> None:
        """Create the empty metadata tables if they do not exist yet."""
        for table, schema in ((self.runs, RUNS_SCHEMA), (self.node_runs, NODE_RUNS_SCHEMA),
                              (self.rejects, REJECTS_SCHEMA)):
            if not table.exists():
                table.overwrite(self.spark.createDataFrame([], schema))

    def append(self, uploads: DataFrame) -> None:
        """Log the runs of ``uploads`` that are not logged yet (nothing when logging is off)."""
        if not self.enabled:
            return
        self.bootstrap()
        parsed = RR.parsed_uploads(uploads)
        new_runs = RR.runs(parsed).join(self.runs.read().select("run_id"), "run_id", "left_anti")
        new_nodes = RR.node_runs(parsed).join(self.node_runs.read().select("run_id", "node_id"),
                                              ["run_id", "node_id"], "left_anti")
        new_rejects = RR.rejects(parsed).join(self.rejects.read().select("upload_id"), "upload_id", "left_anti")
        self.runs.append(new_runs.select(*[f.name for f in RUNS_SCHEMA.fields]))
        self.node_runs.append(new_nodes.select(*[f.name for f in NODE_RUNS_SCHEMA.fields]))
        self.rejects.append(new_rejects.select(*[f.name for f in REJECTS_SCHEMA.fields]))
