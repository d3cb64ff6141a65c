"""Jobs over logged runs and the dependency graph: runs that were not needed, and what bounds a run's duration."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frugal.functions.timeparts import epoch
from frugal.operators.graph import closure_and_depth, cut_lineage, transitive_closure
from frugal.plans import runlog
from frugal.plans.lineage import dependency_graph
from frugal.sources.raw import read_raw

TURN = ["env_key", "node_id", "started_at"]  # what a finished run shares with others started at the same time


def finished_runs(spark: SparkSession, root: str) -> DataFrame:
    """Finished runs of catalog nodes, with the start of the one before in the same environment.

    A null environment is one of its own; ``env_key`` tells it from all others.
    """
    runs = runlog.logged_runs(spark, root).select("run_id", "env")
    nodes = read_raw(spark, root, "node_catalog").select("node_id", (F.col("resource_type") == "seed").alias("is_seed"))
    done = (runlog.logged_node_runs(spark, root)
            .where("status not in ('error', 'skipped') and started_at is not null and completed_at is not null")
            .select("run_id", "node_id", "started_at", "completed_at", "execution_time")
            .join(runs, "run_id").join(nodes, "node_id").withColumn("env_key", F.to_json(F.struct("env"))))
    # by time rather than by row, so that runs started together have the same one before
    earlier = Window.partitionBy("env_key", "node_id").orderBy(F.timestamp_diff("MICROSECOND", epoch(), F.col("started_at"))) \
        .rangeBetween(Window.unboundedPreceding, -1)
    return done.withColumn("previous_started_at", F.max("started_at").over(earlier))


def passed_on(runs: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Which turns look at what a run wrote: ``TURN`` of the run and, as ``to_node_id`` and ``to_started_at``, theirs.

    A node's turns look at disjoint stretches of time, each from one start to the next, so a run matters to one
    turn of every node downstream: the first that starts after it has completed.
    """
    written = runs.join(ancestors, runs.node_id == ancestors.src).select(
        "env_key", F.col("dst").alias("to_node_id"), F.col("completed_at").alias("at"), F.lit(0).alias("is_start"),
        F.struct("node_id", "started_at").alias("run"))
    starts = runs.select("env_key", F.col("node_id").alias("to_node_id"), F.col("started_at").alias("at"),
                         F.lit(1).alias("is_start"), F.lit(None).cast(written.schema["run"].dataType).alias("run")).distinct()
    onwards = Window.partitionBy("env_key", "to_node_id").orderBy("at", "is_start").rowsBetween(0, Window.unboundedFollowing)
    met = written.unionByName(starts).withColumn(
        "to_started_at", F.first(F.when(F.col("is_start") == 1, F.col("at")), ignorenulls=True).over(onwards))
    return met.where("is_start = 0 and to_started_at is not null").select(
        "env_key", "run.*", "to_node_id", "to_started_at").distinct()


def needless_turns(runs: DataFrame, ancestors: DataFrame) -> DataFrame:
    """The turns in which nothing upstream had changed since the node last ran.

    Seeds and first runs bring something new.  So does a run if one upstream that brought something new completed
    between its previous start and its start.  This spreads along the graph, at most as many steps as it is deep.
    """
    runs = cut_lineage(runs)
    links = cut_lineage(passed_on(runs, ancestors))
    turns = runs.select(*TURN, "is_seed", "previous_started_at").distinct()
    reached = needed = cut_lineage(turns.where("is_seed or previous_started_at is null").select(*TURN))
    for _ in count():
        following = links.join(reached, TURN, "left_semi").select(
            "env_key", F.col("to_node_id").alias("node_id"), F.col("to_started_at").alias("started_at")).distinct()
        reached = cut_lineage(following.join(needed, TURN, "left_anti"))
        if reached.isEmpty():
            return turns.select(*TURN).join(needed, TURN, "left_anti")
        needed = cut_lineage(needed.unionByName(reached))


def needless_node_runs(spark: SparkSession, root: str) -> DataFrame:
    """Node runs that need not have happened, as nothing upstream had changed since the last one, and their cost."""
    _, edges = dependency_graph(spark, root)
    ancestors = transitive_closure(edges).where("src <> dst")
    runs = cut_lineage(finished_runs(spark, root))
    needless = runs.join(needless_turns(runs, ancestors), TURN, "left_semi")
    costs = runlog.node_cost_history(spark, root).select(
        "run_id", "node_id", (F.col("cost_usd") + F.col("hook_cost_usd")).alias("wasted_cost_usd"))
    return needless.join(costs, ["run_id", "node_id"], "left").select(
        "run_id", "node_id", "env", "started_at", "previous_started_at", "execution_time", "wasted_cost_usd")


def longest_path(nodes) -> F.Column:
    """The longest path through an array of ``depth, node_id, seconds, ancestors``: its ``seconds`` and ``path``.

    The nodes are taken from the top of the graph down.  Each continues the longest path that ends in one of its
    ancestors.
    """
    def extend(paths, node):
        above = F.filter(paths, lambda p: F.array_contains(node["ancestors"], F.element_at(p["path"], -1)))
        best = F.array_max(above)
        return F.concat(paths, F.array(F.struct(
            (node["seconds"] + F.coalesce(best["seconds"], F.lit(0.0))).alias("seconds"),
            F.concat(F.coalesce(best["path"], F.array().cast("array<string>")), F.array(node["node_id"])).alias("path"))))

    none = F.array().cast("array<struct<seconds: double, path: array<string>>>")
    return F.array_max(F.aggregate(F.array_sort(nodes), none, extend))


def run_critical_path(spark: SparkSession, root: str) -> DataFrame:
    """Per logged run, the chain of dependent nodes that takes longest, which bounds the run's duration.

    A run's nodes are at most those of the catalog, so they are put together in one row.  Nodes on a loop of the
    graph, or below one, have no order and count as if they depended on nothing.
    """
    nodes, edges = dependency_graph(spark, root)
    closure, depth = closure_and_depth(nodes, edges)
    upstream = closure.groupBy(F.col("dst").alias("node")).agg(F.collect_set("src").alias("ancestors"))
    graph = depth.where("depth is not null").join(upstream, "node").withColumnRenamed("node", "node_id")
    runs = runlog.logged_node_runs(spark, root).select("run_id", "node_id", F.coalesce("execution_time", F.lit(0.0)).alias("seconds"))
    placed = runs.join(graph, "node_id", "left").select("run_id", "seconds", F.struct(
        F.coalesce("depth", F.lit(0)).alias("depth"), "node_id", "seconds",
        F.coalesce("ancestors", F.array().cast("array<string>")).alias("ancestors")).alias("node"))
    per_run = placed.groupBy("run_id").agg(F.count("*").alias("nodes"), F.sum("seconds").alias("total_seconds"),
                                           longest_path(F.collect_list("node")).alias("longest"))
    return per_run.select("run_id", "nodes", "total_seconds",
                          F.least("longest.seconds", "total_seconds").alias("critical_seconds"),  # sums may differ in the last digit
                          F.col("longest.path").alias("critical_path"))
