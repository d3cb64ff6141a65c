"""Jobs over graphs: the build's dependency graph and the account hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frugal.operators import collation_ops as C
from frugal.operators.graph import closure_and_depth, resolve_chains
from frugal.plans import costs, runlog
from frugal.plans.collated import _posted_revenue, accounts_table
from frugal.sources.raw import read_raw


def dependency_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``nodes(node)`` and ``edges(src, dst)``: an edge from each known dependency to its dependant."""
    cat = read_raw(spark, root, "node_catalog")
    nodes = cat.select(F.col("node_id").alias("node")).distinct()
    deps = cat.select(F.col("node_id").alias("dst"), F.explode("depends_on").alias("src"))
    edges = deps.join(nodes, deps.src == nodes.node).select("src", "dst").distinct()
    return nodes, edges


def _lineage(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``nodes``, ``closure(src, dst)`` and ``depth(node, depth)`` of the dependency graph."""
    nodes, edges = dependency_graph(spark, root)
    closure, depth = closure_and_depth(nodes, edges)
    return nodes, closure, depth


def lineage_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every node in the dependency graph and the sizes of its upstream and downstream sets."""
    nodes, closure, depth = _lineage(spark, root)
    pairs = closure.where(F.col("src") != F.col("dst"))
    up = pairs.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("ancestors"))
    down = pairs.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("descendants"))
    out = nodes.join(depth, "node", "left").join(up, "node", "left").join(down, "node", "left")
    return out.select(F.col("node").alias("node_id"), F.col("depth").cast("int").alias("depth"),
                      F.coalesce("ancestors", F.lit(0)).cast("bigint").alias("ancestors"),
                      F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"))


def downstream_cost_closure(spark: SparkSession, root: str) -> DataFrame:
    """Each node's own job cost plus the cost of every distinct node downstream of it."""
    nodes, closure, _ = _lineage(spark, root)
    cat = read_raw(spark, root, "node_catalog").select(F.col("node_id").alias("node"), "node_name")
    spend = costs.job_cost(spark, root).where(F.col("model_name").isNotNull()) \
        .groupBy(F.col("model_name").alias("node_name")).agg(F.sum("cost_usd").alias("spend"))
    own = cat.join(spend, "node_name", "left").select("node", F.coalesce("spend", F.lit(0.0)).alias("own"))
    pairs = closure.where(F.col("src") != F.col("dst"))
    down = pairs.join(own.withColumnRenamed("node", "dst"), "dst").groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("descendants"), F.sum("own").alias("down_cost"))
    out = own.join(down, "node", "left")
    return out.select(F.col("node").alias("node_id"), F.col("own").alias("own_cost_usd"),
                      F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
                      (F.col("own") + F.coalesce("down_cost", F.lit(0.0))).alias("closure_cost_usd"))


def failure_blast_radius(spark: SparkSession, root: str) -> DataFrame:
    """For runs with erroring nodes: expected downstream skips against the skips the metadata logged."""
    _, closure, _ = _lineage(spark, root)
    nr = runlog.logged_node_runs(spark, root).select("run_id", "node_id", "status")
    errored = nr.where(F.col("status") == "error").select("run_id", F.col("node_id").alias("src"))
    below = errored.join(closure, "src").select("run_id", F.col("dst").alias("node_id")).distinct()
    expected = below.join(nr.select("run_id", "node_id"), ["run_id", "node_id"], "left_semi") \
        .join(errored.withColumnRenamed("src", "node_id"), ["run_id", "node_id"], "left_anti") \
        .withColumn("e", F.lit(True))
    logged = nr.where(F.col("status") == "skipped").select("run_id", "node_id", F.lit(True).alias("l"))
    both = expected.join(logged, ["run_id", "node_id"], "full").groupBy("run_id").agg(
        F.count_if(F.col("e").isNotNull()).alias("expected_skipped"),
        F.count_if(F.col("l").isNotNull()).alias("logged_skipped"),
        F.count_if(F.col("e").isNull() | F.col("l").isNull()).alias("mismatched"))
    runs = errored.groupBy("run_id").agg(F.count(F.lit(1)).alias("errored"))
    out = runs.join(both, "run_id", "left")
    return out.select("run_id", "errored",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("expected_skipped", "logged_skipped", "mismatched")])


def hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """``account_code, ultimate_parent_code, depth, in_cycle`` for every current account."""
    accts = accounts_table(spark, root).select("account_code", "parent_account_code")
    known = accts.select(F.col("account_code").alias("parent_account_code"), F.lit(True).alias("_known"))
    links = accts.join(known, "parent_account_code", "left").select(
        F.col("account_code").alias("node"),
        F.when(F.col("_known"), F.col("parent_account_code")).alias("parent"))
    res = resolve_chains(links)
    return res.select(F.col("node").alias("account_code"), F.col("top").alias("ultimate_parent_code"),
                      F.col("hops").alias("depth"), "in_cycle")


def account_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each account's ultimate parent, following parent links to the top and detecting loops."""
    return hierarchy(spark, root)


def hierarchy_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Posted invoice and fee revenue in euros rolled up to each ultimate parent account."""
    tops = hierarchy(spark, root).select("account_code", "ultimate_parent_code")
    accts = accounts_table(spark, root).select("account_code").join(tops, "account_code")
    joined = C.ci_join(_posted_revenue(spark, root), accts, "entry_account_code", "account_code")
    return joined.groupBy("ultimate_parent_code").agg(
        F.count_distinct("account_code").alias("accounts"), F.sum("entries").alias("entries"),
        F.coalesce(F.sum("amount_eur"), F.lit(0.0)).alias("revenue_eur"))
