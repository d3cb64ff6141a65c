"""Session helpers: building a local session and locating the shared work folder.

Jobs that write tables (merges, snapshots, quarantines) write under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must point at shared storage; a local session that
left it unset gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "frugal", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs: AQE on, no UI, UTC session time zone."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes.

    Read from ``spark.checkpoint.dir``, or from the context's own checkpoint folder.  When both are unset
    and the master is local, a fresh folder becomes the context's checkpoint folder; on a cluster that is
    an error, because a machine-local folder would not be visible to executors.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if context.getCheckpointDir() is None:
            if not context.master.startswith("local"):
                raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
            context.setCheckpointDir(tempfile.mkdtemp(prefix="frugal-"))
        root = context.getCheckpointDir()
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one job invocation."""
    return f"{work_root(spark)}/frugal/{name}-{uuid.uuid4().hex[:12]}"
