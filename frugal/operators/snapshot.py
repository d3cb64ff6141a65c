"""SCD Type 2 snapshots: close a version when the source row changes and open a new one.

Intervals are ``[valid_from, valid_to)`` with ``valid_to`` null while open.  A key absent from a run keeps
its open version (no deletes).  Replaying a run is a no-op, and a change dated at or before the open
version's ``valid_from`` is rejected (the run fails and the stored history stays as it was).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frugal.functions.compare import differs, row_differs

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def snapshot_run(history: DataFrame, current: DataFrame, keys: list[str], compare: list[str], as_of) -> DataFrame:
    """The history after one snapshot run at ``as_of`` with ``current`` (one row per key)."""
    value_cols = [c for c in current.columns if c not in keys]
    out_cols = [*keys, VALID_FROM, VALID_TO, *value_cols]
    ts = F.lit(as_of).cast("timestamp_ntz")
    closed = history.where(F.col(VALID_TO).isNotNull()).select(*out_cols)
    open_ = history.where(F.col(VALID_TO).isNull()).select(
        *keys, F.struct(VALID_FROM, *value_cols).alias("o"))
    cur = current.select(*keys, F.struct(*value_cols).alias("c"))
    j = open_.join(cur, keys, "full")
    change = F.col("o").isNotNull() & F.col("c").isNotNull() & differs("o", "c", compare, current.schema)
    too_early = change & (ts <= F.col(f"o.{VALID_FROM}"))
    old_version = F.struct(*[F.col(k) for k in keys], F.col(f"o.{VALID_FROM}").alias(VALID_FROM),
                           F.when(change, ts).cast("timestamp_ntz").alias(VALID_TO),
                           *[F.col(f"o.{c}").alias(c) for c in value_cols])
    new_version = F.struct(*[F.col(k) for k in keys], ts.alias(VALID_FROM),
                           F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
                           *[F.col(f"c.{c}").alias(c) for c in value_cols])
    # The guard is part of the emitted expression, so it cannot be pruned away.
    versions = (F.when(too_early, F.raise_error(F.lit("snapshot change dated at or before its open version")))
                .when(F.col("o").isNull(), F.array(new_version))
                .when(change, F.array(old_version, new_version)).otherwise(F.array(old_version)))
    emitted = j.select(F.explode(versions).alias("v")).select("v.*")
    return closed.unionByName(emitted.select(*out_cols))


def history_from_runs(rows: DataFrame, keys: list[str], compare: list[str], as_of: str) -> DataFrame:
    """The history that replaying snapshot runs in ``as_of`` order produces, computed in one pass.

    ``rows`` holds one row per key and run with the run time in column ``as_of``.  A version opens at a
    key's first run and at every run whose row differs from the key's previous row; it closes when the
    next version opens.
    """
    w = Window.partitionBy(*keys).orderBy(as_of)
    prev = [F.lag(F.col(c)).over(w) for c in compare]
    opens = F.lag(F.col(as_of)).over(w).isNull() | row_differs(prev, [F.col(c) for c in compare])
    versions = rows.withColumn("_opens", opens).where("_opens")
    value_cols = [c for c in rows.columns if c not in keys and c != as_of and c != "_opens"]
    return versions.select(
        *keys, F.col(as_of).alias(VALID_FROM),
        F.lead(F.col(as_of)).over(Window.partitionBy(*keys).orderBy(as_of)).alias(VALID_TO), *value_cols)


OPEN_PARTITION = "is_open"


def snapshot_into(table, current: DataFrame, keys: list[str], compare: list[str], as_of: str,
                  columns: list[str], props: dict | None = None) -> None:
    """One snapshot run against a history table partitioned by ``is_open``.

    Closed versions never change again, so a run reads only the open versions, appends the versions it
    closes and replaces the open partition, in a single published version.  The work per run is bounded
    by the number of open versions and changes, not by the length of the history.
    """
    if table.exists():
        open_now = table.read().where(F.col(OPEN_PARTITION)).select(*columns)
    else:
        from pyspark.sql import types as T
        fields = {f.name: f for f in current.schema.fields}
        ts = T.TimestampNTZType()
        schema = T.StructType([fields[keys[0]], T.StructField(VALID_FROM, ts), T.StructField(VALID_TO, ts),
                               *[fields[c] for c in columns if c not in (keys[0], VALID_FROM, VALID_TO)]])
        open_now = current.sparkSession.createDataFrame([], schema)
    after = snapshot_run(open_now, current, keys, compare, as_of).select(*columns)
    out = after.withColumn(OPEN_PARTITION, F.col(VALID_TO).isNull())
    if table.exists():
        table.replace_partitions(out, replaced_if_empty={"true"}, appended={"false"}, props=props)
    else:
        table.overwrite(out, props=props)
