"""Keyed merges into a table: the default upsert and the change-aware merge.

* ``upsert``: every matched row is rewritten (and stamped), changed or not; new keys are inserted;
  target keys missing from the source are retained.  This is SCD Type 1.
* ``when_changed``: a matched row is rewritten only when a compared column differs null-safely;
  otherwise the target row, including its audit stamp, is left untouched.  The audit column then means
  "last real change" instead of "last run".

Keys may be composite; a null or duplicate key in the source raises before anything is written.
Keys match under their column's collation.  Neither merge deletes.

``merge_into`` writes the whole merged table.  ``append_changes`` writes only the inserted and changed
rows, with their run time, next to those of earlier runs; ``current_rows`` reads the latest row of each
key.  When what was appended has grown to a stated share of the table, it can be folded into one current row
for each key.  A run then reads about as much as the current table and writes what has changed.

Physical plan.  A daily source is usually small next to the target: a left join streams the target once,
and an anti join against the target's keys alone finds new rows.  Spark broadcasts the source if its size
in bytes allows, and shuffles both sides otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frugal.functions.compare import differs
from frugal.operators.latest import latest_per_key
from frugal.sources.parquet_table import ParquetTable

INSERTED, UPDATED, UNCHANGED, RETAINED = "inserted", "updated", "unchanged", "retained"
ACTION = "_action"


class MergeKeyError(ValueError):
    """The merge source has null or duplicate keys."""


@dataclass
class MergeSpec:
    keys: list[str]
    when_changed: bool = False
    compare: list[str] | None = None   # default: every column but the keys and the audit column
    audit_col: str | None = None
    run_ts: object = None              # literal value stamped into audit_col on written rows

    def compared(self, columns: list[str]) -> list[str]:
        if self.compare is not None:
            return list(self.compare)
        return [c for c in columns if c not in self.keys and c != self.audit_col]


def validate_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise ``MergeKeyError`` on null or duplicate keys."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.agg(F.count_if(F.col("_n") > 1).alias("dups"),
                        F.count_if(any_null).alias("nulls")).collect()[0]
    if stats["nulls"] or stats["dups"]:
        raise MergeKeyError(f"merge source has {stats['nulls'] or 0} null and {stats['dups'] or 0} duplicate keys")


def _stamp(spec: MergeSpec, dtype) -> Column:
    return F.lit(spec.run_ts).cast(dtype)


def classify(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """All keys of target and source with the merge ``_action`` and both sides as ``t``/``s`` structs.

    This is the analysis view behind the merge: grouping it by ``_action`` gives the change summary.
    """
    cols = [c for c in source.columns if c not in spec.keys]
    t = target.select(*spec.keys, F.struct(*[c for c in target.columns if c not in spec.keys]).alias("t"))
    s = source.select(*spec.keys, F.struct(*cols).alias("s"))
    joined = t.join(s, spec.keys, "full")
    compared = spec.compared(source.columns)
    change = differs("t", "s", compared, source.schema)
    action = (F.when(F.col("t").isNull(), INSERTED).when(F.col("s").isNull(), RETAINED)
              .when(change, UPDATED).otherwise(UNCHANGED))
    return joined.withColumn(ACTION, action)


def _resolve(rows: DataFrame, target_cols: list, spec: MergeSpec, schema) -> DataFrame:
    """Project merged rows from a frame holding keys, ``t.*``/``s.*`` structs and ``_action``."""
    take_source = F.col(ACTION).isin(INSERTED, UPDATED) if spec.when_changed else \
        F.col(ACTION).isin(INSERTED, UPDATED, UNCHANGED)
    out = []
    for name in target_cols:
        if name in spec.keys:
            out.append(F.col(name))
        elif name == spec.audit_col:
            out.append(F.when(take_source, _stamp(spec, schema[name].dataType))
                       .otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out.append(F.when(take_source, F.col(f"s.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
    return rows.select(*out)


def merge(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """The merged table as a DataFrame (nothing is written).

    ``target`` has the source columns plus the audit column (if any).
    """
    t = target.select(*spec.keys, F.struct(*[c for c in target.columns if c not in spec.keys]).alias("t"))
    s = source.select(*spec.keys, F.struct(*[c for c in source.columns if c not in spec.keys]).alias("s"))
    change = differs("t", "s", spec.compared(source.columns), source.schema)
    held = t.join(s, spec.keys, "left").withColumn(
        ACTION, F.when(F.col("s").isNull(), RETAINED).when(change, UPDATED).otherwise(UNCHANGED))
    new = s.join(target.select(*spec.keys), spec.keys, "left_anti").select(
        *spec.keys, F.lit(None).cast(t.schema["t"].dataType).alias("t"), "s", F.lit(INSERTED).alias(ACTION))
    return _resolve(held.unionByName(new), target.columns, spec, target.schema)


def _empty_target(source: DataFrame, spec: MergeSpec) -> DataFrame:
    audit = [T.StructField(spec.audit_col, T.TimestampNTZType(), True)] if spec.audit_col else []
    return source.sparkSession.createDataFrame([], T.StructType(source.schema.fields + audit))


def merge_into(table: ParquetTable, source: DataFrame, spec: MergeSpec, target_schema=None,
               props: dict | None = None, unique_source: bool = False) -> None:
    """Validate the source keys, merge it into ``table`` and publish the result (staged).

    The first run of a table (no version yet) starts from an empty target of ``target_schema``, or of
    the source columns plus the audit column.  ``unique_source`` skips the key check for a source that is
    unique by construction or was validated beforehand.
    """
    if not unique_source:
        validate_keys(source, spec.keys)
    if table.exists():
        target = table.read()
    elif target_schema is not None:
        target = source.sparkSession.createDataFrame([], target_schema)
    else:
        target = _empty_target(source, spec)
    table.overwrite(merge(target, source, spec), props)


def current_rows(table: ParquetTable, keys: list[str], audit_col: str) -> DataFrame:
    """The latest row of each key in a table written by :func:`append_changes`."""
    return latest_per_key(table.read(), keys, [audit_col])


def append_changes(table: ParquetTable, source: DataFrame, spec: MergeSpec, props: dict | None = None,
                   unique_source: bool = False, fold_at: float | None = None) -> None:
    """A change-aware merge that appends the inserted and changed rows, stamped with the run time.

    Of the rows written before, only those of the source's keys are compared.  With ``fold_at``, once the rows
    appended since the table was last folded take more than that many times the bytes it had then, all are folded
    into one current row for each key.
    """
    if not unique_source:
        validate_keys(source, spec.keys)
    written = table.read() if table.exists() else _empty_target(source, spec)
    held = latest_per_key(written.join(source.select(*spec.keys), spec.keys, "left_semi"), spec.keys, [spec.audit_col])
    t = held.select(*spec.keys, F.struct(*[c for c in held.columns if c not in spec.keys]).alias("t"))
    s = source.select(*spec.keys, F.struct(*[c for c in source.columns if c not in spec.keys]).alias("s"))
    change = differs("t", "s", spec.compared(source.columns), source.schema)
    rows = s.join(t, spec.keys, "left").where(F.col("t").isNull() | change).select(
        *spec.keys, "s.*", _stamp(spec, written.schema[spec.audit_col].dataType).alias(spec.audit_col))
    table.append(rows.select(*written.columns), props)
    if fold_at is None:
        return
    size = sum(size for _, size in table.stored_sizes().values())
    folded = table.props().get("folded_bytes")
    if folded is None:
        table.set_props({"folded_bytes": size})  # the first run's rows have nothing to be folded with
    elif size > (1 + fold_at) * folded:
        table.overwrite(current_rows(table, spec.keys, spec.audit_col).select(*written.columns))
        table.set_props({"folded_bytes": sum(size for _, size in table.stored_sizes().values())})
