"""Operators on case-insensitive columns: filter, join, sort and recollation of a stored table.

The collation is a property of the stored column.  A filter or join on it needs no function call on
either side (the literal adopts the column's collation), and a change of collation takes effect only
when the table is rebuilt: an incremental run casts its source to the stored schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frugal.functions.collation import CI, ci, collate_columns, plain
from frugal.sources.parquet_table import ParquetTable


def ci_filter(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose collated ``column`` equals ``value``; the comparison uses the stored collation."""
    return df.where(F.col(column) == F.lit(value))


def upper_filter(df: DataFrame, column: str, value: str) -> DataFrame:
    """The control: upper-case every row and compare with the upper-cased value."""
    return df.where(F.upper(F.col(column)) == F.upper(F.lit(value)))


def ci_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
            spellings: DataFrame | None = None) -> DataFrame:
    """Equi-join on keys compared case-insensitively (both sides collated).

    Width doesn't count either, but accents and blanks do, and nulls match nothing.  Spark broadcasts a side that is
    small enough; otherwise both shuffle on the collated key.  So sum up rows of one key before joining if a key
    can hold many.

    Comparing text under a collation costs far more than comparing bytes.  If left rows can't be summed up, pass
    ``spellings``, a frame whose column ``left_key`` has at least every value that ``left`` has there.  Each
    is then compared once, and left rows find their matches by its bytes.  ``how`` must not keep unmatched right rows then.
    """
    r = right.withColumn("_rk", ci(right_key))
    if spellings is None:
        l = left.withColumn("_lk", ci(left_key))
        return l.join(r, l["_lk"] == r["_rk"], how).drop("_lk", "_rk")
    if how not in ("inner", "left"):
        raise ValueError(f"a join by spellings is inner or left, not {how}")
    known = spellings.select(plain(left_key).alias("_spelling")).distinct()
    matched = known.join(r, ci("_spelling") == r["_rk"]).drop("_rk")
    l = left.withColumn("_lk", plain(left_key))
    return l.join(matched, l["_lk"] == matched["_spelling"], how).drop("_lk", "_spelling")


def ci_order_by(df: DataFrame, column: str, tie_break: str, limit: int | None = None,
                position: str | None = "position") -> DataFrame:
    """Sort by ``column`` case-insensitively (nulls last), ties by ``tie_break`` in binary order.

    With ``limit`` the plan is a top-k (no full sort); ``position`` numbers the kept rows from 1.
    """
    order = [ci(column).asc_nulls_last(), F.col(tie_break).asc()]
    out = df.orderBy(*order)
    if limit is not None:
        out = out.limit(limit)
    if position:
        out = out.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to a stored schema (types and collations), columns in stored order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def recollate_table(table: ParquetTable, source: DataFrame, collations: dict[str, str | None],
                    keys: list[str], full_refresh: bool = False) -> str:
    """Write ``source`` into ``table`` honouring declared collations only on a full refresh.

    A full refresh (or the first build) stores the declared collations.  An incremental run keeps the
    stored column definitions: the source is cast to the stored schema and merged on ``keys``.
    Returns ``'full_refresh'`` or ``'incremental'``.
    """
    from frugal.operators.merge import MergeSpec, merge_into

    if full_refresh or not table.exists():
        table.overwrite(collate_columns(source, collations))
        return "full_refresh"
    stored = table.schema()
    merge_into(table, conform(source, stored), MergeSpec(keys=keys, when_changed=True), target_schema=stored)
    return "incremental"


def stored_collation(table: ParquetTable, column: str) -> str:
    dtype = table.schema()[column].dataType
    return "und:ci" if isinstance(dtype, T.StringType) and dtype.collation == CI else "binary"
