"""Null-safe change detection between two versions of a row.

A column "differs" when its values are not equal null-safely: null equals null, null differs from a
value, NaN equals NaN, arrays compare element-wise in order, text compares in binary (so case-only and
white-space edits are changes even on a case-insensitive column).  No row hashes are used, so there are
no collisions to reason about.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _binary(c: Column, dtype: T.DataType | None) -> Column:
    # Compare collated text in binary so that a case-only edit still counts as a change.
    if isinstance(dtype, T.StringType) and dtype.collation != "UTF8_BINARY":
        return F.collate(c, "UTF8_BINARY")
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def same(a: Column, b: Column, dtype: T.DataType | None = None) -> Column:
    """True when ``a`` and ``b`` are equal null-safely (never null)."""
    return _binary(a, dtype).eqNullSafe(_binary(b, dtype))


def differs(left: str, right: str, columns: list[str], schema: T.StructType | None = None) -> Column:
    """True when any of ``columns`` differs between the row aliases ``left`` and ``right``."""
    if not columns:
        return F.lit(False)
    dtypes = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    tests = [~same(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"), dtypes.get(c)) for c in columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def row_differs(prev_cols: list[Column], cur_cols: list[Column]) -> Column:
    """True when any pair of columns differs null-safely (for window ``lag`` comparisons)."""
    out = F.lit(False)
    for p, c in zip(prev_cols, cur_cols):
        out = out | ~p.eqNullSafe(c)
    return out
