"""Pick one row per key by an ordering, as a hash aggregate rather than a window.

``max(struct(order..., row))`` is evaluated with map-side partial aggregation, so a key that holds a large
share of the rows is reduced to one candidate per input partition before the shuffle.  A
``row_number()`` window would instead sort every row of that key inside one task.  Struct ordering
compares field by field with nulls lowest, which is the tie rule the jobs need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str], *extra: Column,
                   earliest: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order_by`` tuple.

    Remaining ties are broken by the rest of the row, so the choice is deterministic.  ``extra`` are
    additional aggregate columns computed over all rows of the key.
    """
    values = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      F.struct(*values).alias("_row"))
    pick = F.min(packed) if earliest else F.max(packed)
    out = df.groupBy(*keys).agg(pick.alias("_pick"), *extra)
    extra_names = [c for c in out.columns if c not in keys and c != "_pick"]
    return out.select(*keys, *[F.col(f"_pick._row.{c}").alias(c) for c in values], *extra_names)
