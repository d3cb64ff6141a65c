"""The cost formula and the rate card lookup.

cost_usd = bytes_read / 2^40 * price('bytes_read_tib') + executor_ms / 3,600,000 * price('executor_core_hour')

Each job is priced with the rate card rows in effect when it was submitted (``effective_from`` inclusive,
``effective_to`` exclusive or open).  A missing price makes the cost null.  Both parts are brought to one denominator and summed as
decimals, so that only the finished sum is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYTES_SKU = "bytes_read_tib"
CORE_SKU = "executor_core_hour"
TIB = float(2 ** 40)
HOUR_MS = 3_600_000


def cost(bytes_read: Column, executor_ms: Column, price_bytes: Column, price_core: Column) -> Column:
    def scaled(amount: Column, price: Column, by: int) -> Column:
        return amount.cast("decimal(19,0)") * price.cast("decimal(18,6)") * F.lit(by).cast("decimal(13,0)")

    total = scaled(bytes_read, price_bytes, HOUR_MS) + scaled(executor_ms, price_core, int(TIB))
    return total.cast("double") / (TIB * HOUR_MS)


def attach_prices(df: DataFrame, rates: DataFrame, at: str = "submitted_at") -> DataFrame:
    """Add ``price_bytes`` and ``price_core``: the unit prices in effect at column ``at``."""
    out = df
    for sku, name in ((BYTES_SKU, "price_bytes"), (CORE_SKU, "price_core")):
        card = rates.where(F.col("sku") == sku).select(
            F.col("effective_from").alias(f"_from_{name}"), F.col("effective_to").alias(f"_to_{name}"),
            F.col("unit_price").alias(name))
        cond = (F.col(f"_from_{name}") <= F.col(at)) & (
            F.col(f"_to_{name}").isNull() | (F.col(at) < F.col(f"_to_{name}")))
        out = out.join(card, cond, "left").drop(f"_from_{name}", f"_to_{name}")
    return out
