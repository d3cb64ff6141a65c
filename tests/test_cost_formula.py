"""The cost of a job is exact until its sum is rounded."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from frugal.functions.cost import cost


def test_cost_is_summed_before_it_is_rounded(spark):
    rows = [(7, 123_456_789_012_345, 98_765_432_101, "5.123457", "0.052631"), (2, 1, 1, "0.000001", "0.000001"),
            (3, 2 ** 62, 2 ** 40, "99999.999999", "12345.678901"), (4, 0, 0, "5", "1"), (5, 10, 10, None, "1")]
    rows = [(i, b, ms, pb and Decimal(pb), Decimal(pc)) for i, b, ms, pb, pc in rows]
    df = spark.createDataFrame(rows, "id int, b bigint, ms bigint, pb decimal(18,6), pc decimal(18,6)")
    got = {r[0]: r[1] for r in df.select("id", cost(F.col("b"), F.col("ms"), F.col("pb"), F.col("pc"))).collect()}
    for i, b, ms, pb, pc in rows:
        if pb is None:
            assert got[i] is None
        else:
            exact = Fraction(b, 2 ** 40) * Fraction(pb) + Fraction(ms, 3_600_000) * Fraction(pc)
            assert abs(Fraction(got[i]) - exact) <= exact * Fraction(1, 2 ** 52)
