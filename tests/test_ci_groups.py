"""Case-insensitive grouping against pandas: for ASCII text, UNICODE_CI groups equal lower-cased groups."""

from __future__ import annotations

import pandas as pd

from frugal.plans import collated


def _ascii(values) -> bool:
    return all(v is None or (isinstance(v, str) and v.isascii()) for v in values)


def test_case_variant_report_matches_lowercase_grouping(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/account_extracts.parquet")
    expected = {}
    for col in ("segment", "country_code", "email"):
        vals = raw[col].dropna()
        assert _ascii(vals)
        for key, g in vals.groupby(vals.str.lower()):
            spellings = sorted(set(g))
            if len(spellings) > 1:
                expected[(col, min(spellings).lower())] = (spellings, len(g))
    got = {(r["column_name"], r["value_key"]): (list(r["spellings"]), r["rows"])
           for r in collated.case_variant_report(spark, sf001).collect()}
    assert got == expected


def test_segment_groups_match_lowercase_grouping(spark, sf001):
    accts = collated.accounts_table(spark, sf001).select("segment").toPandas()
    seg = accts.segment
    assert _ascii(seg.dropna())
    expected = {}
    for key, g in seg.dropna().groupby(seg.dropna().str.lower()):
        expected[min(g).lower()] = (len(g), g.nunique(), min(g))
    expected[None] = (int(seg.isna().sum()), 0, None)
    got = {r["segment_key"]: (r["accounts"], r["spellings"], r["first_spelling"])
           for r in collated.ci_segment_groups(spark, sf001).collect()}
    assert got == {k: v for k, v in expected.items() if v[0] > 0}
