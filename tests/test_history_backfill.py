"""Account extracts loaded out of order against histories rebuilt after every load."""

from __future__ import annotations

import random

from frugal.plans import history
from frugal.plans.accounts import ACCOUNT_COLUMNS, ACCOUNT_VALUE_COLUMNS, ingest_accounts
from frugal.session import fresh_path
from frugal.sources.parquet_table import ParquetTable
from frugal.sources.raw import ACCOUNT_KEY, SCHEMAS, read_raw


def rebuilt(rows: list[dict], days: set) -> set[tuple]:
    """The versions of all accounts over the given extract dates."""
    versions: dict = {}
    for r in sorted((r for r in rows if r["extract_date"] in days), key=lambda r: r["extract_date"]):
        values = tuple(tuple(v) if isinstance(v := r[c], list) else v for c in ACCOUNT_VALUE_COLUMNS)
        of = versions.setdefault(r["account_code"], [])
        if not of or of[-1][1] != values:
            of.append((r["extract_date"], values))
    return {(code, start, stop, *values) for code, of in versions.items()
            for (start, values), stop in zip(of, [d for d, _ in of[1:]] + [None])}


def test_backfilled_history(spark, sf0001):
    raw = read_raw(spark, sf0001, "account_extracts")
    rows = [r.asDict() for r in ingest_accounts(raw).collect()]
    full = {r["extract_date"] for r in rows if r["extract_kind"] == "full"}
    order = sorted(full) + sorted({r["extract_date"] for r in rows} - full)
    stretches: dict = {}
    now: set = set()
    for load in range(1, len(order) + 1):
        then, now = now, rebuilt(rows, set(order[:load]))
        for v in now - then:
            stretches.setdefault(v, []).append([load, None])
        for v in then - now:
            stretches[v][-1][1] = load - 1
    expected = {(*v, *s) for v, of in stretches.items() for s in of}
    folder = fresh_path(spark, "backfill_test")
    found = history.account_history_backfill(spark, sf0001, folder)
    got = [(r.account_code, r.valid_from.date(), r.valid_to and r.valid_to.date(), *[tuple(v) if isinstance(v := r[c], list) else v
           for c in ACCOUNT_VALUE_COLUMNS], r.first_load, r.last_load) for r in found.collect()]
    assert set(got) == expected and len(got) == len(expected) and any(r[-1] for r in got)
    final = found.where("last_load is null").select(*history.HISTORY_COLUMNS)
    whole = history.account_history(spark, sf0001).select(*history.HISTORY_COLUMNS)
    assert final.exceptAll(whole).isEmpty() and whole.exceptAll(final).isEmpty()
    version = ParquetTable(spark, folder).version
    assert history.account_history_backfill(spark, sf0001, folder).count() == len(got) and ParquetTable(spark, folder).version == version
    assert set(ACCOUNT_COLUMNS) < set(found.columns)


def test_extracts_loaded_in_any_order(spark):
    """Versions are split, shortened and joined as if all extracts loaded so far had come by date."""
    days = ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04", "2024-03-05"]
    codes = [f"A{n}" for n in range(60)]
    draw = random.Random(5)
    segments = {d: {c: draw.choice("xy") for c in codes if draw.random() < 0.8} for d in days}
    kinds = [f.simpleString() for f in SCHEMAS["account_extracts"] if f.name in ACCOUNT_COLUMNS]
    schema = ", ".join(k.replace(":", " ", 1) for k in kinds)
    names = [k.split(":")[0] for k in kinds]

    def extract(day):
        return spark.createDataFrame([tuple({ACCOUNT_KEY: c, "segment": s}.get(n) for n in names) for c, s in segments[day].items()], schema)

    log, loaded = ParquetTable(spark, fresh_path(spark, "any_order_test")), []
    for load_no, day in enumerate([days[k] for k in (2, 0, 4, 1, 3)], 1):
        later = spark.createDataFrame([(c, f"{d} 06:00:00") for d in loaded if d > day for c in segments[d]], "account_code string, as_of string")
        history.load_extract(log, extract(day), f"{day} 06:00:00", later.withColumn("as_of", later.as_of.cast("timestamp_ntz")), load_no)
        loaded.append(day)
        held = log.read().groupBy(ACCOUNT_KEY, "valid_from", "valid_to", "segment").agg({"change": "sum"}).where("`sum(change)` <> 0").collect()
        expected = set()
        for code in codes:
            seen = [(d, segments[d][code]) for d in sorted(loaded) if code in segments[d]]
            opened = [v for k, v in enumerate(seen) if k == 0 or seen[k - 1][1] != v[1]]
            expected |= {(code, d, stop, s) for (d, s), stop in zip(opened, [d for d, _ in opened[1:]] + [None])}
        assert {(r.account_code, str(r.valid_from.date()), r.valid_to and str(r.valid_to.date()), r.segment) for r in held} == expected
        assert len(held) == len(expected)
