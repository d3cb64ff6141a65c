"""Learned operators, rules for URLs and web archives, on rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import random
import time
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from frugal.llm import language, quality_model, quality_rules, queries, toxicity, url_rules, warc
from frugal.llm.common import labelled_sample
from frugal.session import fresh_path

PAGES = [
    (1, "http://a.example/\r\nX: y", "<p>é</p>" * 2000), (2, None, None), (3, "u", ""), (4, "u", "x" * 99_999),
    (5, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n\r\n\r\n" * 50), (6, "u", "\r\n\r\n"), (7, "u", ""), (None, "u", "no id"),
    (4, "u", "x" * 99_999), (None, "u", "y" * 5000), (2**60 + 1, "u", "z"),
]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, record_id string")
    path = fresh_path(spark, "archives")
    warc.write_archives(pages, path, segment_bytes=1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # records lie across splits
    try:
        read = warc.read_pages(spark, path).withColumn("digest", warc.base32_sha1("payload")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(r.complete for r in read) and len({r.record_id for r in read}) == len(PAGES)
    expected = [(k or 0, (html or "").encode()) for k, _, html in PAGES]
    assert sorted((r.page_id or 0, bytes(r.payload)) for r in read) == sorted(expected)
    assert {r.digest for r in read} == {base64.b32encode(hashlib.sha1(b).digest()).decode() for _, b in expected}


def test_repeated_and_unnumbered_pages_come_back(spark, tmp_path):
    long, other = "x" * 99_999, "y" * 40_000
    rows = [(4, "u", long), (4, "u", long), (9, "u", long), (None, "u", long), (None, "u", other), (5, "u", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.archived_pages(spark, str(tmp_path)).drop("payload_digest").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (4, 99_999, "response", None), (4, 99_999, "revisit", 4), (9, 99_999, "revisit", 4), (None, 99_999, "revisit", 4),
        (None, 40_000, "response", None), (5, 0, "response", None)], key=str)


def test_incomplete_records_are_told(spark, tmp_path):
    (record,) = warc._records(1, "u", "abc", 1 << 20)
    parts = list(warc._records(2, "u", "abc" * 900, 1000))
    (tmp_path / "a.warc").write_bytes(warc.END.join([record[:-10], parts[0], *parts[2:], b""]))
    read = warc.read_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.complete) for r in read) == [(1, False), (2, False)]


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.net", "/x", "block")]
    cases = [("http://Example.NET/en/1?q", "example.net/en/", "allow"), ("http://m.example.net/de/", "net/", "block"),
             ("http://example.net", None, "allow"), ("x://b.a.net/xy#f", "a.net/x", "block"), ("a.net/x", None, "allow"), (None, None, "allow"),
             ("http://notexample.net.org/en/", None, "allow"), ("http://example.net/en/1?other", "example.net/en/", "allow"), ("", None, "allow")]
    pages = spark.createDataFrame([(k, c[0], "clash") for k, c in enumerate(cases)], "page_id long, url string, rule string")
    known = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, known).collect()}
    assert found == {k: c[1:] for k, c in enumerate(cases)}
    assert {r.verdict for r in url_rules.judge_urls(pages, known.limit(0)).collect()} == {"allow"}


def test_cutoffs_keep_to_the_exact_bound(spark):
    rng = random.Random(4)
    fields = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_capitals long"
    rows = [("big", True, (1000, 5000, rng.choice([0] * 99 + [60]), 10, 0, 0, 0)) for _ in range(4000)]
    rows += [("big", False, (1000, 5000, rng.choice([30, 250]), 10, 0, 0, 0)) for _ in range(300)]
    rows += [("small", True, (1000, 5000, 0, 10, 0, 0, 0))] * 20 + [("small", False, (1000, 5000, 500, 10, 0, 0, 0))] * 20
    labelled = spark.createDataFrame(rows, f"stratum string, good boolean, {quality_rules.MEASURES} struct<{fields}>")
    found = dict(quality_rules.choose_cutoffs(labelled, max_false_rejection=0.08).collect())

    good = [m[2] / 1000 for s, g, m in rows if s == "big" and g]
    bad = [m[2] / 1000 for s, g, m in rows if s == "big" and not g]
    tests = 2 * len(quality_rules.RULES) * len(quality_rules.CUTOFFS)
    passed = []
    for cutoff in quality_rules.CUTOFFS:
        k, n, p = sum(x > cutoff for x in good), len(good), 0.08 / len(quality_rules.RULES)
        if sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)) <= 0.05 / tests and sum(x > cutoff for x in bad) > k:
            passed.append((sum(x > cutoff for x in bad) - k, cutoff))
    assert found == {"big": {"symbols": max(passed)[1]}}


def test_rare_and_missing_languages_get_cutoffs(spark):
    fields = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_capitals long"
    clean, noisy, faint = ((1000, 5000, n, 10, 0, 0, 0) for n in (0, 450, 60))
    echo = (1000, 5000, 0, 10, 1, 0, 0)  # good ones with a repeated line
    rows = [(s, True, clean) for s, n in (("aa", 120), (None, 120), ("few", 60), ("big", 3700)) for _ in range(n)]
    rows += [("big", True, echo)] * 300 + [("big", False, faint)] * 20
    rows += [(s, False, noisy) for s in ("aa", None, "few", "big")] * 10
    labelled = spark.createDataFrame(rows, f"lang string, good boolean, {quality_rules.MEASURES} struct<{fields}>")
    cutoffs = quality_rules.choose_cutoffs(labelled.withColumnRenamed("lang", "stratum"))
    # all rules at one cutoff would reject too many good ones of "big" before they reach the faint ones
    assert dict(cutoffs.collect()) == {"aa": {"symbols": 0.4}, None: {"symbols": 0.4}, "big": {"symbols": 0.05}}
    kept = quality_rules.judged(labelled, cutoffs).where("__kept").groupBy("lang", "good").count().collect()
    assert {(r.lang, r.good): r["count"] for r in kept} == {
        ("aa", True): 120, (None, True): 120, ("few", True): 60, ("few", False): 10, ("big", True): 4000}


@pytest.fixture(scope="module")
def invented():
    rng = random.Random(6)
    word = lambda parts: "".join(rng.choice(parts) for _ in range(rng.randint(1, 4)))
    return {lang: [" ".join(word(parts) for _ in range(rng.randint(3, 80))) for _ in range(60)]
            for lang, parts in (("aa", ["tha", "ner", "on"]), ("bb", ["ñuo", "ci", "zé"]), ("cc", ["жук", "ла", "ро"]))}


def test_languages(spark, invented):
    rows = [(lang, t) for lang, texts in invented.items() for t in texts]
    known = language.prototypes(spark.createDataFrame(
        [r for k, r in enumerate(rows) if k % 3] + [(None, "x"), ("aa", None)], "lang string, text string"))
    held = spark.createDataFrame([r for k, r in enumerate(rows) if not k % 3] + [("und", t) for t in (None, "", "12 --")], "lang string, text string")
    found = held.select("lang", language.identify(known)("text").alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.98
    assert all(0 <= r.found.score <= 1 for r in found) and {r.found.lang for r in found if r.lang == "und"} == {"und"}
    assert {r[0].lang for r in held.select(language.identify({})("text")).collect()} == {"und"}


def test_language_vectors_are_sums_of_bound_letters():
    letters = language.Letters(64)
    grams = letters.grams("Ab, c")
    edge, a, b, c = (letters.vectors[letters.numbers[ord(x)] if x else 0].astype(int) for x in ("", "a", "b", "c"))
    bind = lambda x, y, z: np.roll(x, 2) * np.roll(y, 1) * z
    expected = bind(edge, a, b) + bind(a, b, edge) + bind(b, edge, c) + bind(edge, c, edge)
    assert (letters.bundles([grams, grams[:0]]) == [expected, 0 * expected]).all()


def test_boosted_trees_learn_and_tell_held_out_rows():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = quality_model.fit(x[:2000], y[:2000])
    assert ((model.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert (quality_model.fit(x[:0], y[:0]).predict(x[:3]) == 0.5).all()


def test_toxicity_finds_words_it_was_taught(spark, invented):
    rng = random.Random(1)
    spoil = lambda t: " ".join(rng.choice([w, w, "vilewort", "smearling"]) for w in t.split())
    texts = invented["aa"] + invented["bb"]
    rows = [(k, spoil(t) if k % 2 else t, k % 2) for k, t in enumerate(texts)]
    train = spark.createDataFrame(rows[:80], "doc_id long, text string, label int")
    score = toxicity.toxicity_score(toxicity.fit_documents(train))
    held = spark.createDataFrame([*rows[80:], (900, None, 0), (901, "", 0)], "doc_id long, text string, label int")
    assert np.mean([(r[0] >= 0.5) == r[1] for r in held.select(score("text"), "label").collect()]) > 0.9
    alone = toxicity.fit_documents(train.where(F.col("label") == 0))
    assert not alone.weight.any()


def test_a_host_of_many_labels(spark):
    rules = spark.createDataFrame([("b.org", "/", "block"), ("org", "/x/", "allow")], "host string, path string, verdict string")
    hosts = ["a." * 40_000 + "b.org", "b.org", "org", "a.xb.org", "." * 40_000]
    pages = spark.createDataFrame([(k, f"http://{h}/x/") for k, h in enumerate(hosts)], "page_id long, url string")
    start = time.time()
    found = {r.page_id: r.rule for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {0: "b.org/", 1: "b.org/", 2: "org/x/", 3: "org/x/", 4: None} and time.time() - start < 20


def test_labels_of_other_documents_take_no_room(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(40)] * 2 + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(2000)], "doc_id long, quality int")
    sample = labelled_sample(docs, labels, "quality", folds=4, held_out=2, limit=25).collect()
    assert len(sample) == len({r.doc_id for r in sample}) == 25 and all(r.label == r.doc_id % 2 and r.text == f"text {r.doc_id}" for r in sample)
