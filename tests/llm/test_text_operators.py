"""Operators on texts against plain versions, on texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frugal.llm import decontamination, packing, quality_rules, simhash, tokens

ODD = [
    None, "", " ", "\n\n", "a", "two words", "Ünïcode  ñ́ and\tTabs\x0b\x0c\r\n", "x" * 3000, "same line\nsame line\n\n \n \nsame line",
    "<|endoftext|> then<|endoftext|>\n\n  more", "one two three one two three one two", "emoji 👩‍👩‍👧  wide\xa0space \x1c odd", "it's we'll 12345 --- !!",
    "e ́ mark after a blank", "ǅ İstanbul ß",
]


def invented(rng: random.Random, words: int) -> str:
    parts = ["".join(rng.choice(["th", "er", "on", "an", "é", "st"]) for _ in range(rng.randint(1, 5))) for _ in range(words)]
    return "".join(p + rng.choice([" ", " ", " ", "  ", "\n", ", "]) for p in parts)


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(3)
    return ODD + [invented(rng, n) for n in (5, 60, 200, 3000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns named like results must not get in the way
    rows = [(k, t, "en", "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string, length int")


def test_fingerprints(docs, texts):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r.doc_id: r.fingerprint for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: f"{plain(t):016x}" for k, t in enumerate(texts)}


@pytest.mark.parametrize("most", [1, 3, 5])
def test_links_and_components(spark, most):
    rng = random.Random(most)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(200):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            value ^= 1 << bit
        values.append(value)
    values = list(set(values))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    expected = {frozenset((signed(a), signed(b))) for a in values for b in values if 0 < (a ^ b).bit_count() <= most}
    table = spark.createDataFrame([(signed(v),) for v in values], "bits long")
    assert {frozenset(r) for r in simhash.links(table, most).collect()} == expected

    parent = {signed(v): signed(v) for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in map(tuple, expected):
            low = min(parent[a], parent[b])
            changed |= parent[a] != parent[b]
            parent[a] = parent[b] = low
    roots = dict(simhash.component_roots(simhash.links(table, most)).collect())
    assert roots == {v: parent[v] for pair in expected for v in pair}


def test_one_of_each_group_stays(spark):
    text = invented(random.Random(1), 300)
    rows = [(5, text), (2, text), (9, text + " more"), (7, "something else"), (None, "no id"), (3, None), (4, "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {2, 7, None, 3}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_token_counts(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    expected = [len(whole.encode(t or "", add_special_tokens=False)) for t in texts]
    for chunk, overlap in ((1 << 15, 256), (50, 8)):
        count = tokens.token_counter(path, chunk=chunk, overlap=overlap)
        found = dict(docs.select("doc_id", count("text")).collect())
        assert [found[k] for k in range(len(texts))] == expected


def test_packing(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, 128).collect()
    expected = {}
    for k, t in enumerate(texts):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 0]
        for n, at in enumerate(range(0, len(ids), 128)):
            part = ids[at:at + 128]
            expected[k, n] = (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r["length"], r.ids_crc32) for r in rows} == expected
    assert len(rows) == len(expected)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r["length"]
    assert max(ends.values()) <= 128


def test_packing_plan_is_near_the_bound():
    rng = np.random.default_rng(5)
    counts = np.bincount(rng.lognormal(5, 1, 20_000).astype(int).clip(1, 512), minlength=513)
    made = packing.plan(counts)
    packed = np.zeros(513, np.int64)
    for pattern, n in made:
        assert sum(pattern) <= 512
        np.add.at(packed, list(pattern), n)
    assert (packed == counts).all()
    assert sum(n for _, n in made) <= 1.01 * np.ceil(counts @ np.arange(513) / 512)


def test_quality_measures(docs, texts):
    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))

    m = quality_rules.MEASURES
    found = quality_rules.measured(docs).select("doc_id", *[
        f"{m}.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {k: plain(t) for k, t in enumerate(texts)}


def test_benchmark_passages(spark):
    rng = random.Random(8)
    passages = [(k, invented(rng, 40).strip()) for k in range(5)] + [(9, None), (10, "short")]
    near = list(passages[1][1])
    for at in (20, 60, 100):
        near[at] = "#"
    del near[80]
    rows = [(1, "before " + passages[0][1].upper() + " after"), (2, invented(rng, 50) + "".join(near)), (3, invented(rng, 400)),
            (4, None), (5, ""), (6, passages[2][1][:60]), (7, passages[3][1] + " " + passages[3][1]), (8, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    found = decontamination.contamination(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 0, 0), (2, 1, 4), (7, 3, 0), (7, 3, 0)]
    text = dict(rows)
    assert next(text[1][r.start:r.end].lower() for r in found if r.doc_id == 1) == passages[0][1]
    assert {r.doc_id for r in decontamination.keep_clean(docs, benchmark).collect()} == {3, 4, 5, 6, 8}
    assert decontamination.contamination(docs, benchmark.limit(0)).count() == 0
    assert decontamination.keep_clean(docs, benchmark.where(F.lit(False))).count() == len(rows)


def test_parts_of_long_items_and_short_items(spark):
    rng = random.Random(11)
    words = invented(rng, 120).split()
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "forty-two miles"), (3, "-" * 70), (4, " \n" * 30)], "item_id long, text string")
    rows = [(1, "so " + "  ".join(words[33:93]) + " it goes"), (2, " ".join(words[:30])), (3, "It is Forty-two\nmiles."), (4, "forty-two milestones"),
            (5, "-" * 500), (6, " ".join(words))]
    found = decontamination.contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 1, 0), (3, 2, 0), (6, 1, 0)]
    spans = {r.doc_id: dict(rows)[r.doc_id][r.start:r.end] for r in found}
    assert spans[3] == "Forty-two\nmiles" and spans[6] == " ".join(words) and len(spans[1].split()) >= 50


def test_repeated_text_does_not_stall():
    passage = "def f(x):" + " " * 60 + "return x" + "=" * 60 + "and some more words to tell it from others"
    index = decontamination.Index.of([(1, passage)], 0.05)
    there = index.filter()
    for text in (" " * 100_000, "=" * 100_000, "= " * 50_000, "return x=" * 10_000):
        start = time.process_time()
        assert index.find(text, there) == []
        assert time.process_time() - start < 1
    assert [m[0] for m in index.find("=" * 1000 + " " + passage.upper(), there)] == [1]


def test_passages_equal_a_plain_search():
    """Every text that holds a passage within the allowed edits, and no other."""
    def least_edits(passage: str, text: str) -> int:
        line = [0] * (len(text) + 1)
        for k, a in enumerate(passage, 1):
            line, before = [k], line
            for j, b in enumerate(text, 1):
                line.append(min(before[j - 1] + (a != b), before[j] + 1, line[-1] + 1))
        return min(line)

    rng = random.Random(12)
    for _ in range(60):
        letters = rng.choice(["ab", "abcdefgh"])
        passage = "".join(rng.choice(letters) for _ in range(rng.randint(24, 90)))
        index = decontamination.Index.of([(1, passage)], 0.05)
        changed = list(passage)
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(changed))
            changed[at:at + rng.choice([0, 1])] = rng.choice(["", "x", "a"])
        text = "".join(rng.choice(letters) for _ in range(30)) + "".join(changed) + "".join(rng.choice(letters) for _ in range(30))
        found, least = index.find(text, index.filter()), least_edits(passage, text)
        assert bool(found) == (least <= index.edits[0]) and all(m[3] == least for m in found[:1])
