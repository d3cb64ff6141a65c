"""Periodic runs, vector codes and byte-level BPE against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from frugal.llm import byte_bpe, queries, repeats, vector_codes

ODD_TEXTS = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x y " * 4, "x y z " * 3, "b " + "x y " * 9 + "x c", "é ü " * 6 + "\x1c ",
             "one two three " * 500, "a a a a a a b b b b b b", "same " * 7 + "end", "same " * 7 + "end"]


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            stop = start
            while stop + p < len(words) and words[stop] == words[stop + p]:
                stop += 1
            run = words[start:stop + p]
            smaller = any(run[q:] == run[:-q] for q in range(1, p))
            if len(run) >= max(6, 4 * p) and not smaller:
                found.append((start, len(run), p))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> str:
    words = [rng.choice("abcdef"[:rng.choice([1, 2, 3, 6])]) for _ in range(rng.randint(0, 70))]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randrange(70), rng.randint(1, 12)
        for k in range(start + period, min(len(words), start + 5 * period)):
            words[k] = words[k - period]
    return " ".join(words)


def test_periodic_runs(spark):
    rng = random.Random(7)
    texts = ODD_TEXTS + [repetitive(rng) for _ in range(1500)]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs int, found string")
    expected = {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        expected[k] = (k, len(runs), *best, best[1] and 1000 * best[1] // best[2],
                       hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
                       hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest())
    assert {r.doc_id: tuple(r) for r in queries.periodic_runs(docs).collect()} == expected
    assert queries.periodic_runs(docs.limit(0)).count() == 0


def test_runs_do_not_depend_on_the_texts_beside():
    rng = random.Random(8)
    texts = [repetitive(rng).split() for _ in range(50)]
    assert repeats._search(texts, 6) == [repeats._search([t], 6)[0] for t in texts]


def test_wavelet_tree():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 64, 100):
        numbers = rng.permutation(n)
        tree = repeats.WaveletTree(numbers)
        for low in range(n):
            for high in range(low + 1, n + 1):
                part = np.sort(numbers[low:high])
                k = np.arange(len(part))
                at = np.full(len(part), low), np.full(len(part), high)
                assert (tree.nth(*at, k) == part).all() and (tree.smaller(*at, part) == k).all()


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    """Codes and errors by id, comparing every part with every entry, in numbers of any size."""
    whole = {i: np.floor(np.array(v, dtype=float) * 4096).astype(int).reshape(parts, -1) for i, v in rows}
    books = np.stack([whole[i] for i in sorted(whole)[:entries]], axis=1)

    def nearest(part, value):
        return min((sum((int(a) - int(b)) ** 2 for a, b in zip(value, e)), k) for k, e in enumerate(books[part]))[::-1]

    for _ in range(rounds):
        chosen = {i: [nearest(p, v[p])[0] for p in range(parts)] for i, v in whole.items()}
        new = books.copy()
        for p in range(parts):
            for k in range(books.shape[1]):
                members = [whole[i][p] for i in whole if chosen[i][p] == k]
                if members:
                    new[p, k] = np.sum(members, axis=0) // len(members)
        books = new
    found = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in whole.items()}
    return {i: ("".join(f"{k:02x}" for k, _ in f), sum(d for _, d in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("rows", [5, 400])
def test_vector_codes(spark, tmp_path, rows):
    rng = random.Random(rows)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(6)]
    good = [(k, [c + rng.choice([0, 0.01, 0.3]) * rng.gauss(0, 1) for c in rng.choice(centres)]) for k in range(rows)]
    good += [(rows + k, good[k][1]) for k in range(3)]
    unusable = [(-1, None), (-2, []), (-3, [None] * 16), (-4, [float("nan")] * 16), (-5, [float("inf")] * 16), (-6, [1.0] * 8)]
    table = [(k, v, None if k % 3 else k % 2, "x") for k, v in good + unusable]
    spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, code string").write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, books = plain_codes(good, 8, 16, 6)
    of_label = Counter()
    for k, _, label, _ in table:
        of_label[label] += codes[k][1] if k in codes else 0
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = {k: label for k, _, label, _ in table}
    assert {r.vec_id: tuple(r)[1:] for r in queries.compressed_vectors(spark, str(tmp_path)).collect()} == {
        k: (*c, of_label[labels[k]], digest) for k, c in codes.items()}


def test_no_usable_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.compressed_vectors(spark, str(tmp_path)).collect() == []


def test_left_out_entries_are_never_nearest():
    rng = np.random.default_rng(2)
    for _ in range(50):
        entries = rng.integers(-60, 60, (16, 3)) * rng.choice([1, 50])
        values = rng.integers(-90, 90, (300, 3)) * rng.choice([1, 50])
        index, error = vector_codes.Nearest(entries)(values)
        distances = ((values[:, None] - entries) ** 2).sum(axis=2)
        assert (index == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_file) -> dict:
    with open(rank_file, "rb") as f:
        return byte_bpe.read_ranks(f.read())


def mixed_texts() -> list[str]:
    rng = random.Random(9)
    bits = ["a", "b", "the", "ing", " ", " ", "\n", "\t", "é", "漢", "😀", "1", "'s", "=", "-", "　", "\x85", "\x1c", " " * 9, "aaaa", "<|endoftext|>"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    texts += ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(1, 40))) for _ in range(2000)]
    return texts + ["", "a" * 20_000, " " * 20_000, "=-" * 9_999, "漢" * 5_000, "ab" * 9_999]


def test_tokens_equal_the_tokenizer(spark, rank_file, ranks):
    texts = mixed_texts()
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encode, decode = byte_bpe.text_encoder(rank_file), byte_bpe.text_decoder(rank_file)
    both = byte_bpe.round_trip(rank_file)
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate([*texts, None])], "doc_id long, text string, ids int")
    found = docs.select("doc_id", encode("text").alias("tokens")).select("doc_id", "tokens", decode("tokens").alias("back"))
    expected = {k: (plain.encode_ordinary(t), t) for k, t in enumerate([*texts, ""])}
    assert {r.doc_id: (r.tokens, r.back) for r in found.collect()} == expected
    assert {r.doc_id: tuple(r.both) for r in docs.select("doc_id", both("text").alias("both")).collect()} == expected


def test_states_can_be_forgotten(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MOST_STATES", 50)
    texts = mixed_texts()[:300]
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.Encoder(ranks)
    assert [encoder.encode(t).tolist() for t in texts] == [plain.encode_ordinary(t) for t in texts]
    assert len(encoder.states) < 500


def test_decoding_any_tokens(ranks):
    rng = random.Random(4)
    decoder, tokens = byte_bpe.Decoder(ranks), {r: t for t, r in ranks.items()}
    single = [r for t, r in ranks.items() if len(t) == 1]
    for _ in range(3000):
        ids = [rng.choice(single if rng.random() < 0.8 else list(tokens)[:2000]) for _ in range(rng.randint(0, 9))]
        assert "".join(decoder.stream(ids)) == b"".join(tokens[i] for i in ids).decode(errors="replace")
    assert "".join(decoder.stream([-5])) == "�"
