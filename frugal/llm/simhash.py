"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other are linked.

Fingerprints are cut into so few segments that, of two fingerprints within the distance, one segment
differs by at most one bit.  Each segment is indexed as it is and once for each bit left out, so that an
equality join finds every such pair; the whole distance is then checked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frugal.llm.common import stored
from frugal.llm.components import component_roots

BITS = 64
SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of fewer words than
    a shingle is one shingle; one without words, like a null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - last].tolist(), ends[last:].tolist()
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[k:k + BLOCK], ends[k:k + BLOCK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` of every document, ``bits`` being the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct fingerprints in ``bits`` that differ in 1 to ``max_bits`` bits.

    A pair may appear once for each segment that finds it.
    """
    n = max_bits // 2 + 1
    cuts = [BITS * k // n for k in range(n + 1)]
    # a slot is a segment with the bit left out, or with -1 the whole segment
    slots = [(k, lo, (1 << (hi - lo)) - 1, bit)
             for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])) for bit in range(-1, hi - lo)]
    # a whole 64-bit segment has no mask in a signed long but -1
    index = F.explode(F.array(*[
        F.struct(F.lit(k * 100 + bit + 1).alias("slot"), F.lit(lo).alias("low"),
                 F.lit(mask if mask < 1 << 63 else -1).cast("long").alias("mask"),
                 F.lit(0 if bit < 0 else (1 << bit) - (1 << 64) * (bit == 63)).cast("long").alias("bit"))
        for k, lo, mask, bit in slots]))
    variants = (
        distinct.select("bits", index.alias("s"))
        .withColumn("segment", F.expr("shiftrightunsigned(bits, s.low) & s.mask"))
        .select("bits", F.col("s.slot").alias("slot"), (F.col("s.bit") == 0).alias("whole"),
                F.expr("segment & s.bit <> 0").alias("set"), F.expr("segment & ~s.bit").alias("rest"))
    )
    # of two segments that differ in one bit, one has it set
    clear = variants.where("not set").select("slot", "rest", F.col("bits").alias("a"), "whole")
    is_set = variants.where("set or whole").select("slot", "rest", F.col("bits").alias("b"))
    near = F.expr(f"bit_count(a ^ b) <= {int(max_bits)} and (not whole or a < b)")
    # Spark's size estimate leaves out the variants, so that it would broadcast far more than its limit
    return clear.hint("merge").join(is_set, ["slot", "rest"]).where(near).select("a", "b")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest ``doc_id`` reachable over links, the document's own included.  Documents
    without words have fingerprint 0 and are linked like any other.  Repeated rows keep their number; rows
    with a null ``doc_id`` get the component of the others, or null if there are none.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = component_roots(links(firsts.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    linked = firsts.join(roots, "bits")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # written down, so that the last join can split a fingerprint that very many documents have
    groups = stored(
        firsts.join(linked.join(smallest, "root").select("bits", "component_id"), "bits", "left")
        .select("bits", F.coalesce("component_id", "first_id").alias("component_id")),
        "fingerprint_groups")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller ``doc_id``.

    Rows that repeat one ``doc_id`` are one document and stay together, as do rows without a ``doc_id``.
    """
    groups = near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits)
    return docs.join(groups.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti")
