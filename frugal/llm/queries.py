"""The operators of this subpackage applied to whole tables: functions of a session and the tables' folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frugal.llm import (byte_bpe, decontamination, language, packing, quality_model, quality_rules, repeats, simhash,
                        tokens, toxicity, url_rules, vector_codes, warc)
from frugal.llm.common import in_fold, labelled_sample, stored, table
from frugal.session import fresh_path

SEGMENT_BYTES = 32 * 1024
THRESHOLD = 0.7
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and tell first copies from repeated ones.

    Of rows with equal payloads, one with the smallest ``page_id`` is a response and the others revisit it.
    """
    path = fresh_path(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), path, segment_bytes=SEGMENT_BYTES)
    pages = stored(warc.read_pages(spark, path).select(
        "record_id", "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1("payload").alias("payload_digest")), "archived_pages")
    order = F.struct(F.col("page_id").isNull().alias("unnumbered"), "page_id", "record_id")
    repeated = (pages.groupBy("payload_digest").agg(F.min(order).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("payload_digest", "first"))
    revisit = F.expr("first.record_id <> record_id")
    return pages.join(repeated, "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first.page_id")).alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash and the near-duplicate group of every document: links of three-word shingles within 3 bits."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle_words=3, max_bits=3)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    nearest = language.identify(language.prototypes(docs.where(~in_fold("doc_id", 4, 2))))
    return docs.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), nearest("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def token_counts(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """The number of tokens of every document, and whether it is over ``limit``."""
    count = tokens.token_counter(tokenizer_file("byte_bpe_50k.json"))
    docs = table(spark, root, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       count("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules measure in every document and whether they keep it."""
    docs = table(spark, root, "documents").select("doc_id", "lang", "text")
    measures = stored(quality_rules.measured(docs).drop("text"), "document_measures")
    cutoffs = quality_rules.cutoffs_for(measures, table(spark, root, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.judged(measures, cutoffs).select(
        "doc_id", *[F.col(f"{quality_rules.MEASURES}.{n}") for n in names],
        quality_rules.base_failed().alias("base_failed"), F.col("__kept").alias("kept"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, root, "pages"), rules)


def _scored(docs: DataFrame, score, folds: int, fold: int) -> DataFrame:
    return docs.select("doc_id", in_fold("doc_id", folds, fold).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, learned from labelled documents outside the held-out fold."""
    docs = table(spark, root, "documents")
    sample = labelled_sample(docs, table(spark, root, "labels"), "quality", folds=4, held_out=2,
                             limit=quality_model.MOST_LABELLED)
    return _scored(docs, quality_model.quality_score(quality_model.fit_documents(sample)), 4, 2)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    return decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents outside the held-out fold."""
    docs = table(spark, root, "documents")
    sample = labelled_sample(docs, table(spark, root, "labels"), "toxic", folds=3, held_out=1,
                             limit=toxicity.MOST_LABELLED)
    return _scored(docs, toxicity.toxicity_score(toxicity.fit_documents(sample)), 3, 1)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests of all runs and of the text
    with each run cut to one period.

    Of equally long runs the one that starts first counts, then that of the smallest period.
    """
    longest = F.array_max(F.transform("found.runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return docs.select("doc_id", repeats.run_finder()("text").alias("found")).select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding as eight codes of 16 entries, with its error and that of all vectors of its label."""
    rows = table(spark, root, "embeddings")
    codebooks = vector_codes.fit_codebooks(rows, "embedding", "vec_id", parts=8, entries=16, rounds=6)
    if codebooks is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    encode = vector_codes.vector_encoder(codebooks)
    coded = stored(
        rows.where(vector_codes.usable("embedding", codebooks[:, 0].size))
        .select("vec_id", "label", encode("embedding").alias("coded")).select("vec_id", "label", "coded.*"), "vector_codes")
    # written down, so that Spark knows their size: few labels are sent to the rows, which then stay where they are
    labels = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The number of byte-level BPE tokens of every document, with digests of the ids and of the text decoded from them."""
    coded = byte_bpe.round_trip(tokenizer_file("byte_bpe_50k.tiktoken"))("text")
    return table(spark, root, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))
