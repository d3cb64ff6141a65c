"""From raw documents to packed training sequences: the stages and a function that runs them in turn.

Each stage works on the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frugal.llm import decontamination, packing, quality_model, quality_rules, simhash
from frugal.llm.common import labelled_sample, stored, table
from frugal.llm.queries import THRESHOLD, tokenizer_file


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, table(spark, sf_dir, "labels"))


def pass_quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the model scores as good.

    If the labelled ones among them are none, or too few or too alike to learn from, all documents stay.
    """
    sample = labelled_sample(docs, table(spark, sf_dir, "labels"), "quality", folds=4, held_out=2,
                             limit=quality_model.MOST_LABELLED)
    model = quality_model.fit_documents(sample)
    return docs.where(quality_model.quality_score(model)("text") >= THRESHOLD) if model.informed else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.keep_clean(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 2048)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_model),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``; what each returns is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
