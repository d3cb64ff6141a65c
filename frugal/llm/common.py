"""Reading and storing tables, and choosing labelled rows, for the operators of this subpackage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frugal.session import fresh_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What reads it later neither computes it again nor depends on the executors that did.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row lies in ``fold`` of ``folds``, by the CRC-32 of its id as text; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, *, folds: int, held_out: int,
                    limit: int) -> DataFrame:
    """Up to ``limit`` labelled documents outside the held-out fold, as ``(doc_id, text, label)``.

    The documents are those whose ids hash lowest, so that the choice repeats and follows no order of
    the tables.  A document labelled both ways is left out, and labels of documents that are not in ``docs`` take no
    room.  Of several rows with one id, one with the least text counts.  At most ``limit`` ids are broadcast.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_fold("doc_id", folds, held_out))
        .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
        .where("label = other").select("doc_id", "label").join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")))
