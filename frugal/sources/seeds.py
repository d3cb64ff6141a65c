"""Seed files: CSV files standing in for upstream systems, loaded as typed tables.

The header is checked against the declared schema (``enforceSchema=false``), so a file whose columns were
reordered fails instead of being read by position, and ``FAILFAST`` makes any malformed value fail the load
rather than turning into a null.  Values keep their surrounding blanks, quoted values may span lines, and
an empty quoted value stays an empty string while an empty unquoted value is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def seed_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the CSV seed files at ``path`` (with a header row) as ``schema``."""
    return (spark.read.schema(schema).options(**_TEXT_OPTIONS).option("header", True)
            .option("enforceSchema", False).option("mode", "FAILFAST").option("multiLine", True)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path))


def seed_write(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV seed files with a header row."""
    (df.write.options(**_TEXT_OPTIONS).option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))
