"""Case-insensitive text columns.

A column declared ``und:ci`` (root locale, case-insensitive) is stored with Spark's ``UNICODE_CI``
collation.  Comparisons, joins, grouping and sorting on it then ignore case and character width with no
function applied to the data; accents and white space still count.  Output columns are cast back to
plain ``string`` where a consumer expects binary text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CI = "UNICODE_CI"
BINARY = "UTF8_BINARY"

# Collation tags as declared in contracts, mapped to Spark collation names.
DECLARED_TO_SPARK = {"und:ci": CI, None: BINARY}


def ci(c: Column | str) -> Column:
    """``c`` under the root-locale case-insensitive collation."""
    return F.collate(F.col(c) if isinstance(c, str) else c, CI)


def plain(c: Column | str) -> Column:
    """``c`` as binary text (drops any collation)."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def collate_columns(df: DataFrame, collations: dict[str, str | None]) -> DataFrame:
    """Declare the given text columns with a collation (``'und:ci'`` or None for binary), keeping values."""
    out = []
    for f in df.schema.fields:
        if f.name in collations and isinstance(f.dataType, T.StringType):
            out.append(F.collate(F.col(f.name), DECLARED_TO_SPARK.get(collations[f.name], collations[f.name]))
                       .alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def collation_of(dtype: T.DataType) -> str | None:
    """``'und:ci'`` for a case-insensitive string type, ``'binary'`` for plain text, else None."""
    if isinstance(dtype, T.StringType):
        return "und:ci" if dtype.collation == CI else "binary"
    return None


def lower_key(c: Column | str) -> Column:
    """The lower-case form of binary text, for naming a case-insensitive group."""
    return F.lower(plain(c))
