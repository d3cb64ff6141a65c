"""Declared schemas of the raw warehouse inputs and a typed reader.

Every raw table is read with its declared schema rather than an inferred one, so a producer that
changes a column type fails the read instead of silently flowing through.  Only the columns a job
selects are read from Parquet (column pruning), and filters on them are pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()
_MONEY = T.DecimalType(18, 2)
_PRICE = T.DecimalType(18, 6)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "account_extracts": _struct(
        ("account_code", _S), ("extract_date", _DATE), ("extract_kind", _S), ("account_name", _S),
        ("parent_account_code", _S), ("email", _S), ("country_code", _S), ("segment", _S), ("status", _S),
        ("credit_limit", _MONEY), ("tags", T.ArrayType(_S)), ("source_updated_at", _TS), ("extracted_at", _TS),
    ),
    "ledger_entries": _struct(
        ("entry_id", _L), ("batch_id", _L), ("delivered_at", _TS), ("account_code", _S), ("booked_at", _TS),
        ("entry_type", _S), ("amount", _MONEY), ("currency", _S), ("status", _S), ("memo", _S),
    ),
    "run_uploads": _struct(("upload_id", _L), ("run_id", _S), ("uploaded_at", _TS), ("payload", _S)),
    "listener_lines": _struct(("app_id", _S), ("line_no", _L), ("line", _S)),
    "build_event_lines": _struct(("app_id", _S), ("line_no", _L), ("line", _S)),
    "build_run_log": _struct(
        ("log_id", _L), ("run_id", _S), ("node_id", _S), ("status", _S), ("started_at", _TS), ("completed_at", _TS),
        ("rows_written", _L),
    ),
    "node_catalog": _struct(
        ("node_id", _S), ("resource_type", _S), ("node_name", _S), ("materialization", _S),
        ("unique_key", T.ArrayType(_S)), ("merge_when_changed", _B), ("collated_columns", T.ArrayType(_S)),
        ("contract_enforced", _B), ("depends_on", T.ArrayType(_S)), ("post_hooks", _I),
        ("tags", T.ArrayType(_S)), ("owner", _S),
    ),
    "contract_columns": _struct(
        ("node_id", _S), ("column_name", _S), ("ordinal", _I), ("data_type", _S), ("not_null", _B),
        ("collation", _S), ("accepted_values", T.ArrayType(_S)), ("min_value", _D),
    ),
    "rate_card": _struct(
        ("rate_id", _L), ("sku", _S), ("unit_price", _PRICE), ("currency", _S),
        ("effective_from", _TS), ("effective_to", _TS),
    ),
    "csv_lines": _struct(("file_name", _S), ("line_no", _I), ("line", _S)),
}

# Columns of an account row that carry the account's state (everything but the key and the
# columns describing the extract itself).
ACCOUNT_KEY = "account_code"
EXTRACT_COLUMNS = ["extract_date", "extract_kind", "extracted_at"]
ACCOUNT_VALUE_COLUMNS = [
    "account_name", "parent_account_code", "email", "country_code", "segment", "status",
    "credit_limit", "tags", "source_updated_at",
]

# Columns of a ledger row compared when deciding whether a delivery changes an entry.
LEDGER_KEY = "entry_id"
LEDGER_COMPARED = ["account_code", "booked_at", "entry_type", "amount", "currency", "status", "memo"]
LEDGER_DELIVERY = ["batch_id", "delivered_at"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
