"""Table readers.

``read_table`` opens a path by its suffix: Parquet keeps the stored schema;
CSV is read with a header, RFC 4180 quoting (a doubled quote is one quote) and
UTF-8 text, either all strings or typed by a schema bound by header name.
Paths are resolved by Spark, so globs and remote file systems work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlens.schemas import (
    MERCHANTS,
    RAW_TRANSACTIONS,
    TRANSACTIONS,
    TableSchema,
    bind_column,
    conform,
    require_columns,
)

# Placeholder Spark's CSV reader puts in a quoted empty field ("") so that it is
# told apart from an unquoted empty field, which is NULL.
_QUOTED_EMPTY = "\u0000\u0001empty\u0001\u0000"

SUPPORTED_SUFFIXES = (".parquet", ".csv")


def table_format(path: str) -> str:
    """'parquet' or 'csv' from the path suffix; any other suffix raises ``ValueError``."""
    p = str(path).rstrip("/")
    if p.endswith(".parquet"):
        return "parquet"
    if p.endswith(".csv"):
        return "csv"
    raise ValueError(f"unsupported table format: {path!r}; expected a path ending in .parquet or .csv")


def _not_found(path: str, err: AnalysisException) -> FileNotFoundError:
    return FileNotFoundError(f"table not found: {path} ({err.getCondition() or 'PATH_NOT_FOUND'})")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with the schema stored in its files."""
    try:
        return spark.read.parquet(str(path))
    except AnalysisException as err:
        if (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            raise _not_found(path, err) from err
        raise


def csv_reader(spark: SparkSession, escape: str = '"'):
    """A headered CSV reader: RFC 4180 quotes, UTF-8, every field a string, edge spaces and line breaks kept.

    A quoted field may hold line breaks, so a file is read by one task; deliver large tables as many files.
    """
    return (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", escape)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", _QUOTED_EMPTY)
    )


def scan_csv_untyped(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """Headered CSV as strings named by the header; empty unquoted fields are NULL, ``""`` is ''."""
    try:
        df = csv_reader(spark, escape).csv(str(path))
    except AnalysisException as err:
        if (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            raise _not_found(path, err) from err
        raise
    return df.select(
        *[F.when(F.col(f"`{c}`") == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType, escape: str = '"') -> DataFrame:
    """Headered CSV bound to ``schema`` by header name; unparseable fields become NULL.

    Binding by name means files whose columns come in another order read correctly.
    Absent columns become typed NULLs; columns outside the schema are dropped.
    """
    strings = scan_csv_untyped(spark, path, escape)
    return strings.select(*[bind_column(strings, f) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Open ``path`` by suffix; the suffix is checked before the path's existence."""
    fmt = table_format(path)
    if fmt == "parquet":
        return scan_parquet(spark, path)
    if schema is not None:
        return scan_csv_typed(spark, path, schema)
    return scan_csv_untyped(spark, path)


def open_checked(spark: SparkSession, path: str, table: TableSchema) -> DataFrame:
    """``path`` under the schema of ``table``; a file without a required column fails before any row is read.

    CSV names are checked in the header itself, because typing would fill absent columns with NULLs.
    """
    if table_format(path) == "parquet":
        return conform(scan_parquet(spark, path), table)
    strings = require_columns(scan_csv_untyped(spark, path), table.required, table.name)
    return conform(strings.select(*[bind_column(strings, f) for f in table.schema.fields]), table)


def load_transactions(spark: SparkSession, path: str, *, with_ingestion_time: bool = False) -> DataFrame:
    """The transaction log under its schema; fails naming missing required columns before any row is read."""
    schema: TableSchema = RAW_TRANSACTIONS if with_ingestion_time else TRANSACTIONS
    return open_checked(spark, path, schema)


def load_merchants(spark: SparkSession, path: str) -> DataFrame:
    """The merchant dimension under its twenty-column schema."""
    return open_checked(spark, path, MERCHANTS)


def raw_transactions(spark: SparkSession, folder: str, name: str = "card_txns") -> DataFrame:
    """The raw purchase log ``<folder>/<name>.parquet`` with its thirteen columns, checked."""
    df = scan_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, RAW_TRANSACTIONS)


def raw_merchants(spark: SparkSession, folder: str, name: str = "merchants") -> DataFrame:
    """The merchant dimension ``<folder>/<name>.parquet``, checked."""
    df = scan_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, MERCHANTS)


def checked(df: DataFrame, schema: TableSchema) -> DataFrame:
    """``df`` after the required-column check of ``schema``."""
    return require_columns(df, schema.required, schema.name)
