"""Table schemas, required columns and binding columns by name.

Both inputs are flat tables.  A schema names its columns in order with their
types and says which must be present.  ``require_columns`` checks names only and
reads no rows; ``conform`` binds a table's columns to the schema by name,
casting where the stored type differs and filling absent optional columns with
typed NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Transaction columns in schema order.
TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("month_lag", T.IntegerType()),
        T.StructField("purchase_date", T.TimestampNTZType()),
        T.StructField("authorized_flag", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("installments", T.IntegerType()),
        T.StructField("merchant_category_id", T.IntegerType()),
        T.StructField("subsector_id", T.IntegerType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("purchase_amount", T.DoubleType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("state_id", T.IntegerType()),
    ]
)

# The raw log adds the ingestion time after the schema columns.
RAW_TRANSACTIONS_SCHEMA = T.StructType(
    TRANSACTIONS_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampNTZType())]
)

# Merchant dimension columns in schema order.
MERCHANTS_SCHEMA = T.StructType(
    [
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_group_id", T.StringType()),
        T.StructField("merchant_category_id", T.IntegerType()),
        T.StructField("subsector_id", T.IntegerType()),
        T.StructField("numerical_1", T.DoubleType()),
        T.StructField("numerical_2", T.DoubleType()),
        T.StructField("most_recent_sales_range", T.StringType()),
        T.StructField("most_recent_purchases_range", T.StringType()),
        T.StructField("avg_sales_lag3", T.DoubleType()),
        T.StructField("avg_purchases_lag3", T.DoubleType()),
        T.StructField("active_months_lag3", T.IntegerType()),
        T.StructField("avg_sales_lag6", T.DoubleType()),
        T.StructField("avg_purchases_lag6", T.DoubleType()),
        T.StructField("active_months_lag6", T.IntegerType()),
        T.StructField("avg_sales_lag12", T.DoubleType()),
        T.StructField("avg_purchases_lag12", T.DoubleType()),
        T.StructField("active_months_lag12", T.IntegerType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("state_id", T.IntegerType()),
    ]
)

# A purchase is identified by these six columns; the log has no row key.
BUSINESS_KEY = ["customer_id", "merchant_id", "purchase_date", "purchase_amount", "installments", "city_id"]

REQUIRED_TRANSACTION_COLUMNS = ["merchant_id", "purchase_amount", "purchase_date", "city_id", "state_id"]
REQUIRED_MERCHANT_COLUMNS = ["merchant_id"]


@dataclass(frozen=True)
class TableSchema:
    """A dataset name, its schema and the columns that must be present."""

    name: str
    schema: T.StructType
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TRANSACTIONS = TableSchema("transactions", TRANSACTIONS_SCHEMA, tuple(REQUIRED_TRANSACTION_COLUMNS))
RAW_TRANSACTIONS = TableSchema("transactions", RAW_TRANSACTIONS_SCHEMA, tuple(REQUIRED_TRANSACTION_COLUMNS))
MERCHANTS = TableSchema("merchants", MERCHANTS_SCHEMA, tuple(REQUIRED_MERCHANT_COLUMNS))


class MissingColumnsError(ValueError):
    """A table lacks columns its schema requires."""

    def __init__(self, dataset: str, missing: list[str]):
        self.dataset = dataset
        self.missing = list(missing)
        super().__init__(f"[{dataset}] missing required columns: {', '.join(self.missing)}")


def missing_columns(df: DataFrame, required) -> list[str]:
    """Required names that are not columns of ``df`` (case-sensitive), in the order asked."""
    present = set(df.columns)
    seen: set[str] = set()
    out = []
    for name in required:
        if name not in present and name not in seen:
            out.append(name)
            seen.add(name)
    return out


def require_columns(df: DataFrame, required, dataset: str) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the dataset and every missing column.

    Only the analyzed schema is consulted, so no Spark job runs.
    """
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(dataset, missing)
    return df


def bind_column(df: DataFrame, field: T.StructField) -> Column:
    """The schema column ``field`` taken from ``df`` by name, cast when its type differs."""
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    current = df.schema[field.name].dataType
    col = F.col(field.name)
    if current != field.dataType:
        col = col.try_cast(field.dataType)
    return col.alias(field.name)


def conform(df: DataFrame, schema: TableSchema, keep=()) -> DataFrame:
    """Check required names, then project the schema columns in order, bound by name.

    Columns outside the schema are dropped unless listed in ``keep``.
    """
    require_columns(df, schema.required, schema.name)
    cols = [bind_column(df, f) for f in schema.schema.fields]
    cols += [F.col(c) for c in keep if c in df.columns and c not in schema.columns]
    return df.select(*cols)
