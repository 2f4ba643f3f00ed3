"""Enrichment: the merchant display name and the category filler.

The display name comes from a left equi-join with one row per merchant id, so
the fact row count never changes.  No broadcast is forced: Spark broadcasts the
name table when its measured size is under the session threshold and otherwise
plans a sort-merge join, whose hot merchant partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.operators.dedup import merchant_display_names

# Label that replaces a missing product category.
UNKNOWN_CATEGORY = "Unknown category"


def attach_merchant_name(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """``df`` plus ``merchant``: the deduplicated name of the exact id, else the id itself.

    ``merchant`` is NULL only when ``merchant_id`` is.
    """
    names = merchant_display_names(merchants).withColumnRenamed("merchant_name", "_merchant_name")
    joined = df.join(names, on="merchant_id", how="left")
    merchant = F.coalesce(F.col("_merchant_name"), F.col("merchant_id")).alias("merchant")
    return joined.select(*[F.col(c) for c in df.columns], merchant)


def fill_category(df: DataFrame, label: str = UNKNOWN_CATEGORY, column: str = "category") -> DataFrame:
    """Replace a NULL category with ``label``; empty strings and case variants stay."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(label)))


def build_clean_sales(clean: DataFrame, merchants: DataFrame, *, label: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Clean transactions with ``merchant`` attached and the category filled."""
    return fill_category(attach_merchant_name(clean, merchants), label)
