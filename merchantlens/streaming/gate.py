"""The quality gate on a stream.

Statuses follow the batch gate except ``duplicate``: a well-formed row is a
duplicate when an earlier-arriving well-formed row with the same business key
arrived at most 31 days before it.  A denied attempt that arrives first stays
``denied`` and its later approved twin is the duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from merchantlens.schemas import RAW_TRANSACTIONS_SCHEMA
from merchantlens.operators.quality import (
    APPROVED_FLAG,
    amount_in_range,
    missing_required,
    timestamp_in_range,
)
from merchantlens.streaming.arrivals import RAW_COLUMNS, start_batches, write_part
from merchantlens.streaming.repeats import mark_repeats


def batch_statuses(rows: DataFrame, batch_id: int, checkpoint: str) -> DataFrame:
    """Every row of a micro-batch with its thirteen columns plus ``status``; seen keys live beside the checkpoint."""
    marked = mark_repeats(rows, batch_id, f"{checkpoint}/seen_keys", eligible=~missing_required())
    status = (
        F.when(missing_required(), F.lit("malformed"))
        .when(F.col("_repeat"), F.lit("duplicate"))
        .when(~timestamp_in_range("purchase_date"), F.lit("invalid_timestamp"))
        .when(~amount_in_range("purchase_amount"), F.lit("outlier_amount"))
        .when(F.col("authorized_flag").isNull(), F.lit("unknown_authorization"))
        .when(F.col("authorized_flag") != F.lit(APPROVED_FLAG), F.lit("denied"))
        .otherwise(F.lit("clean"))
    )
    return marked.select(*RAW_COLUMNS, status.alias("status"))


def batch_clean_rows(rows: DataFrame, batch_id: int, checkpoint: str) -> DataFrame:
    """The clean rows of a micro-batch."""
    return batch_statuses(rows, batch_id, checkpoint).where(F.col("status") == F.lit("clean")).drop("status")


def start_quality_gate(
    stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Route clean rows to ``clean_path`` and rejected rows to ``quarantine_path`` (by status)."""

    def route(rows: DataFrame, batch_id: int) -> None:
        tagged = batch_statuses(rows, batch_id, checkpoint)
        write_part(tagged.where(F.col("status") == F.lit("clean")).drop("status"), clean_path, batch_id)
        write_part(tagged.where(F.col("status") != F.lit("clean")), quarantine_path, batch_id, "status")

    return start_batches(stream, route, checkpoint, available_now=available_now)


def read_gate_output(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """Clean and quarantined rows together, with their status."""
    clean = spark.read.schema(RAW_TRANSACTIONS_SCHEMA).parquet(clean_path)
    clean = clean.select(*RAW_COLUMNS, F.lit("clean").alias("status"))
    status_field = T.StructField("status", T.StringType())
    quarantine = spark.read.schema(T.StructType(RAW_TRANSACTIONS_SCHEMA.fields + [status_field])).parquet(quarantine_path)
    return clean.unionByName(quarantine.select(*RAW_COLUMNS, "status"))
