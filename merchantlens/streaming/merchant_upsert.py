"""Upserting merchant CSV deliveries into the merchant dimension.

Deliveries arrive as files of ``(file_name, line_no, line)`` rows.  Each
micro-batch takes all files that wait, each once, stages them as CSV, parses every file
under its own header as the batch loader does, and merges the parsed rows into the dimension by ``merchant_id`` under the
deduplication order (smallest name, NULL names last, then the other columns).
The dimension lies in buckets of merchant ids, and a delivery rewrites only those
that it has merchants for.  A replayed batch starts from the dimension as the
batch before it left it, and a delivery seen twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchantlens.schemas import MERCHANTS_SCHEMA
from merchantlens.operators.dedup import dedup_merchants
from merchantlens.sources import csv_lines
from merchantlens.streaming.buckets import BucketTable

DELIVERY_SCHEMA = "file_name string, line_no bigint, line string"
BUCKETS = 64


def read_delivery_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery files from ``landing``, oldest first; all waiting files at once unless limited.

    Names are marked with the landed file, so a name that is delivered twice stands for two files even in one micro-batch.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = F.hex(F.xxhash64("_metadata.file_path"))
    return reader.parquet(landing).select(F.concat_ws("@", "file_name", landed).alias("file_name"), "line_no", "line")


def _dimension(spark: SparkSession, root: str) -> BucketTable:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MERCHANTS_SCHEMA)
    return BucketTable(spark, root, schema, F.pmod(F.xxhash64("merchant_id"), F.lit(BUCKETS)), BUCKETS)


def read_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The dimension as the last delivery left it; empty if there is none."""
    return _dimension(spark, root).read()


def start_merchant_upsert(deliveries: DataFrame, root: str, staging: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Merge every delivered file into the dimension under ``root``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stage = f"{staging.rstrip('/')}/batch={batch_id:010d}"
        csv_lines.stage_files(batch, stage)
        parsed = csv_lines.parse_typed(csv_lines.read_staged_lines(spark, stage))
        _dimension(spark, root).merge(parsed, dedup_merchants, batch_id)

    writer = deliveries.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
