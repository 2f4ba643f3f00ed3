"""Reading the transaction log as a stream, and working through it micro-batch by micro-batch.

``start_batches`` hands every micro-batch to a function as an ordinary DataFrame.  No watermark is set, so
Spark never discards a row for arriving late.  What a function writes is named after the micro-batch, so a
batch that is replayed after a stop replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchantlens.schemas import RAW_TRANSACTIONS_SCHEMA

RAW_COLUMNS = RAW_TRANSACTIONS_SCHEMA.names


def read_transaction_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log as a stream of Parquet files from ``landing``; all waiting files at once unless limited."""
    reader = spark.readStream.schema(RAW_TRANSACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_batches(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Call ``handle(rows, batch_id)`` for every micro-batch; ``rows`` carry a unique ``_row_id``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_row_id", F.monotonically_increasing_id()).persist()
        try:
            handle(rows, batch_id)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def write_part(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Add ``rows`` to the table at ``path`` as the part of one micro-batch, replacing that part if it is there.

    Without other ``partitions`` the part is a single folder, written as such: Spark sorts what it deals to folders by a column.
    """
    if not partitions:
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        return
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id").parquet(path)
    )


def read_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The running table at ``path`` as the micro-batch before ``batch_id`` left it; empty for the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{(batch_id - 1) % 2}")


def write_after(table: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write the running table as ``batch_id`` leaves it, and read it back.

    Two folders take turns, so the table that a replayed batch starts from is still there.
    """
    table.write.mode("overwrite").parquet(f"{path}/{batch_id % 2}")
    return table.sparkSession.read.schema(table.schema).parquet(f"{path}/{batch_id % 2}")
