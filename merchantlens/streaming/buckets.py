"""Running tables in buckets, of which a micro-batch rewrites only those that it changes.

Each bucket has two folders that take turns, so what a replayed micro-batch starts from is still there, and a table never
takes more than twice its size.  One row of versions per micro-batch, written last, tells which writes are in force.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlens.sources.tables import scan_parquet


@dataclass
class BucketTable:
    """The table at ``path`` with the columns of ``schema``; ``bucket`` gives a row's bucket, from 0 to ``buckets`` - 1."""

    spark: SparkSession
    path: str
    schema: str
    bucket: Column
    buckets: int

    def _versions(self, before: int | None) -> list[int]:
        """How often every bucket was written, up to the newest micro-batch or the last one before ``before``."""
        never = [0] * self.buckets
        if before == 0:
            return never
        try:
            batches = scan_parquet(self.spark, f"{self.path}/versions")
        except FileNotFoundError:
            return never
        if before is not None:
            batches = batches.where(F.col("batch_id") < before)
        last = batches.orderBy(F.desc("batch_id")).first()
        return last["versions"] if last else never

    def _rows(self, versions: list[int], only: list[int] | None) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema)
        if not any(versions):
            return empty
        rows = self.spark.read.schema(f"{self.schema}, version int, bucket int, turn int").parquet(f"{self.path}/rows")
        version = F.element_at(F.lit(versions), F.col("bucket") + 1)
        rows = rows.where((F.col("turn") == version % 2) & (F.col("version") == version))
        return (rows if only is None else rows.where(F.col("bucket").isin(only))).select(empty.columns)

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it is now, or as the micro-batch before ``before`` left it; empty if there is none."""
        return self._rows(self._versions(before), None)

    def touched(self, changes: DataFrame) -> list[int]:
        """The buckets that ``changes`` belong to."""
        return [row.bucket for row in changes.select(self.bucket.cast("int").alias("bucket")).distinct().collect()]

    def replace(self, rows: DataFrame, touched: list[int], batch_id: int) -> DataFrame:
        """Let ``rows`` take the place of everything in the buckets ``touched``, and read them back."""
        versions = [v + (i in set(touched)) for i, v in enumerate(self._versions(batch_id))]
        rows = rows.withColumn("bucket", self.bucket.cast("int"))
        rows = rows.withColumn("version", F.element_at(F.lit(versions), F.col("bucket") + 1)).withColumn("turn", F.col("version") % 2)
        # The first micro-batch starts a new table.
        mode = "static" if batch_id == 0 else "dynamic"
        rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
            "bucket", "turn").parquet(f"{self.path}/rows")
        state = self.spark.createDataFrame([(batch_id, versions, batch_id % 2)], "batch_id long, versions array<int>, turn int")
        state.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("turn").parquet(f"{self.path}/versions")
        return self._rows(versions, touched)

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int) -> DataFrame:
        """Replace the buckets of ``changes`` by ``combine(their rows and the changes)``, and read them back."""
        changes = changes.persist()
        try:
            touched = self.touched(changes)
            before = self._rows(self._versions(batch_id), touched)
            return self.replace(combine(before.unionByName(changes)), touched, batch_id)
        finally:
            changes.unpersist()
