"""Clean sales kept up to date by merging one range of ingestion days after the other.

The store holds the preferred row of every business key, in one folder per month of purchase.  A key
names its purchase time, so its repeats, however late, belong to the same month, and a merge rewrites
only the months that its days touch.  New files become part of the store with one row of the commit table, written
last.  A merge that stops before this leaves the store as it was, and the next one starts with the same day.

Rows are merged under the order of preference that also decides among repeats within one load.  This order does not
depend on when rows are merged, so days may be merged together, late, or twice.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlens.functions.time_labels import month_start
from merchantlens.operators.dedup import dedup_recurring_keys
from merchantlens.operators.enrich import build_clean_sales
from merchantlens.operators.quality import passing_rows
from merchantlens.schemas import RAW_TRANSACTIONS_SCHEMA
from merchantlens.sources.tables import scan_parquet

COMMIT_SCHEMA = "commit int, merged_until date, months array<struct<month: date, version: string>>"


@dataclass
class SalesStore:
    """The folder of a clean sales store, which is made by its first merge."""

    spark: SparkSession
    path: str

    def _latest(self) -> tuple[int, datetime.date | None, dict[datetime.date, str]]:
        """Number of the last commit, the last merged day, and the version in force of every month."""
        try:
            commits = scan_parquet(self.spark, f"{self.path}/commits")
        except FileNotFoundError:
            return 0, None, {}
        last = commits.orderBy(F.desc("commit")).first()
        return last["commit"], last["merged_until"], {m.month: m.version for m in last["months"]}

    def _rows(self, versions: dict[datetime.date, str]) -> DataFrame:
        paths = [f"{self.path}/rows/{version}/month={month}" for month, version in versions.items()]
        if not paths:
            return self.spark.createDataFrame([], RAW_TRANSACTIONS_SCHEMA)
        return self.spark.read.schema(RAW_TRANSACTIONS_SCHEMA).parquet(*paths)

    def merge_days(self, log: DataFrame, first: datetime.date, last: datetime.date) -> None:
        """Merge the rows of ``log`` that were ingested from ``first`` through ``last``."""
        number, merged_until, versions = self._latest()
        after = last + datetime.timedelta(days=1)
        day = F.col("ingested_at")
        new = passing_rows(log.where((day >= F.lit(first).cast("timestamp_ntz")) & (day < F.lit(after).cast("timestamp_ntz"))))
        # At most one row per calendar month.
        touched = [row.month for row in new.select(month_start("purchase_date").alias("month")).distinct().collect()]
        version = uuid.uuid4().hex
        if touched:
            before = self._rows({month: versions[month] for month in touched if month in versions})
            merged = dedup_recurring_keys(before.unionByName(new)).withColumn("month", month_start("purchase_date"))
            merged.write.partitionBy("month").parquet(f"{self.path}/rows/{version}")
        months = sorted((versions | dict.fromkeys(touched, version)).items())
        commit = [(number + 1, max(last, merged_until or last), months)]
        self.spark.createDataFrame(commit, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def merge_pending(self, log: DataFrame, *, until: datetime.date | None = None, days_at_once: int = 366) -> int:
        """Merge all days after the last merged one, in order, ``days_at_once`` a pass; returns the number of passes."""
        merged_until = self._latest()[1]
        if merged_until:
            log_after = log.where(F.col("ingested_at") >= F.lit(merged_until + datetime.timedelta(days=1)).cast("timestamp_ntz"))
        else:
            log_after = log
        first, last = log_after.agg(F.to_date(F.min("ingested_at")), F.to_date(F.max("ingested_at"))).first()
        last = min(last, until) if last and until else last
        passes = 0
        while first and first <= last:
            end = min(first + datetime.timedelta(days=days_at_once - 1), last)
            self.merge_days(log, first, end)
            first = end + datetime.timedelta(days=1)
            passes += 1
        return passes

    def clean_sales(self, merchants: DataFrame) -> DataFrame:
        """The clean sales merged so far, with merchant names from ``merchants`` as they are now."""
        return build_clean_sales(self._rows(self._latest()[2]), merchants)
