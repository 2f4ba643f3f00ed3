"""Tables and running reports kept current from the transaction stream.

Each job classifies its micro-batches itself and resumes from its own checkpoint.

* ``start_clean_sales_sink`` and ``start_first_arrivals`` add each micro-batch's rows to a Parquet table.
* ``start_city_revenue`` replaces the small table of totals per city after every micro-batch.
* ``start_top_merchants`` ranks again only the months that a micro-batch touches.
* ``start_hourly_revenue`` keeps one row per purchase hour and rewrites the months that a micro-batch touches.  Whether
  a row is late depends on that row alone, so nothing else is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchantlens.functions.time_labels import hour_start, month_label, month_start
from merchantlens.operators.enrich import build_clean_sales
from merchantlens.operators.ranking import top_k_per_group
from merchantlens.streaming.arrivals import RAW_COLUMNS, read_before, start_batches, write_after, write_part
from merchantlens.streaming.buckets import BucketTable
from merchantlens.streaming.gate import batch_clean_rows
from merchantlens.streaming.repeats import mark_repeats

# Rows count for their hour when they arrive before the hour's end plus this lateness.
ALLOWED_LATENESS_HOURS = 2

CITY_TOTALS_SCHEMA = "city_id int, total_revenue double, total_transactions bigint"
MERCHANT_TOTALS_SCHEMA = "month_start date, city_id int, merchant string, purchase_total double, no_of_sales bigint"
HOURS_SCHEMA = "window_start timestamp_ntz, total_revenue double, total_transactions bigint, late_rows bigint"

# Clean sales were made from 2000 to 2029, so each of their months has a bucket of its own.
SALE_MONTHS = 360


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """A table that a stream adds to, without the column that names the micro-batch."""
    return spark.read.parquet(path).drop("batch_id")


def _by_month(spark: SparkSession, path: str, schema: str, time: str) -> BucketTable:
    """A running table with one bucket per calendar month of the column ``time``."""
    return BucketTable(spark, path, schema, F.pmod(F.year(time) * 12 + F.month(time), F.lit(SALE_MONTHS)), SALE_MONTHS)


def start_clean_sales_sink(
    stream: DataFrame, merchants: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Add clean sales to a Parquet table, exactly once across restarts; ``merchants`` is a static table."""

    def add(rows: DataFrame, batch_id: int) -> None:
        write_part(build_clean_sales(batch_clean_rows(rows, batch_id, checkpoint), merchants), table_path, batch_id)

    return start_batches(stream, add, checkpoint, available_now=available_now)


def start_first_arrivals(stream: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Add each row whose business key has not arrived in the previous 31 days."""

    def add(rows: DataFrame, batch_id: int) -> None:
        marked = mark_repeats(rows, batch_id, f"{checkpoint}/seen_keys")
        write_part(marked.where(~F.col("_repeat")).select(*RAW_COLUMNS), table_path, batch_id)

    return start_batches(stream, add, checkpoint, available_now=available_now)


def start_city_revenue(stream: DataFrame, result_path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Running revenue and sale count per city; the result table is replaced after each micro-batch."""

    def update(rows: DataFrame, batch_id: int) -> None:
        arrived = batch_clean_rows(rows, batch_id, checkpoint).groupBy("city_id").agg(
            F.sum("purchase_amount").alias("total_revenue"), F.count(F.lit(1)).alias("total_transactions")
        )
        before = read_before(rows.sparkSession, f"{checkpoint}/city_totals", batch_id, CITY_TOTALS_SCHEMA)
        totals = before.unionByName(arrived).groupBy("city_id").agg(
            F.sum("total_revenue").alias("total_revenue"), F.sum("total_transactions").alias("total_transactions")
        )
        write_after(totals, f"{checkpoint}/city_totals", batch_id).write.mode("overwrite").parquet(result_path)

    return start_batches(stream, update, checkpoint, available_now=available_now)


def start_top_merchants(
    stream: DataFrame, merchants: DataFrame, result_path: str, checkpoint: str, *, available_now: bool = True, k: int = 5
) -> StreamingQuery:
    """The top ``k`` merchants per calendar month and city, one folder per month; totals are kept beside the checkpoint."""

    def add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("month_start", "city_id", "merchant").agg(
            F.sum("purchase_total").alias("purchase_total"), F.sum("no_of_sales").alias("no_of_sales")
        )

    def update(rows: DataFrame, batch_id: int) -> None:
        sales = build_clean_sales(batch_clean_rows(rows, batch_id, checkpoint), merchants)
        arrived = sales.groupBy(month_start("purchase_date").alias("month_start"), "city_id", "merchant").agg(
            F.sum("purchase_amount").alias("purchase_total"), F.count(F.lit(1)).alias("no_of_sales")
        )
        totals = _by_month(rows.sparkSession, f"{checkpoint}/merchant_totals", MERCHANT_TOTALS_SCHEMA, "month_start").merge(arrived, add_up, batch_id)
        top = top_k_per_group(totals, ["month_start", "city_id"], [F.col("purchase_total").desc(), F.col("merchant").asc()], k)
        top = top.select("month_start", month_label("month_start").alias("month"), "city_id", "merchant", "purchase_total", "no_of_sales")
        top.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_start").parquet(result_path)

    return start_batches(stream, update, checkpoint, available_now=available_now)


def start_hourly_revenue(
    stream: DataFrame, result_path: str, checkpoint: str, *, available_now: bool = True, lateness_hours: int = ALLOWED_LATENESS_HOURS
) -> StreamingQuery:
    """Keep revenue, admitted rows and late rows per purchase hour; read with ``hourly_revenue``."""
    close = F.col("window_start") + F.expr(f"INTERVAL {1 + lateness_hours} HOURS")
    admitted = F.coalesce(F.col("ingested_at") < close, F.lit(False))

    def add_up(hours: DataFrame) -> DataFrame:
        return hours.groupBy("window_start").agg(
            *[F.sum(c).alias(c) for c in ("total_revenue", "total_transactions", "late_rows")]
        )

    def add(rows: DataFrame, batch_id: int) -> None:
        clean = batch_clean_rows(rows, batch_id, checkpoint).withColumn("window_start", hour_start("purchase_date"))
        hours = clean.groupBy("window_start").agg(
            F.coalesce(F.sum(F.when(admitted, F.col("purchase_amount"))), F.lit(0.0)).alias("total_revenue"),
            F.count_if(admitted).alias("total_transactions"),
            F.count_if(~admitted).alias("late_rows"),
        )
        _by_month(rows.sparkSession, result_path, HOURS_SCHEMA, "window_start").merge(hours, add_up, batch_id)

    return start_batches(stream, add, checkpoint, available_now=available_now)


def hourly_revenue(
    spark: SparkSession, result_path: str, *, closed_at: str | None = None, lateness_hours: int = ALLOWED_LATENESS_HOURS
) -> DataFrame:
    """One row per purchase hour; with ``closed_at``, a wall-clock time, only hours that take no more rows by then."""
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    hours = _by_month(spark, result_path, HOURS_SCHEMA, "window_start").read()
    if closed_at is not None:
        hours = hours.where(end + F.expr(f"INTERVAL {lateness_hours} HOURS") <= F.lit(closed_at).cast("timestamp_ntz"))
    return hours.select("window_start", end.alias("window_end"), "total_revenue", "total_transactions", "late_rows")
