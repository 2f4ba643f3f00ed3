"""Exact per-group medians without holding a group in one task.

Rows are first counted per (group, value), which Spark combines before the shuffle, so a value that fills
a third of the table is one row.  The counted values are range-partitioned on ``(group, value)``
and written in that order, one part per partition: a large group spreads over many parts.  The number of
rows in the parts before tells in which part a middle rank falls, and only those parts are
then numbered value by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.sources.workspace import written


def value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, value, n)``: how many rows of each group hold each value."""
    return df.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))


def exact_medians(counts: DataFrame, group: str, value: str, alias: str = "median") -> DataFrame:
    """``(group, alias)`` from ``value_counts``: the middle value, or the mean of the two middle values for an even count."""
    # Written once: the parts must be the same ones when they are counted and when they are numbered.
    parts = written(
        counts.repartitionByRange(group, value).select(group, value, "n", F.spark_partition_id().alias("_part")),
        "value_counts",
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(group, "_part").agg(F.sum("n").alias("_rows"))
    sizes = sizes.withColumns({
        "_start": F.coalesce(F.sum("_rows").over(before), F.lit(0)),
        "_total": F.sum("_rows").over(Window.partitionBy(group)),
    })
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    holding = sizes.where((F.col("_start") < high) & (F.col("_start") + F.col("_rows") >= low))
    upto = Window.partitionBy(group, "_part").orderBy(value)
    ranked = parts.join(holding, [group, "_part"]).withColumn("_last", F.col("_start") + F.sum("n").over(upto))
    first = F.col("_last") - F.col("n") + 1
    hits = F.when((first <= low) & (F.col("_last") >= low), 1).otherwise(0) + F.when(
        (first <= high) & (F.col("_last") >= high), 1
    ).otherwise(0)
    picked = ranked.select(group, value, hits.alias("_hits")).where("_hits > 0")
    return picked.groupBy(group).agg((F.sum(F.col(value) * F.col("_hits")) / 2).alias(alias))


def median_and_mad(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, median, mad)``: the median and the median absolute deviation from it."""
    counts = written(value_counts(df, group, value), "amount_counts")
    medians = written(exact_medians(counts, group, value), "medians")
    distance = counts.join(medians, group).select(group, F.abs(F.col(value) - F.col("median")).alias("_distance"), "n")
    distances = distance.groupBy(group, "_distance").agg(F.sum("n").alias("n"))
    return medians.join(exact_medians(distances, group, "_distance", "mad"), group)
