"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All are mergeable sketches evaluated as partial and final aggregates, so a
group of any size is summarised map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^13 HyperLogLog registers keep the standard error near 1%, so nearly every estimate is within 5%.
DISTINCT_BITS = 13
# Greenwald-Khanna accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group_by, column: str, alias: str, bits: int = DISTINCT_BITS) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group; 0 when all are NULL.

    The sketches list the values of small groups and take their full size, ``2^bits`` registers, only for large ones.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(bits)))
    return df.groupBy(*group_by).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(alias))


def approx_quantiles(
    df: DataFrame, group_by, column: str, probabilities=(0.5, 0.9, 0.99), names=("p50", "p90", "p99"),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and approximate quantiles of ``column`` per group; each quantile is an actual value."""
    q = F.percentile_approx(F.col(column), list(probabilities), accuracy)
    out = df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*group_by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, alias: str = "est_count") -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all rows, with their row counts.

    Counts are exact grouped counts (combined map-side); the total is a scalar
    subquery, so no join with a one-row table is needed.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(alias))
    return counts.where(F.col(alias) >= total * F.lit(min_share))
