"""Ranking: top-k per group, per-group argmax and global top-n.

Every ranking breaks ties on named columns, so results are deterministic.
``top_k_per_group`` keeps the ``row_number() <= k`` form, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: each map task forwards at
most ``k`` rows per group.  ``argmax_per_group`` is a plain aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by, order_by: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """At most ``k`` rows per group, first by ``order_by``; ties never add rows."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))
    return ranked if rank_col else ranked.drop(name)


def argmax_per_group(df: DataFrame, group_by, measure: str, candidate: str) -> DataFrame:
    """Per group, the ``candidate`` value with the largest ``measure``, ties to the smaller candidate.

    Returns ``group_by`` columns, ``candidate`` and ``measure``.  One aggregate, no window.
    """
    best = F.min(F.struct((-F.col(measure)).alias("neg"), F.col(candidate).isNull().alias("cnull"), F.col(candidate).alias("cand")))
    out = df.groupBy(*group_by).agg(best.alias("_best"))
    return out.select(
        *[F.col(c) for c in group_by],
        F.col("_best.cand").alias(candidate),
        (-F.col("_best.neg")).alias(measure),
    )


def global_top_n(df: DataFrame, order_by: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order_by``, planned as ``TakeOrderedAndProject``."""
    return df.orderBy(*order_by).limit(n)


def preview(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of an already ordered result."""
    return df.limit(n)
