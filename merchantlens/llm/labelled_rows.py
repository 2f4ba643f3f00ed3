"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def balanced_sample(rows: DataFrame, label: str, most_per_label: int, most_labels: int = 1000, draw_by: str = "text") -> DataFrame:
    """About ``most_per_label`` rows of each label, with ``weight``: how many rows each of them stands for.

    Rows are drawn by a hash of ``draw_by``, so copies of one text stay or go together and a rerun draws the
    same.  Null labels are left out.  Only the ``most_labels`` most frequent labels are kept.
    """
    named = rows.where(F.col(label).isNotNull())
    counts = named.groupBy(label).count().orderBy(F.desc("count"), label).limit(most_labels).collect()
    if not counts:
        return named.withColumn("weight", F.lit(1.0)).limit(0)
    share = F.create_map(*[F.lit(v) for r in counts for v in (r[0], min(1.0, most_per_label / r["count"]))])[F.col(label)]
    draw = F.pmod(F.xxhash64(draw_by, F.lit("draw")), F.lit(STEPS)) / F.lit(float(STEPS))
    return named.where(draw < share).withColumn("weight", 1.0 / share)
