"""First-arrival repeat detection across micro-batches.

A row is a repeat when a row with the same business key arrived before it, at most 31 days earlier.  Rows of
one key that arrive at the same instant follow the batch preference (approved first, then the other columns
ascending, NULLs last), so only the first of them can be new.

Within one day of arrivals, only a key's first row can be new.  So a key needs one entry per day, with its first
and last arrival, and a comparison with the day before it.  The entries are plain aggregates that Spark combines
before the shuffle: a key that makes up a third of all rows still costs one row per task and day.

Most keys arrive once.  Hashes of the keys, which are small to shuffle, tell which may have arrived before; only the rows
of these are compared, by the keys themselves.

The entries of one day lie in one bucket, and days take turns in as many buckets as the window has days.  A micro-batch
rewrites the days on which its rows arrived; from all others it reads the entries of its own keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.operators.dedup import mark_recurring, recurring_hashes, transaction_preference
from merchantlens.schemas import BUSINESS_KEY, RAW_TRANSACTIONS_SCHEMA
from merchantlens.streaming.arrivals import RAW_COLUMNS
from merchantlens.streaming.buckets import BucketTable

REPEAT_WINDOW_DAYS = 31


def mark_repeats(
    rows: DataFrame, batch_id: int, seen_path: str, *, eligible: Column | None = None, window_days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """``rows`` of one micro-batch plus ``_repeat``; keys are remembered at ``seen_path`` for the next batches.

    Rows outside ``eligible`` and rows without an arrival time are never repeats and hide no others.  A file that
    arrives out of order is compared with everything remembered; rows already written are not judged again.
    """
    window = F.expr(f"INTERVAL {window_days} DAYS")
    watched = F.col("ingested_at").isNotNull()
    if eligible is not None:
        watched = watched & eligible
    key_fields = ", ".join(f"{c} {RAW_TRANSACTIONS_SCHEMA[c].dataType.simpleString()}" for c in BUSINESS_KEY)
    schema = f"{key_fields}, day date, first_arrival timestamp_ntz, last_arrival timestamp_ntz, row_id bigint"
    turns = window_days + 1
    turn = F.pmod(F.unix_date("day"), F.lit(turns))
    table = BucketTable(rows.sparkSession, seen_path, schema, turn, turns)
    seen = table.read(batch_id).withColumn("row_id", F.lit(None).cast("bigint"))

    key_hash = F.xxhash64(*BUSINESS_KEY).alias("hash")
    words = recurring_hashes(rows.where(watched).select(key_hash).union(seen.select(key_hash)))
    words.write.mode("overwrite").parquet(f"{seen_path}/recurring")
    rows = mark_recurring(rows, rows.sparkSession.read.schema(words.schema).parquet(f"{seen_path}/recurring"))

    others = [c for c in RAW_COLUMNS if c != "ingested_at"]
    first = F.min(F.struct("ingested_at", *transaction_preference(others), "_row_id"))
    arrived = (
        rows.where(watched & F.col("_recurs"))
        .groupBy(*BUSINESS_KEY, F.to_date("ingested_at").alias("day"))
        .agg(first.alias("first"), F.max("ingested_at").alias("last_arrival"))
        .select(*BUSINESS_KEY, "day", F.col("first.ingested_at").alias("first_arrival"), "last_arrival", F.col("first._row_id").alias("row_id"))
    )

    newest = rows.agg(F.max("ingested_at").cast("string")).first()[0]
    recent = F.col("last_arrival") >= F.lit(newest).cast("timestamp_ntz") - window if newest else F.lit(True)
    once = rows.where(watched & ~F.col("_recurs")).select(
        *BUSINESS_KEY, F.to_date("ingested_at").alias("day"), F.col("ingested_at").alias("first_arrival"),
        F.col("ingested_at").alias("last_arrival"), F.lit(None).cast("bigint").alias("row_id"),
    )

    arrived = arrived.persist()
    touched = table.touched(rows.where(watched).select(F.to_date("ingested_at").alias("day")))
    rewritten = turn.isin(touched)
    keys = arrived.select(*[F.col(c).alias(f"arrived_{c}") for c in BUSINESS_KEY])
    same_key = [F.col(c).eqNullSafe(F.col(f"arrived_{c}")) for c in BUSINESS_KEY]
    seen = seen.where(rewritten).unionByName(seen.where(~rewritten).join(keys, same_key, "left_semi"))

    # An entry seen before has no row id and sorts first, so it wins over a new row of the same instant.
    days = arrived.unionByName(seen).groupBy(*BUSINESS_KEY, "day").agg(
        F.min(F.struct("first_arrival", "row_id")).alias("first"), F.max("last_arrival").alias("last_arrival")
    )
    before = F.lag("last_arrival").over(Window.partitionBy(*BUSINESS_KEY).orderBy("day"))
    is_new = before.isNull() | (before + window < F.col("first.first_arrival"))
    days = days.select(
        *BUSINESS_KEY, "day", "first.first_arrival", "last_arrival", F.when(is_new, F.col("first.row_id")).alias("row_id")
    )
    days = days.where(rewritten & (recent | F.col("row_id").isNotNull()))
    days = table.replace(days.unionByName(once.where(recent)), touched, batch_id)
    arrived.unpersist()

    new_rows = days.where(F.col("row_id").isNotNull()).select(F.col("row_id").alias("_row_id"), F.lit(True).alias("_new"))
    compared = rows.where("_recurs").join(new_rows, "_row_id", "left").withColumn("_repeat", watched & F.col("_new").isNull())
    others = rows.where(~F.col("_recurs")).withColumn("_repeat", F.lit(False))
    return others.unionByName(compared.drop("_new")).drop("_recurs")
