"""Deduplication of the fact table and the merchant dimension.

Survivors are chosen with ``min`` over a struct that encodes the preference
order, which Spark evaluates as a partial (map-side) aggregate followed by a
final one.  A key repeated any number of times therefore costs one row per map
task in the shuffle, and there is no window that must hold a whole key group in
one task.  Spark's struct ordering puts NULL fields first, so each nullable
column enters the struct as the pair ``(is_null, value)``, which sorts NULLs last.

Most business keys occur once, and their rows need no comparison.  ``recurring_hashes`` finds the others from hashes of the
keys, and ``mark_recurring`` marks their rows without a shuffle, so only these rows go through the aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchantlens.schemas import BUSINESS_KEY


def nulls_last_fields(columns, prefix: str = "") -> list[Column]:
    """Struct fields ordering ``columns`` ascending with NULLs last, values kept under their own names."""
    fields = []
    for c in columns:
        fields.append(F.col(c).isNull().alias(f"{prefix}{c}__null"))
        fields.append(F.col(c).alias(f"{prefix}{c}"))
    return fields


def approved_first(flag: str = "authorized_flag", approved: str = "Y") -> Column:
    """False for rows whose flag is exactly ``approved``, so they sort first; never NULL."""
    return ~F.coalesce(F.col(flag) == F.lit(approved), F.lit(False))


def transaction_preference(columns, key=BUSINESS_KEY, approved: str = "Y") -> list[Column]:
    """Order among rows of one business key: approved first, then the other columns in table order.

    Key columns are equal inside a group and add nothing to the order.
    """
    rest = [c for c in columns if c not in key]
    return [approved_first(approved=approved).alias("__not_approved")] + nulls_last_fields(rest)


# Hashes of recurring keys are kept as bits of this many 64-bit words, a table small enough to broadcast whatever the input.
HASH_WORDS = 1 << 20


def recurring_hashes(hashes: DataFrame) -> DataFrame:
    """The hashes that occur more than once in the column ``hash``, as bits: ``(_word, _bits)``, one row per word with a bit set."""
    again = hashes.groupBy("hash").count().where("count > 1")
    word = F.pmod(F.shiftright("hash", 6), F.lit(HASH_WORDS)).alias("_word")
    return again.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("_bits"))


def mark_recurring(rows: DataFrame, words: DataFrame, *, key=BUSINESS_KEY) -> DataFrame:
    """``rows`` plus ``_recurs``: True for every row whose key is in ``words``, and for a few others whose hashes share a bit."""
    hashed = rows.withColumn("_hash", F.xxhash64(*key))
    hashed = hashed.withColumn("_word", F.pmod(F.shiftright("_hash", 6), F.lit(HASH_WORDS)))
    bit = F.getbit("_bits", F.col("_hash").bitwiseAND(F.lit(63)).cast("int"))
    joined = hashed.join(F.broadcast(words), "_word", "left")
    return joined.select(*rows.columns, F.coalesce(bit == 1, F.lit(False)).alias("_recurs"))


def repeated_keys(rows: DataFrame, *, key=BUSINESS_KEY, columns=None, approved: str = "Y") -> DataFrame:
    """The business keys that occur more than once in ``rows``, each with ``_kept_id``, the ``_row_id`` of its preferred row.

    ``rows`` carries a unique ``_row_id``; among exact copies the smallest id wins.
    """
    columns = [c for c in (columns or rows.columns) if not c.startswith("_")]
    pref = F.struct(*transaction_preference(columns, key, approved), F.col("_row_id"))
    found = rows.groupBy(*key).agg(F.min(pref).getField("_row_id").alias("_kept_id"), F.count(F.lit(1)).alias("_times"))
    return found.where(F.col("_times") > 1).drop("_times")


def dedup_business_key(df: DataFrame, *, key=BUSINESS_KEY, approved: str = "Y") -> DataFrame:
    """One row per business key, NULL and NaN key parts equal: the preferred row, all columns kept.

    Idempotent: on its own output every key has one row, which is kept.
    """
    columns = df.columns
    best = F.min(F.struct(*transaction_preference(columns, key, approved))).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*[F.col(c) if c in key else F.col("_best").getField(c).alias(c) for c in columns])


def dedup_recurring_keys(df: DataFrame, *, key=BUSINESS_KEY, approved: str = "Y") -> DataFrame:
    """As ``dedup_business_key``, but reads ``df``, a table of files, three times and shuffles only rows whose key may recur."""
    marked = mark_recurring(df, recurring_hashes(df.select(F.xxhash64(*key).alias("hash"))), key=key)
    compared = dedup_business_key(marked.where("_recurs").drop("_recurs"), key=key, approved=approved)
    return marked.where("NOT _recurs").drop("_recurs").unionByName(compared)


def dedup_merchants(merchants: DataFrame, *, key: str = "merchant_id", name: str = "merchant_name") -> DataFrame:
    """One row per merchant id (NULL is one id): smallest name by code point, NULL names last.

    Remaining ties go to the smallest other columns in table order, so exact copies collapse.
    """
    columns = merchants.columns
    rest = [c for c in columns if c not in (key, name)]
    best = F.min(F.struct(*nulls_last_fields([name] + rest))).alias("_best")
    out = merchants.groupBy(key).agg(best)
    return out.select(*[F.col(c) if c == key else F.col("_best").getField(c).alias(c) for c in columns])


def merchant_display_names(merchants: DataFrame, *, key: str = "merchant_id", name: str = "merchant_name") -> DataFrame:
    """``(merchant_id, merchant_name)``: the name of the row ``dedup_merchants`` keeps, per non-NULL id.

    ``min`` skips NULLs, so this is the smallest non-NULL name, or NULL when every row's name is NULL.
    """
    return merchants.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(name).alias(name))


def duplicate_key_audit(df: DataFrame, key: str = "merchant_id") -> DataFrame:
    """One row: ``total_rows``, ``unique_keys`` (NULL counts as one key) and ``duplicate_rows``.

    Counted through a grouped count, which keeps NULL as a key, where ``count(DISTINCT)`` would drop it.
    """
    per_key = df.groupBy(key).count()
    totals = per_key.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("unique_keys"),
    )
    return totals.select("total_rows", "unique_keys", (F.col("total_rows") - F.col("unique_keys")).alias("duplicate_rows"))
