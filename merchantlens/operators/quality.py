"""Data-quality rules and the one-pass classification of raw transactions.

Each rule is a boolean column, never NULL, so a NULL input value always lands
on a definite side.  ``classify_transactions`` assigns every raw row the first
status that applies, in this order:

``malformed``  a required value is NULL;
``duplicate``  another well-formed row with the same business key is preferred;
``invalid_timestamp``  the purchase time lies outside ``[lo, hi)``;
``outlier_amount``  the amount lies outside ``(lo, hi]`` (NaN and infinities fail);
``unknown_authorization``  the flag is NULL;
``denied``  the flag is anything but exactly ``'Y'``;
``clean``  otherwise.

Clean rows, the quarantine and the summary counts are all views of this one
table, so they always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlens.schemas import BUSINESS_KEY, REQUIRED_TRANSACTION_COLUMNS
from merchantlens.operators.dedup import mark_recurring, recurring_hashes, repeated_keys, transaction_preference

# Valid purchase window [lo, hi) and valid amount range (lo, hi].
MIN_PURCHASE_TIME = "2000-01-01 00:00:00"
MAX_PURCHASE_TIME = "2030-01-01 00:00:00"
MIN_AMOUNT = 0.0
MAX_AMOUNT = 1_000_000.0
APPROVED_FLAG = "Y"

# Statuses in the order the rules apply.
STATUSES = [
    "malformed",
    "duplicate",
    "invalid_timestamp",
    "outlier_amount",
    "unknown_authorization",
    "denied",
    "clean",
]
REJECTED_STATUSES = STATUSES[:-1]


def missing_required(columns=REQUIRED_TRANSACTION_COLUMNS) -> Column:
    """True when any listed column is NULL; empty strings, NaN and -1 are values. False for no columns."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def timestamp_in_range(
    column: str = "purchase_date",
    lo: str = MIN_PURCHASE_TIME,
    hi: str = MAX_PURCHASE_TIME,
    dtype: T.DataType = T.TimestampNTZType(),
) -> Column:
    """``lo <= ts < hi`` on the stored wall-clock value; NULL is out of range."""
    c = F.col(column)
    lo_lit = F.lit(lo).cast(dtype)
    hi_lit = F.lit(hi).cast(dtype)
    return F.coalesce((c >= lo_lit) & (c < hi_lit), F.lit(False))


def amount_in_range(column: str = "purchase_amount", lo: float = MIN_AMOUNT, hi: float = MAX_AMOUNT) -> Column:
    """``lo < amount <= hi``; NULL, NaN and both infinities are out of range."""
    c = F.col(column).cast("double")
    return F.coalesce((c > F.lit(lo)) & (c <= F.lit(hi)) & ~F.isnan(c), F.lit(False))


def authorization(column: str = "authorized_flag", approved: str = APPROVED_FLAG) -> Column:
    """'approved' for exactly the approved flag, 'unknown' for NULL, 'denied' for anything else."""
    c = F.col(column)
    return F.when(c.isNull(), F.lit("unknown")).when(c == F.lit(approved), F.lit("approved")).otherwise(F.lit("denied"))


def with_rule(df: DataFrame, name: str, rule: Column) -> DataFrame:
    """``df`` plus one boolean rule column."""
    return df.withColumn(name, rule)


def recurring_keys(raw: DataFrame, *, required=REQUIRED_TRANSACTION_COLUMNS, key=BUSINESS_KEY) -> DataFrame:
    """Hashes of the business keys that more than one well-formed row has, as ``mark_recurring`` takes them."""
    return recurring_hashes(raw.where(~missing_required(required)).select(F.xxhash64(*key).alias("hash")))


def classify_transactions(
    raw: DataFrame,
    *,
    recurring: DataFrame | None = None,
    required=REQUIRED_TRANSACTION_COLUMNS,
    key=BUSINESS_KEY,
    min_time: str = MIN_PURCHASE_TIME,
    max_time: str = MAX_PURCHASE_TIME,
    min_amount: float = MIN_AMOUNT,
    max_amount: float = MAX_AMOUNT,
    approved: str = APPROVED_FLAG,
) -> DataFrame:
    """Every raw row with its columns plus ``status``, the first rule it fails.

    Rows whose key may recur are told from the others by hashes.  Among them, one aggregate, combined map-side, finds the keys
    that occur more than once and the row to keep of each: the smallest by preference, among exact copies the one that is
    read first.  Only these few keys are joined back, NULLs equal; all other rows stay where they are.
    Rows are told apart by their place in the input, so ``raw`` must be read the same way twice, as a table of files is.
    A caller that reads the result several times may pass the written ``recurring_keys`` of ``raw``, a small table.
    """
    ts_type = raw.schema["purchase_date"].dataType if "purchase_date" in raw.columns else T.TimestampNTZType()
    rows = raw.withColumn("_row_id", F.monotonically_increasing_id()).withColumn("_malformed", missing_required(required))
    recurring = recurring_keys(raw, required=required, key=key) if recurring is None else recurring
    rows = mark_recurring(rows, recurring, key=key).withColumn("_recurs", F.col("_recurs") & ~F.col("_malformed"))
    compared = rows.where("_recurs")
    repeated = repeated_keys(compared, key=key, columns=raw.columns, approved=approved)
    repeated = repeated.select("_kept_id", *[F.col(c).alias(f"_kept_{c}") for c in key])
    same = F.lit(True)
    for column in key:
        same = same & F.col(column).eqNullSafe(F.col(f"_kept_{column}"))
    compared = compared.join(repeated, same, "left").select(*rows.columns, "_kept_id")
    marked = rows.where("NOT _recurs").withColumn("_kept_id", F.lit(None).cast("bigint")).unionByName(compared)
    status = status_of(
        F.col("_malformed"),
        F.coalesce(F.col("_row_id") != F.col("_kept_id"), F.lit(False)),
        timestamp_in_range("purchase_date", min_time, max_time, ts_type),
        amount_in_range("purchase_amount", min_amount, max_amount),
        F.col("authorized_flag"),
        approved,
    )
    return marked.select(*raw.columns, status.alias("status"))


def status_of(malformed: Column, repeated: Column, in_time: Column, in_range: Column, flag: Column, approved: str) -> Column:
    """The first rule that a row fails, or ``clean``."""
    return (
        F.when(malformed, F.lit("malformed"))
        .when(repeated, F.lit("duplicate"))
        .when(~in_time, F.lit("invalid_timestamp"))
        .when(~in_range, F.lit("outlier_amount"))
        .when(flag.isNull(), F.lit("unknown_authorization"))
        .when(flag != F.lit(approved), F.lit("denied"))
        .otherwise(F.lit("clean"))
    )


def status_counts(raw: DataFrame, *, approved: str = APPROVED_FLAG) -> DataFrame:
    """``(status, rows)`` under the default rules, as ``classify_transactions`` gives them, from one aggregate and no join.

    Of each business key one row is kept and the others are duplicates.  Time and amount are part of the
    key, and the kept row is approved if any is, else its flag is the first by preference.
    """
    time_type = raw.schema["purchase_date"].dataType
    malformed = missing_required()
    columns = [F.when(~malformed, F.col(c)).alias(c) for c in BUSINESS_KEY]
    best = F.min(F.struct(*transaction_preference(raw.columns, BUSINESS_KEY, approved))).getField("authorized_flag")
    keys = raw.groupBy(malformed.alias("_malformed"), *columns).agg(F.count(F.lit(1)).alias("rows"), best.alias("flag"))
    kept = status_of(
        F.col("_malformed"), F.lit(False), timestamp_in_range(dtype=time_type), amount_in_range(), F.col("flag"), approved
    )
    own = F.when(F.col("_malformed"), F.col("rows")).otherwise(F.lit(1))
    parts = F.array(
        F.struct(kept.alias("status"), own.alias("rows")),
        F.struct(F.lit("duplicate").alias("status"), (F.col("rows") - own).alias("rows")),
    )
    return keys.select(F.inline(parts)).groupBy("status").agg(F.sum("rows").alias("rows"))


def passing_rows(
    raw: DataFrame,
    *,
    required=REQUIRED_TRANSACTION_COLUMNS,
    min_time: str = MIN_PURCHASE_TIME,
    max_time: str = MAX_PURCHASE_TIME,
    min_amount: float = MIN_AMOUNT,
    max_amount: float = MAX_AMOUNT,
    approved: str = APPROVED_FLAG,
) -> DataFrame:
    """Rows that pass every rule but the one on repeats, by comparisons that Spark can push into the scan."""
    time_type = raw.schema["purchase_date"].dataType
    rows = raw.where(F.col("authorized_flag") == F.lit(approved))
    for column in required:
        rows = rows.where(F.col(column).isNotNull())
    rows = rows.where((F.col("purchase_date") >= F.lit(min_time).cast(time_type)) & (F.col("purchase_date") < F.lit(max_time).cast(time_type)))
    return rows.where((F.col("purchase_amount") > F.lit(min_amount)) & (F.col("purchase_amount") <= F.lit(max_amount)))


def clean_rows(classified: DataFrame) -> DataFrame:
    """Rows that passed every rule, without the status column."""
    return classified.where(F.col("status") == F.lit("clean")).drop("status")


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rows that failed a rule, with their status."""
    return classified.where(F.col("status") != F.lit("clean"))
