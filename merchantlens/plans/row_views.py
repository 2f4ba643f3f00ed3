"""Row-level views of the raw log: each quality rule, the fill, the time labels and the name join.

These are the operators applied alone to every raw row, repeats included, so
that each can be inspected and tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.schemas import REQUIRED_TRANSACTION_COLUMNS
from merchantlens.functions.time_labels import hour_label, hour_of_day, month_label, month_of_year
from merchantlens.operators.quality import (
    MAX_AMOUNT,
    MAX_PURCHASE_TIME,
    MIN_AMOUNT,
    MIN_PURCHASE_TIME,
    amount_in_range,
    authorization,
    missing_required,
    timestamp_in_range,
)

RAW_COLUMNS_SQL = """customer_id, month_lag, purchase_date, authorized_flag, category, installments,
    merchant_category_id, subsector_id, merchant_id, purchase_amount, city_id, state_id, ingested_at"""


def mark_required_nulls(raw: DataFrame, required=REQUIRED_TRANSACTION_COLUMNS) -> DataFrame:
    """Raw rows plus ``malformed``: a listed required column is NULL."""
    return raw.withColumn("malformed", missing_required(required))


SPLIT_REQUIRED_NULLS_SQL = f"""SELECT {RAW_COLUMNS_SQL},
    (merchant_id IS NULL OR purchase_amount IS NULL OR purchase_date IS NULL OR city_id IS NULL OR state_id IS NULL)
        AS malformed
FROM card_txns"""


def mark_timestamp_range(raw: DataFrame, lo: str = MIN_PURCHASE_TIME, hi: str = MAX_PURCHASE_TIME) -> DataFrame:
    """Raw rows plus ``in_range``: ``lo <= purchase_date < hi``."""
    return raw.withColumn("in_range", timestamp_in_range("purchase_date", lo, hi, raw.schema["purchase_date"].dataType))


SPLIT_TIMESTAMP_RANGE_SQL = f"""SELECT {RAW_COLUMNS_SQL},
    coalesce(purchase_date >= TIMESTAMP '2000-01-01 00:00:00' AND purchase_date < TIMESTAMP '2030-01-01 00:00:00', false)
        AS in_range
FROM card_txns"""


def mark_amount_range(raw: DataFrame, lo: float = MIN_AMOUNT, hi: float = MAX_AMOUNT) -> DataFrame:
    """Raw rows plus ``in_range``: ``lo < purchase_amount <= hi``."""
    return raw.withColumn("in_range", amount_in_range("purchase_amount", lo, hi))


SPLIT_AMOUNT_RANGE_SQL = f"""SELECT {RAW_COLUMNS_SQL},
    coalesce(purchase_amount > 0 AND purchase_amount <= 1000000 AND NOT isnan(purchase_amount), false) AS in_range
FROM card_txns"""


def mark_authorization(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``authorization``: approved, denied or unknown."""
    return raw.withColumn("authorization", authorization())


SPLIT_AUTHORIZATION_SQL = f"""SELECT {RAW_COLUMNS_SQL},
    CASE WHEN authorized_flag IS NULL THEN 'unknown' WHEN authorized_flag = 'Y' THEN 'approved' ELSE 'denied' END
        AS authorization
FROM card_txns"""

FILL_CATEGORY_SQL = """SELECT customer_id, month_lag, purchase_date, authorized_flag,
    coalesce(category, 'Unknown category') AS category, installments, merchant_category_id, subsector_id,
    merchant_id, purchase_amount, city_id, state_id, ingested_at
FROM card_txns"""


def sales_time_labels(raw: DataFrame) -> DataFrame:
    """Purchase time with its month label, month number, hour and four-digit hour label."""
    ts = F.col("purchase_date")
    return raw.select(
        ts,
        month_label(ts).alias("month_label"),
        month_of_year(ts).alias("month_num"),
        hour_of_day(ts).alias("hour"),
        hour_label(hour_of_day(ts)).alias("hour_label"),
    )


SALES_TIME_LABELS_SQL = """SELECT purchase_date, strftime(purchase_date, '%b %Y') AS month_label,
    CAST(month(purchase_date) AS INTEGER) AS month_num, CAST(hour(purchase_date) AS INTEGER) AS hour,
    lpad(CAST(hour(purchase_date) * 100 AS VARCHAR), 4, '0') AS hour_label
FROM card_txns"""

ATTACH_MERCHANT_NAME_SQL = f"""SELECT {RAW_COLUMNS_SQL}, coalesce(n.merchant_name, t.merchant_id) AS merchant
FROM card_txns t LEFT JOIN (SELECT merchant_id AS mid, min(merchant_name) AS merchant_name FROM merchants
    WHERE merchant_id IS NOT NULL GROUP BY merchant_id) n ON t.merchant_id = n.mid"""

DEDUP_BUSINESS_KEY_SQL = f"""SELECT {RAW_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, merchant_id, purchase_date, purchase_amount, installments, city_id
        ORDER BY (authorized_flag IS NOT DISTINCT FROM 'Y') DESC,
            customer_id ASC NULLS LAST, month_lag ASC NULLS LAST, purchase_date ASC NULLS LAST,
            authorized_flag ASC NULLS LAST, category ASC NULLS LAST, installments ASC NULLS LAST,
            merchant_category_id ASC NULLS LAST, subsector_id ASC NULLS LAST, merchant_id ASC NULLS LAST,
            purchase_amount ASC NULLS LAST, city_id ASC NULLS LAST, state_id ASC NULLS LAST,
            ingested_at ASC NULLS LAST) AS rn
    FROM card_txns) WHERE rn = 1"""

MERCHANT_COLUMNS_SQL = """merchant_name, merchant_id, merchant_group_id, merchant_category_id, subsector_id,
    numerical_1, numerical_2, most_recent_sales_range, most_recent_purchases_range, avg_sales_lag3,
    avg_purchases_lag3, active_months_lag3, avg_sales_lag6, avg_purchases_lag6, active_months_lag6,
    avg_sales_lag12, avg_purchases_lag12, active_months_lag12, city_id, state_id"""

DEDUP_MERCHANTS_SQL = f"""SELECT {MERCHANT_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY
        merchant_name ASC NULLS LAST, merchant_group_id ASC NULLS LAST, merchant_category_id ASC NULLS LAST,
        subsector_id ASC NULLS LAST, numerical_1 ASC NULLS LAST, numerical_2 ASC NULLS LAST,
        most_recent_sales_range ASC NULLS LAST, most_recent_purchases_range ASC NULLS LAST,
        avg_sales_lag3 ASC NULLS LAST, avg_purchases_lag3 ASC NULLS LAST, active_months_lag3 ASC NULLS LAST,
        avg_sales_lag6 ASC NULLS LAST, avg_purchases_lag6 ASC NULLS LAST, active_months_lag6 ASC NULLS LAST,
        avg_sales_lag12 ASC NULLS LAST, avg_purchases_lag12 ASC NULLS LAST, active_months_lag12 ASC NULLS LAST,
        city_id ASC NULLS LAST, state_id ASC NULLS LAST) AS rn
    FROM merchants) WHERE rn = 1"""

DUPLICATE_KEY_AUDIT_SQL = """SELECT count(*) AS total_rows,
    (SELECT count(*) FROM (SELECT DISTINCT merchant_id FROM merchants)) AS unique_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT merchant_id FROM merchants)) AS duplicate_rows
FROM merchants"""

RAW_TABLE_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM card_txns"

SCHEMA_TABLE_SQL = """SELECT customer_id, month_lag, purchase_date, authorized_flag, category, installments,
    merchant_category_id, subsector_id, merchant_id, purchase_amount, city_id, state_id FROM card_txns"""
