"""From the raw log to clean sales.

``classified`` is the quality gate's view of every raw row; ``clean_sales``
keeps the clean rows, attaches the merchant display name and fills the
category.  The DuckDB SQL below states the same tables independently, with a
window for survivorship, and is what the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchantlens.operators.enrich import build_clean_sales
from merchantlens.operators.dedup import dedup_business_key
from merchantlens.operators.quality import APPROVED_FLAG, classify_transactions, clean_rows, passing_rows
from merchantlens.schemas import BUSINESS_KEY
from merchantlens.sources.tables import raw_merchants, raw_transactions


def classified(raw: DataFrame, **rules) -> DataFrame:
    """Every raw row plus ``status``."""
    return classify_transactions(raw, **rules)


def clean_sales(raw: DataFrame, merchants: DataFrame, **rules) -> DataFrame:
    """Clean rows with ``merchant`` attached and ``category`` filled: the input of every report."""
    return build_clean_sales(accepted_rows(raw, **rules), merchants)


def accepted_rows(raw: DataFrame, **rules) -> DataFrame:
    """The rows that the quality gate calls clean, without classifying the others.

    Time and amount belong to the business key and an approved row is preferred to its twins, so
    the filters give the same rows before deduplication, where they reach the scan.  Other keys take the full gate.
    """
    if not {"purchase_date", "purchase_amount"} <= set(rules.get("key", BUSINESS_KEY)):
        return clean_rows(classify_transactions(raw, **rules))
    return dedup_business_key(
        passing_rows(raw, **{k: v for k, v in rules.items() if k != "key"}),
        key=rules.get("key", BUSINESS_KEY),
        approved=rules.get("approved", APPROVED_FLAG),
    )


def clean_sales_from(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales of the ``card_txns`` and ``merchants`` tables in ``folder``."""
    return clean_sales(raw_transactions(spark, folder), raw_merchants(spark, folder))


# Quality gate as SQL over the raw view ``card_txns``: the status of every row.
CLASSIFIED_SQL = """
classified_flagged AS (
    SELECT *,
        (merchant_id IS NULL OR purchase_amount IS NULL OR purchase_date IS NULL
         OR city_id IS NULL OR state_id IS NULL) AS is_malformed
    FROM card_txns
),
classified_ranked AS (
    SELECT *,
        CASE WHEN is_malformed THEN 1 ELSE row_number() OVER (
            PARTITION BY is_malformed, customer_id, merchant_id, purchase_date, purchase_amount, installments, city_id
            ORDER BY (authorized_flag IS NOT DISTINCT FROM 'Y') DESC,
                customer_id ASC NULLS LAST, month_lag ASC NULLS LAST, purchase_date ASC NULLS LAST,
                authorized_flag ASC NULLS LAST, category ASC NULLS LAST, installments ASC NULLS LAST,
                merchant_category_id ASC NULLS LAST, subsector_id ASC NULLS LAST, merchant_id ASC NULLS LAST,
                purchase_amount ASC NULLS LAST, city_id ASC NULLS LAST, state_id ASC NULLS LAST,
                ingested_at ASC NULLS LAST) END AS survivor_rank
    FROM classified_flagged
),
classified AS (
    SELECT customer_id, month_lag, purchase_date, authorized_flag, category, installments,
        merchant_category_id, subsector_id, merchant_id, purchase_amount, city_id, state_id, ingested_at,
        CASE
            WHEN is_malformed THEN 'malformed'
            WHEN survivor_rank > 1 THEN 'duplicate'
            WHEN NOT (purchase_date >= TIMESTAMP '2000-01-01 00:00:00' AND purchase_date < TIMESTAMP '2030-01-01 00:00:00')
                THEN 'invalid_timestamp'
            WHEN NOT (purchase_amount > 0 AND purchase_amount <= 1000000 AND NOT isnan(purchase_amount))
                THEN 'outlier_amount'
            WHEN authorized_flag IS NULL THEN 'unknown_authorization'
            WHEN authorized_flag <> 'Y' THEN 'denied'
            ELSE 'clean'
        END AS status
    FROM classified_ranked
)"""

# Clean sales as SQL: clean rows, merchant display name, filled category.
CLEAN_SALES_SQL = CLASSIFIED_SQL + """,
merchant_names AS (
    SELECT merchant_id, min(merchant_name) AS merchant_name
    FROM merchants WHERE merchant_id IS NOT NULL GROUP BY merchant_id
),
clean_sales AS (
    SELECT c.customer_id, c.month_lag, c.purchase_date, c.authorized_flag,
        coalesce(c.category, 'Unknown category') AS category, c.installments,
        c.merchant_category_id, c.subsector_id, c.merchant_id, c.purchase_amount, c.city_id, c.state_id,
        c.ingested_at, coalesce(n.merchant_name, c.merchant_id) AS merchant
    FROM classified c LEFT JOIN merchant_names n ON c.merchant_id = n.merchant_id
    WHERE c.status = 'clean'
)"""

QUALITY_GATE_SQL = "WITH " + CLASSIFIED_SQL + "\nSELECT * FROM classified"
CLEAN_SALES_BUILD_SQL = "WITH " + CLEAN_SALES_SQL + "\nSELECT * FROM clean_sales"


def with_clean_sales(select_sql: str, extra_ctes: str = "") -> str:
    """A full query: the clean sales CTEs, optional further CTEs, then ``select_sql``."""
    extra = ",\n" + extra_ctes if extra_ctes else ""
    return "WITH " + CLEAN_SALES_SQL + extra + "\n" + select_sql
