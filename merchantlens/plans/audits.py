"""Data-quality audits of the raw log and the merchant dimension.

They explain what the gate and the enrichment do: how many rows each rule
removes, how repeats differ, how late rows arrive, which labels and names
collide.  All aggregate before they join, and none holds a key group in memory
except where the output itself lists the group's distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.schemas import BUSINESS_KEY
from merchantlens.operators.dedup import dedup_merchants, merchant_display_names
from merchantlens.operators.quality import REJECTED_STATUSES, STATUSES, timestamp_in_range
from merchantlens.plans.sales import with_clean_sales, CLASSIFIED_SQL

# Order of the stages in the quality summary.
SUMMARY_STAGES = REJECTED_STATUSES + ["total_removed", "clean", "input"]


def quality_summary(classified: DataFrame) -> DataFrame:
    """Rows per quality stage and their percentage of the input; every stage present.

    ``classified`` has a ``status`` per row, or per ``rows`` rows where it has that column.

    One aggregate of conditional counts, then an unpivot; the percentage is
    NULL for empty input rather than a division error.
    """
    rows = F.col("rows") if "rows" in classified.columns else F.lit(1)
    zero = F.lit(0)
    counts = classified.agg(
        *[F.coalesce(F.sum(F.when(F.col("status") == F.lit(s), rows)), zero).alias(s) for s in STATUSES],
        F.coalesce(F.sum(rows), zero).alias("input"),
    )
    removed = sum((F.col(s) for s in REJECTED_STATUSES), F.lit(0))
    values = {s: F.col(s).cast("bigint") for s in REJECTED_STATUSES}
    values["total_removed"] = removed.cast("bigint")
    values["clean"] = F.col("clean").cast("bigint")
    values["input"] = F.col("input").cast("bigint")
    total = F.col("input").cast("double")
    stages = F.array(
        *[
            F.struct(
                F.lit(stage).alias("stage"),
                values[stage].alias("row_count"),
                F.try_divide(values[stage] * F.lit(100.0), total).alias("pct_of_input"),
            )
            for stage in SUMMARY_STAGES
        ]
    )
    return counts.select(F.inline(stages))


QUALITY_SUMMARY_SQL = "WITH " + CLASSIFIED_SQL + """,
counts AS (SELECT status, count(*) AS n FROM classified GROUP BY status),
stages(stage, pos) AS (VALUES ('malformed', 1), ('duplicate', 2), ('invalid_timestamp', 3), ('outlier_amount', 4),
    ('unknown_authorization', 5), ('denied', 6), ('total_removed', 7), ('clean', 8), ('input', 9)),
total AS (SELECT count(*) AS n FROM classified)
SELECT stage,
    CAST(CASE stage WHEN 'input' THEN (SELECT n FROM total)
        WHEN 'total_removed' THEN (SELECT coalesce(sum(n), 0) FROM counts WHERE status <> 'clean')
        ELSE coalesce((SELECT n FROM counts WHERE status = stage), 0) END AS BIGINT) AS row_count,
    CASE WHEN (SELECT n FROM total) = 0 THEN NULL ELSE 100.0e0 * CAST(CASE stage WHEN 'input' THEN (SELECT n FROM total)
        WHEN 'total_removed' THEN (SELECT coalesce(sum(n), 0) FROM counts WHERE status <> 'clean')
        ELSE coalesce((SELECT n FROM counts WHERE status = stage), 0) END AS DOUBLE) / (SELECT n FROM total) END AS pct_of_input
FROM stages ORDER BY pos"""


def quality_by_ingest_day(classified: DataFrame) -> DataFrame:
    """Rows per (ingestion date, status) and their share of the day's rows.

    The window runs over the aggregated rows: at most seven per day.
    """
    per = classified.groupBy(F.to_date("ingested_at").alias("ingest_date"), "status").agg(F.count(F.lit(1)).alias("row_count"))
    day_total = F.sum("row_count").over(Window.partitionBy("ingest_date"))
    return per.select("ingest_date", "status", "row_count", (F.col("row_count") / day_total).alias("share"))


QUALITY_BY_INGEST_DAY_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT ingest_date, status, row_count, row_count / sum(row_count) OVER (PARTITION BY ingest_date) AS share
FROM (SELECT CAST(ingested_at AS DATE) AS ingest_date, status, count(*) AS row_count FROM classified GROUP BY ALL)"""


def denial_rate_by_merchant(classified: DataFrame, merchants: DataFrame) -> DataFrame:
    """Attempts, denials and denial rate per merchant id over well-formed clean and denied rows."""
    attempts = (
        classified.where(F.col("status").isin("clean", "denied"))
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == F.lit("denied")).alias("denied"))
    )
    names = merchant_display_names(merchants)
    out = attempts.join(names, "merchant_id", "left")
    return out.select(
        "merchant_id",
        F.coalesce("merchant_name", "merchant_id").alias("merchant"),
        F.col("attempts").cast("bigint"),
        F.col("denied").cast("bigint"),
        (F.col("denied") / F.col("attempts")).alias("denial_rate"),
    )


DENIAL_RATE_BY_MERCHANT_SQL = with_clean_sales(
    """SELECT a.merchant_id, coalesce(n.merchant_name, a.merchant_id) AS merchant, attempts, denied,
    denied / attempts AS denial_rate
FROM (SELECT merchant_id, count(*) AS attempts, count_if(status = 'denied') AS denied
      FROM classified WHERE status IN ('clean', 'denied') GROUP BY merchant_id) a
LEFT JOIN merchant_names n ON a.merchant_id = n.merchant_id"""
)


def duplicate_twins_audit(classified: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """Every business key with two or more well-formed rows: how the copies differ and what was kept.

    Distinct flags come from a per-key set of flag values, which stays small
    however many copies a key has.
    """
    rows = classified.where(F.col("status") != F.lit("malformed"))
    flag = F.col("authorized_flag")
    per_key = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.size(F.collect_set(flag)) + F.max(flag.isNull().cast("int"))).cast("bigint").alias("distinct_flags"),
        F.max(F.when(F.col("status") != F.lit("duplicate"), F.col("status"))).alias("kept_status"),
        F.max(F.when(F.col("status") != F.lit("duplicate"), F.coalesce(flag == F.lit("Y"), F.lit(False)))).alias("_kept_y"),
        F.count_if(~F.coalesce(flag == F.lit("Y"), F.lit(False))).alias("_not_y"),
    )
    twins = per_key.where(F.col("row_count") >= 2)
    return twins.select(
        *key, "row_count", "distinct_flags", "kept_status",
        (F.coalesce(F.col("_kept_y"), F.lit(False)) & (F.col("_not_y") > 0)).alias("approved_twin"),
    )


DUPLICATE_TWINS_AUDIT_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT customer_id, merchant_id, purchase_date, purchase_amount, installments, city_id,
    count(*) AS row_count,
    count(DISTINCT authorized_flag) + max(CASE WHEN authorized_flag IS NULL THEN 1 ELSE 0 END) AS distinct_flags,
    max(CASE WHEN status <> 'duplicate' THEN status END) AS kept_status,
    coalesce(bool_or(status <> 'duplicate' AND authorized_flag IS NOT DISTINCT FROM 'Y'), false)
        AND count_if(authorized_flag IS DISTINCT FROM 'Y') > 0 AS approved_twin
FROM classified WHERE status <> 'malformed'
GROUP BY customer_id, merchant_id, purchase_date, purchase_amount, installments, city_id
HAVING count(*) >= 2"""


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Rows per (ingestion date, delay bucket) for purchase times in the valid range."""
    ts_type = raw.schema["purchase_date"].dataType
    valid = raw.where(timestamp_in_range("purchase_date", dtype=ts_type))
    delay = F.timestamp_diff("MICROSECOND", F.col("purchase_date"), F.col("ingested_at"))
    hour = 3_600_000_000
    bucket = (
        F.when(delay < 0, F.lit("negative"))
        .when(delay < hour, F.lit("under_1h"))
        .when(delay < 24 * hour, F.lit("1h_to_1d"))
        .when(delay < 30 * 24 * hour, F.lit("1d_to_30d"))
        .otherwise(F.lit("over_30d"))
    )
    return valid.groupBy(F.to_date("ingested_at").alias("ingest_date"), bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(ingested_at AS DATE) AS ingest_date,
    CASE WHEN d < 0 THEN 'negative' WHEN d < 3600000000 THEN 'under_1h' WHEN d < 86400000000 THEN '1h_to_1d'
         WHEN d < 2592000000000 THEN '1d_to_30d' ELSE 'over_30d' END AS delay_bucket,
    count(*) AS row_count
FROM (SELECT ingested_at, epoch_us(ingested_at) - epoch_us(purchase_date) AS d FROM card_txns
      WHERE purchase_date >= TIMESTAMP '2000-01-01 00:00:00' AND purchase_date < TIMESTAMP '2030-01-01 00:00:00')
GROUP BY ALL"""


def normalized_category(column: str = "category"):
    """Category with edge white space (Unicode-aware) removed, then lower-cased."""
    return F.lower(F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", ""))


def category_label_variants(raw: DataFrame) -> DataFrame:
    """Normalized categories written in two or more raw ways, with the variants and their rows."""
    per_raw = raw.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_raw.groupBy(normalized_category().alias("normalized")).agg(
        F.sort_array(F.collect_list("category")).alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return grouped.where(F.size("variants") >= 2)


CATEGORY_LABEL_VARIANTS_SQL = """
SELECT normalized, list_sort(list(category)) AS variants, CAST(sum(n) AS BIGINT) AS rows FROM (
    SELECT category, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalized, count(*) AS n
    FROM card_txns WHERE category IS NOT NULL GROUP BY category)
GROUP BY normalized HAVING count(*) >= 2"""


def merchant_name_collisions(merchants: DataFrame) -> DataFrame:
    """Names held by two or more merchant ids after deduplication, with the ids."""
    kept = dedup_merchants(merchants).where(F.col("merchant_id").isNotNull() & F.col("merchant_name").isNotNull())
    grouped = kept.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("id_count"), F.sort_array(F.collect_list("merchant_id")).alias("merchant_ids")
    )
    return grouped.where(F.col("id_count") >= 2)


MERCHANT_NAME_COLLISIONS_SQL = """
SELECT merchant_name, count(*) AS id_count, list_sort(list(merchant_id)) AS merchant_ids FROM (
    SELECT merchant_id, min(merchant_name) AS merchant_name FROM merchants
    WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
WHERE merchant_name IS NOT NULL GROUP BY merchant_name HAVING count(*) >= 2"""


def merchant_dimension_conflicts(merchants: DataFrame) -> DataFrame:
    """Non-NULL ids on two or more dimension rows: row count, distinct rows, names, NULL-name flag.

    Whole rows are first collapsed by a grouped count, so exact copies cost one row each.
    """
    cols = merchants.columns
    distinct_rows = merchants.where(F.col("merchant_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("merchant_id").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sort_array(F.collect_set("merchant_name")).alias("names"),
        F.max(F.col("merchant_name").isNull()).alias("has_null_name"),
    )
    return per_id.where(F.col("row_count") >= 2)


MERCHANT_DIMENSION_CONFLICTS_SQL = """
SELECT merchant_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
    list_sort(list(DISTINCT merchant_name) FILTER (WHERE merchant_name IS NOT NULL)) AS names,
    bool_or(merchant_name IS NULL) AS has_null_name
FROM (SELECT *, count(*) AS n FROM merchants WHERE merchant_id IS NOT NULL GROUP BY ALL)
GROUP BY merchant_id HAVING sum(n) >= 2"""

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(column: str):
    """Lower-case ASCII letters only."""
    return F.translate(F.col(column), _ASCII_UPPER, _ASCII_LOWER)


def unmatched_merchant_ids(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Clean-sales merchant ids with no exact dimension id, and whether one matches ignoring ASCII case."""
    per_id = sales.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("purchase_amount").alias("revenue")
    )
    ids = merchants.where(F.col("merchant_id").isNotNull()).select("merchant_id").distinct()
    unmatched = per_id.join(ids, "merchant_id", "left_anti")
    folded = ids.select(ascii_lower("merchant_id").alias("_folded")).distinct().withColumn("_hit", F.lit(True))
    out = unmatched.join(folded, ascii_lower("merchant_id") == F.col("_folded"), "left")
    return out.select("merchant_id", "sales", "revenue", F.coalesce("_hit", F.lit(False)).alias("case_only_match"))


UNMATCHED_MERCHANT_IDS_SQL = with_clean_sales(
    """SELECT s.merchant_id, count(*) AS sales, sum(purchase_amount) AS revenue,
    EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id IS NOT NULL AND
        translate(m.merchant_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(s.merchant_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS case_only_match
FROM clean_sales s
WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = s.merchant_id)
GROUP BY s.merchant_id"""
)
