"""Merchant profiles and approximate reach over clean sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.functions.time_labels import month_start
from merchantlens.operators.ranking import argmax_per_group
from merchantlens.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from merchantlens.operators.robust_stats import median_and_mad
from merchantlens.plans.sales import with_clean_sales
from merchantlens.sources.workspace import written


def merchant_scorecard(sales: DataFrame) -> DataFrame:
    """One row per merchant: revenue, reach, timing, main category and installment share.

    Sales are first reduced to one row per (merchant, city, state, category), which is written once;
    every per-merchant figure is an aggregate of that much smaller table, and
    the pieces join on ``merchant`` with one row per side.
    """
    cell = sales.groupBy("merchant", "city_id", "state_id", "category").agg(
        F.sum("purchase_amount").alias("rev"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("installments") > 1, F.lit(False))).alias("inst"),
        F.min("purchase_date").alias("first_sale"),
        F.max("purchase_date").alias("last_sale"),
    )
    cell = written(cell, "merchant_cells")
    base = cell.groupBy("merchant").agg(
        F.sum("rev").alias("total_revenue"),
        F.sum("n").cast("bigint").alias("total_transactions"),
        F.sum("inst").alias("_inst"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
    cities = cell.groupBy("merchant", "city_id").agg(F.sum("n").alias("n"))
    primary = argmax_per_group(cities, ["merchant"], "n", "city_id").select("merchant", F.col("city_id").alias("primary_city_id"))
    n_cities = cities.groupBy("merchant").agg(F.count(F.lit(1)).alias("n_cities"))
    n_states = cell.groupBy("merchant", "state_id").agg(F.lit(1).alias("_one")).groupBy("merchant").agg(F.count(F.lit(1)).alias("n_states"))
    cats = cell.groupBy("merchant", "category").agg(F.sum("n").alias("n"))
    top_cat = argmax_per_group(cats, ["merchant"], "n", "category").select("merchant", F.col("category").alias("top_category"))
    out = base.join(primary, "merchant").join(n_cities, "merchant").join(n_states, "merchant").join(top_cat, "merchant")
    return out.select(
        "merchant",
        "total_revenue",
        "total_transactions",
        (F.col("total_revenue") / F.col("total_transactions")).alias("avg_amount"),
        "primary_city_id",
        F.col("n_cities").cast("bigint"),
        F.col("n_states").cast("bigint"),
        "first_sale",
        "last_sale",
        "top_category",
        (F.col("_inst") / F.col("total_transactions")).alias("installment_share"),
    )


MERCHANT_SCORECARD_SQL = with_clean_sales(
    """SELECT b.merchant, total_revenue, total_transactions, avg_amount, p.city_id AS primary_city_id, n_cities, n_states,
    first_sale, last_sale, c.category AS top_category, installment_share
FROM (SELECT merchant, sum(purchase_amount) AS total_revenue, count(*) AS total_transactions,
             sum(purchase_amount) / count(*) AS avg_amount,
             count(DISTINCT city_id) AS n_cities, count(DISTINCT state_id) AS n_states,
             min(purchase_date) AS first_sale, max(purchase_date) AS last_sale,
             count_if(coalesce(installments > 1, false)) / count(*) AS installment_share
      FROM clean_sales GROUP BY merchant) b
JOIN (SELECT merchant, city_id FROM (SELECT merchant, city_id,
        row_number() OVER (PARTITION BY merchant ORDER BY count(*) DESC, city_id) AS rn
      FROM clean_sales GROUP BY merchant, city_id) WHERE rn = 1) p ON p.merchant = b.merchant
JOIN (SELECT merchant, category FROM (SELECT merchant, category,
        row_number() OVER (PARTITION BY merchant ORDER BY count(*) DESC, category) AS rn
      FROM clean_sales GROUP BY merchant, category) WHERE rn = 1) c ON c.merchant = b.merchant"""
)


def approx_distinct_customers_by_merchant(sales: DataFrame) -> DataFrame:
    """Estimated distinct card holders per merchant."""
    return approx_distinct(sales, ["merchant"], "customer_id", "est_customers")


APPROX_DISTINCT_CUSTOMERS_BY_MERCHANT_SQL = with_clean_sales(
    "SELECT merchant, count(DISTINCT customer_id) AS est_customers FROM clean_sales GROUP BY merchant"
)


def approx_distinct_customers_by_city_month(sales: DataFrame) -> DataFrame:
    """Estimated distinct card holders per city and calendar month."""
    keyed = sales.withColumn("month", month_start("purchase_date"))
    return approx_distinct(keyed, ["city_id", "month"], "customer_id", "est_customers")


APPROX_DISTINCT_CUSTOMERS_BY_CITY_MONTH_SQL = with_clean_sales(
    """SELECT city_id, date_trunc('month', purchase_date)::DATE AS month, count(DISTINCT customer_id) AS est_customers
FROM clean_sales GROUP BY ALL"""
)


def approx_amount_quantiles_by_category(sales: DataFrame) -> DataFrame:
    """Row count and approximate median, 90th and 99th percentile of the amount per category."""
    return approx_quantiles(sales, ["category"], "purchase_amount")


def approx_heavy_hitter_merchants(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``min_share`` of clean sales rows, with their counts."""
    return heavy_hitters(sales, "merchant", min_share)


APPROX_HEAVY_HITTER_MERCHANTS_SQL = with_clean_sales(
    """SELECT merchant, count(*) AS est_count FROM clean_sales GROUP BY merchant
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean_sales)"""
)


def statistical_amount_outliers(sales: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Clean sales whose amount lies more than ``threshold`` median absolute deviations from its category's median."""
    sales = written(sales, "clean_sales")
    stats = median_and_mad(sales, "category", "purchase_amount")
    scored = sales.join(stats, "category").withColumn("_dist", F.abs(F.col("purchase_amount") - F.col("median")))
    flagged = scored.where((F.col("mad") > 0) & (F.col("_dist") > F.lit(threshold) * F.col("mad")))
    return flagged.select(
        "customer_id", "merchant_id", "purchase_date", "purchase_amount", "installments", "city_id", "category",
        "median", "mad", (F.col("_dist") / F.col("mad")).alias("score"),
    )


STATISTICAL_AMOUNT_OUTLIERS_SQL = with_clean_sales(
    """SELECT customer_id, merchant_id, purchase_date, purchase_amount, installments, city_id, s.category,
    median, mad, abs(purchase_amount - median) / mad AS score
FROM clean_sales s JOIN stats USING (category)
WHERE mad > 0 AND abs(purchase_amount - median) > 10 * mad""",
    """med AS (SELECT category, median(purchase_amount) AS median FROM clean_sales GROUP BY category),
stats AS (SELECT m.category, m.median, median(abs(s.purchase_amount - m.median)) AS mad
          FROM clean_sales s JOIN med m USING (category) GROUP BY m.category, m.median)""",
)
