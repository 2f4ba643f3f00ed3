"""The ten business reports over clean sales, and their close relatives.

Every report aggregates first and ranks the aggregated rows, so windows only
ever see one row per group.  Rankings break ties on the remaining grouping
keys.  Merchants are keyed by display name, so ids sharing a name merge;
``top_merchant_ids_by_city_month`` keys by id instead.

Each report has a DuckDB statement of the same result over the raw tables,
named ``<REPORT>_SQL``, which the tests compare with the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.functions.money import (
    DEFAULT_RATE,
    compounded_default_probability,
    is_installment,
    profit_columns,
)
from merchantlens.functions.time_labels import hour_label, hour_of_day, month_label, month_of_year, month_start
from merchantlens.operators.enrich import attach_merchant_name
from merchantlens.operators.ranking import argmax_per_group, global_top_n, top_k_per_group
from merchantlens.plans.sales import with_clean_sales


def revenue_rollup(sales: DataFrame, keys, *, mean: str | None = None) -> DataFrame:
    """Sum of amount, row count and optionally the mean, per ``keys``."""
    aggs = [F.sum("purchase_amount").alias("total_revenue"), F.count(F.lit(1)).alias("total_transactions")]
    if mean:
        aggs.append(F.avg("purchase_amount").alias(mean))
    return sales.groupBy(*keys).agg(*aggs)


# --- top merchants per calendar month and city ------------------------------------------------


def top_merchants_by_city_month(sales: DataFrame, k: int = 5, merchant_key: str = "merchant") -> DataFrame:
    """The ``k`` merchants with the largest purchase total per calendar month and city.

    Sorted by calendar month (not label text), city, total descending, merchant.
    """
    grouped = (
        sales.groupBy(month_start("purchase_date").alias("_month"), "city_id", merchant_key)
        .agg(F.sum("purchase_amount").alias("purchase_total"), F.count(F.lit(1)).alias("no_of_sales"))
    )
    order = [F.col("purchase_total").desc(), F.col(merchant_key).asc_nulls_last()]
    top = top_k_per_group(grouped, ["_month", "city_id"], order, k)
    return top.orderBy("_month", "city_id", F.col("purchase_total").desc(), F.col(merchant_key).asc_nulls_last()).select(
        month_label("_month").alias("month"), "city_id", merchant_key, "purchase_total", "no_of_sales"
    )


TOP_MERCHANTS_BY_CITY_MONTH_SQL = with_clean_sales(
    """SELECT strftime(m, '%b %Y') AS month, city_id, merchant, purchase_total, no_of_sales FROM (
    SELECT *, row_number() OVER (PARTITION BY m, city_id ORDER BY purchase_total DESC, merchant ASC) AS rn
    FROM (SELECT date_trunc('month', purchase_date)::DATE AS m, city_id, merchant,
                 sum(purchase_amount) AS purchase_total, count(*) AS no_of_sales
          FROM clean_sales GROUP BY ALL)) WHERE rn <= 5
ORDER BY m, city_id, purchase_total DESC, merchant"""
)


def top_merchant_ids_by_city_month(sales: DataFrame, merchants: DataFrame, k: int = 5) -> DataFrame:
    """As ``top_merchants_by_city_month`` keyed by merchant id, with the id's display name.

    ``sales`` are accepted rows, with or without names: only the ids that rank among the first ``k`` are looked up in ``merchants``.
    """
    grouped = (
        sales.groupBy(month_start("purchase_date").alias("_month"), "city_id", "merchant_id")
        .agg(F.sum("purchase_amount").alias("purchase_total"), F.count(F.lit(1)).alias("no_of_sales"))
    )
    top = top_k_per_group(grouped, ["_month", "city_id"], [F.col("purchase_total").desc(), F.col("merchant_id").asc()], k)
    top = attach_merchant_name(top, merchants)
    return top.orderBy("_month", "city_id", F.col("purchase_total").desc(), "merchant_id").select(
        month_label("_month").alias("month"), "city_id", "merchant_id", "merchant", "purchase_total", "no_of_sales"
    )


TOP_MERCHANT_IDS_BY_CITY_MONTH_SQL = with_clean_sales(
    """SELECT strftime(m, '%b %Y') AS month, city_id, merchant_id, merchant, purchase_total, no_of_sales FROM (
    SELECT *, row_number() OVER (PARTITION BY m, city_id ORDER BY purchase_total DESC, merchant_id ASC) AS rn
    FROM (SELECT date_trunc('month', purchase_date)::DATE AS m, city_id, merchant_id, min(merchant) AS merchant,
                 sum(purchase_amount) AS purchase_total, count(*) AS no_of_sales
          FROM clean_sales GROUP BY m, city_id, merchant_id)) WHERE rn <= 5
ORDER BY m, city_id, purchase_total DESC, merchant_id"""
)


# --- average sale per merchant and state ------------------------------------------------------


def avg_sale_by_merchant_state(sales: DataFrame) -> DataFrame:
    """Mean amount for every (merchant, state), largest first, then merchant and state."""
    out = sales.groupBy("merchant", "state_id").agg(F.avg("purchase_amount").alias("average_amount"))
    return out.orderBy(F.col("average_amount").desc(), F.col("merchant").asc(), F.col("state_id").asc())


AVG_SALE_BY_MERCHANT_STATE_SQL = with_clean_sales(
    """SELECT merchant, state_id, avg(purchase_amount) AS average_amount
FROM clean_sales GROUP BY merchant, state_id
ORDER BY average_amount DESC, merchant, state_id"""
)


# --- peak hours per category ------------------------------------------------------------------


def category_hour_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and sale count per (category, hour of day)."""
    return revenue_rollup(sales.withColumn("hour", hour_of_day("purchase_date")), ["category", "hour"])


def peak_hours_by_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hours with the largest revenue per category, as four-digit labels."""
    grid = category_hour_revenue(sales)
    top = top_k_per_group(grid, ["category"], [F.col("total_revenue").desc(), F.col("hour").asc()], k)
    labelled = top.select("category", hour_label("hour").alias("hour"))
    return labelled.orderBy("category", "hour")


PEAK_HOURS_BY_CATEGORY_SQL = with_clean_sales(
    """SELECT category, lpad(CAST(hour * 100 AS VARCHAR), 4, '0') AS hour FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY rev DESC, hour ASC) AS rn
    FROM (SELECT category, CAST(hour(purchase_date) AS INTEGER) AS hour, sum(purchase_amount) AS rev
          FROM clean_sales GROUP BY ALL)) WHERE rn <= 3
ORDER BY category, hour"""
)


def category_hour_revenue_matrix(sales: DataFrame) -> DataFrame:
    """Every (category, hour) with revenue, count and the hour's rank inside its category.

    Rank 1 is the largest revenue, ties to the smaller hour.  The window sees at most 24 rows per category.
    """
    grid = category_hour_revenue(sales)
    ranked = top_k_per_group(grid, ["category"], [F.col("total_revenue").desc(), F.col("hour").asc()], 24, "rank_in_category")
    return ranked.select("category", "hour", "total_revenue", "total_transactions", F.col("rank_in_category").cast("int"))


CATEGORY_HOUR_REVENUE_MATRIX_SQL = with_clean_sales(
    """SELECT category, hour, total_revenue, total_transactions,
    CAST(row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, hour ASC) AS INTEGER) AS rank_in_category
FROM (SELECT category, CAST(hour(purchase_date) AS INTEGER) AS hour, sum(purchase_amount) AS total_revenue,
             count(*) AS total_transactions FROM clean_sales GROUP BY ALL)"""
)


# --- merchants and their primary city ---------------------------------------------------------


def merchant_city_counts(sales: DataFrame) -> DataFrame:
    """Sale count per (merchant, city)."""
    return sales.groupBy("merchant", "city_id").agg(F.count(F.lit(1)).alias("city_transactions"))


def primary_city(sales: DataFrame) -> DataFrame:
    """Per merchant, the city with the most sales (ties to the smaller id) and that count."""
    return argmax_per_group(merchant_city_counts(sales), ["merchant"], "city_transactions", "city_id")


PRIMARY_CITY_SQL = with_clean_sales(
    """SELECT merchant, city_id, city_transactions FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant ORDER BY city_transactions DESC, city_id ASC) AS rn
    FROM (SELECT merchant, city_id, count(*) AS city_transactions FROM clean_sales GROUP BY ALL)) WHERE rn = 1"""
)


def merchant_city_totals(sales: DataFrame) -> DataFrame:
    """Every merchant's primary city with its sale count over all cities.

    Both come from one aggregate of the per-city counts: no second scan and no join.
    """
    counts = merchant_city_counts(sales)
    best = F.min(F.struct((-F.col("city_transactions")).alias("neg"), F.col("city_id").isNull().alias("cnull"), F.col("city_id").alias("city_id")))
    out = counts.groupBy("merchant").agg(best.alias("_best"), F.sum("city_transactions").alias("total_transactions"))
    return out.select("merchant", F.col("_best.city_id").alias("city_id"), F.col("total_transactions").cast("bigint"))


MERCHANT_CITY_TOTALS_SQL = with_clean_sales(
    """SELECT p.merchant, p.city_id, t.total_transactions FROM (
    SELECT merchant, city_id FROM (
        SELECT *, row_number() OVER (PARTITION BY merchant ORDER BY n DESC, city_id ASC) AS rn
        FROM (SELECT merchant, city_id, count(*) AS n FROM clean_sales GROUP BY ALL)) WHERE rn = 1) p
JOIN (SELECT merchant, count(*) AS total_transactions FROM clean_sales GROUP BY merchant) t USING (merchant)"""
)


def popular_merchants(sales: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` merchants by sale count, each with its primary city; ties to the smaller name."""
    totals = merchant_city_totals(sales)
    return global_top_n(totals, [F.col("total_transactions").desc(), F.col("merchant").asc()], top_n).select(
        "merchant", "city_id", "total_transactions"
    )


POPULAR_MERCHANTS_SQL = MERCHANT_CITY_TOTALS_SQL + "\nORDER BY total_transactions DESC, merchant LIMIT 20"


# --- categories -------------------------------------------------------------------------------


def top_categories_by_city(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent categories per city, ties to the smaller category."""
    counts = sales.groupBy("city_id", "category").agg(F.count(F.lit(1)).alias("category_count"))
    return top_k_per_group(counts, ["city_id"], [F.col("category_count").desc(), F.col("category").asc()], k)


TOP_CATEGORIES_BY_CITY_SQL = with_clean_sales(
    """SELECT city_id, category, category_count FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY category_count DESC, category ASC) AS rn
    FROM (SELECT city_id, category, count(*) AS category_count FROM clean_sales GROUP BY ALL)) WHERE rn <= 3"""
)


def top_cities_by_revenue(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with the most revenue, with sale count and mean ticket."""
    per_city = revenue_rollup(sales, ["city_id"], mean="avg_ticket")
    return global_top_n(per_city, [F.col("total_revenue").desc(), F.col("city_id").asc()], n)


TOP_CITIES_BY_REVENUE_SQL = with_clean_sales(
    """SELECT city_id, sum(purchase_amount) AS total_revenue, count(*) AS total_transactions,
    avg(purchase_amount) AS avg_ticket
FROM clean_sales GROUP BY city_id ORDER BY total_revenue DESC, city_id LIMIT 10"""
)


def top_categories_by_revenue(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most revenue; the filler category competes like any other."""
    per_cat = revenue_rollup(sales, ["category"])
    return global_top_n(per_cat, [F.col("total_revenue").desc(), F.col("category").asc()], n)


TOP_CATEGORIES_BY_REVENUE_SQL = with_clean_sales(
    """SELECT category, sum(purchase_amount) AS total_revenue, count(*) AS total_transactions
FROM clean_sales GROUP BY category ORDER BY total_revenue DESC, category LIMIT 10"""
)


# --- seasonality and daily profile ------------------------------------------------------------


def revenue_by_month_of_year(sales: DataFrame) -> DataFrame:
    """Revenue and sale count per calendar month 1-12, all years pooled; empty months absent."""
    out = revenue_rollup(sales.withColumn("month_num", month_of_year("purchase_date")), ["month_num"])
    return out.orderBy("month_num")


REVENUE_BY_MONTH_OF_YEAR_SQL = with_clean_sales(
    """SELECT CAST(month(purchase_date) AS INTEGER) AS month_num, sum(purchase_amount) AS total_revenue,
    count(*) AS total_transactions FROM clean_sales GROUP BY ALL ORDER BY month_num"""
)


def revenue_by_hour_of_day(sales: DataFrame) -> DataFrame:
    """Revenue and sale count per hour 0-23; empty hours absent."""
    out = revenue_rollup(sales.withColumn("hour", hour_of_day("purchase_date")), ["hour"])
    return out.orderBy("hour")


REVENUE_BY_HOUR_OF_DAY_SQL = with_clean_sales(
    """SELECT CAST(hour(purchase_date) AS INTEGER) AS hour, sum(purchase_amount) AS total_revenue,
    count(*) AS total_transactions FROM clean_sales GROUP BY ALL ORDER BY hour"""
)


def revenue_rollup_city_category_month(sales: DataFrame) -> DataFrame:
    """Revenue and counts at four levels in one pass with grouping sets.

    Levels: city-category-month, city-month, city and overall; ungrouped columns are NULL.
    Each input row is expanded once per level before the partial aggregate.
    """
    base = sales.select("city_id", "category", month_start("purchase_date").alias("month"), "purchase_amount")
    grouped = base.groupingSets(
        [["city_id", "category", "month"], ["city_id", "month"], ["city_id"], []],
        "city_id",
        "category",
        "month",
    ).agg(
        F.sum("purchase_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("city_category_month"))
        .when(F.col("_gid") == 2, F.lit("city_month"))
        .when(F.col("_gid") == 3, F.lit("city"))
        .otherwise(F.lit("all"))
    )
    return grouped.select(level.alias("level"), "city_id", "category", "month", "total_revenue", "total_transactions")


REVENUE_ROLLUP_CITY_CATEGORY_MONTH_SQL = with_clean_sales(
    """SELECT 'city_category_month' AS level, city_id, category, month, sum(a) AS total_revenue, count(*) AS total_transactions
FROM (SELECT city_id, category, date_trunc('month', purchase_date)::DATE AS month, purchase_amount AS a FROM clean_sales) GROUP BY city_id, category, month
UNION ALL
SELECT 'city_month', city_id, NULL, month, sum(a), count(*)
FROM (SELECT city_id, date_trunc('month', purchase_date)::DATE AS month, purchase_amount AS a FROM clean_sales) GROUP BY city_id, month
UNION ALL
SELECT 'city', city_id, NULL, NULL, sum(purchase_amount), count(*) FROM clean_sales GROUP BY city_id
UNION ALL
SELECT 'all', NULL, NULL, NULL, sum(purchase_amount), count(*) FROM clean_sales"""
)


# --- installment plans ------------------------------------------------------------------------


def installment_profitability(sales: DataFrame, group_by=("installments",)) -> DataFrame:
    """Expected profit per installment count under the flat default rate; NULL sorts first."""
    per_plan = revenue_rollup(sales, list(group_by), mean="avg_amount")
    flag = is_installment("installments")
    out = per_plan.select(
        *group_by, "total_revenue", "total_transactions", "avg_amount", flag.alias("is_installment"),
        *profit_columns("total_revenue", flag),
    )
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in group_by])


_PROFIT_SQL = """CASE WHEN coalesce(installments > 1, false)
        THEN total_revenue * (1 - 0.229e0) + total_revenue * 0.229e0 * 0.5e0 ELSE total_revenue END"""

INSTALLMENT_PROFITABILITY_SQL = with_clean_sales(
    f"""SELECT installments, total_revenue, total_transactions, avg_amount, is_installment,
    revenue_collected, cost_of_goods, revenue_collected - cost_of_goods AS net_profit,
    CASE WHEN total_revenue > 0 THEN (revenue_collected - cost_of_goods) / total_revenue ELSE 0.0e0 END AS profit_margin
FROM (SELECT *, coalesce(installments > 1, false) AS is_installment, {_PROFIT_SQL} AS revenue_collected,
          total_revenue * (1 - 0.25e0) AS cost_of_goods
      FROM (SELECT installments, sum(purchase_amount) AS total_revenue, count(*) AS total_transactions,
                   avg(purchase_amount) AS avg_amount FROM clean_sales GROUP BY installments))
ORDER BY installments NULLS FIRST"""
)


def installment_profitability_by_category(sales: DataFrame) -> DataFrame:
    """The flat-default model per (category, installments)."""
    return installment_profitability(sales, ("category", "installments"))


INSTALLMENT_PROFITABILITY_BY_CATEGORY_SQL = with_clean_sales(
    f"""SELECT category, installments, total_revenue, total_transactions, avg_amount, is_installment,
    revenue_collected, cost_of_goods, revenue_collected - cost_of_goods AS net_profit,
    CASE WHEN total_revenue > 0 THEN (revenue_collected - cost_of_goods) / total_revenue ELSE 0.0e0 END AS profit_margin
FROM (SELECT *, coalesce(installments > 1, false) AS is_installment, {_PROFIT_SQL} AS revenue_collected,
          total_revenue * (1 - 0.25e0) AS cost_of_goods
      FROM (SELECT category, installments, sum(purchase_amount) AS total_revenue, count(*) AS total_transactions,
                   avg(purchase_amount) AS avg_amount FROM clean_sales GROUP BY category, installments))"""
)


def compounded_default_profitability(sales: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """The profit model with the monthly default rate compounded over the plan length."""
    per_plan = revenue_rollup(sales, ["installments"], mean="avg_amount")
    flag = is_installment("installments")
    prob = compounded_default_probability("installments", rate)
    with_p = per_plan.select("*", flag.alias("is_installment"), prob.alias("default_probability"))
    out = with_p.select(
        "installments", "total_revenue", "total_transactions", "avg_amount", "is_installment", "default_probability",
        *profit_columns("total_revenue", "is_installment", "default_probability"),
    )
    return out.orderBy(F.col("installments").asc_nulls_first())


COMPOUNDED_DEFAULT_PROFITABILITY_SQL = with_clean_sales(
    """SELECT installments, total_revenue, total_transactions, avg_amount, is_installment, default_probability,
    revenue_collected, cost_of_goods, revenue_collected - cost_of_goods AS net_profit,
    CASE WHEN total_revenue > 0 THEN (revenue_collected - cost_of_goods) / total_revenue ELSE 0.0e0 END AS profit_margin
FROM (SELECT *,
          CASE WHEN is_installment THEN total_revenue * (1 - default_probability)
               + total_revenue * default_probability * 0.5e0 ELSE total_revenue END AS revenue_collected,
          total_revenue * (1 - 0.25e0) AS cost_of_goods
      FROM (SELECT *, coalesce(installments > 1, false) AS is_installment,
                CASE WHEN coalesce(installments > 1, false) THEN 1 - pow(1 - 0.229e0, installments) ELSE 0.0e0 END
                    AS default_probability
            FROM (SELECT installments, sum(purchase_amount) AS total_revenue, count(*) AS total_transactions,
                         avg(purchase_amount) AS avg_amount FROM clean_sales GROUP BY installments)))
ORDER BY installments NULLS FIRST"""
)


def installment_cashflow_schedule(sales: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Month-by-month expected collections of each plan length ``N > 1``.

    A plan still paying defaults each month with probability ``rate``, else pays ``R / N``.
    Months are generated from the plan length of the aggregated row, so the
    expansion is ``N`` rows per plan length, never per sale.
    """
    plans = sales.where(F.col("installments") > 1).groupBy("installments").agg(F.sum("purchase_amount").alias("_r"))
    months = plans.select("installments", "_r", F.explode(F.sequence(F.lit(1), F.col("installments"))).alias("month_k"))
    survival = F.pow(F.lit(1.0 - rate), F.col("month_k").cast("double"))
    payment = F.col("_r") / F.col("installments") * survival
    # Closed form of the running sum of a geometric series: (R/N) * q * (1 - q^k) / (1 - q).
    q = F.lit(1.0 - rate)
    cumulative = F.col("_r") / F.col("installments") * q * (F.lit(1.0) - survival) / (F.lit(1.0) - q)
    return months.select(
        F.col("installments").cast("int"), F.col("month_k").cast("int"), survival.alias("survival"),
        payment.alias("expected_payment"), cumulative.alias("cumulative_collected"),
    ).orderBy("installments", "month_k")


INSTALLMENT_CASHFLOW_SCHEDULE_SQL = with_clean_sales(
    """SELECT installments, month_k, pow(1 - 0.229e0, month_k) AS survival,
    r / installments * pow(1 - 0.229e0, month_k) AS expected_payment,
    sum(r / installments * pow(1 - 0.229e0, month_k)) OVER (PARTITION BY installments ORDER BY month_k) AS cumulative_collected
FROM (SELECT installments, sum(purchase_amount) AS r FROM clean_sales WHERE installments > 1 GROUP BY installments),
     generate_series(1, installments) AS g(month_k)
ORDER BY installments, month_k"""
)
