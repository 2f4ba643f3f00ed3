"""Tables for merchants and planners: monthly statements and how categories depend on the city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.functions.time_labels import month_start
from merchantlens.plans.sales import with_clean_sales


def merchant_monthly_statements(sales: DataFrame) -> DataFrame:
    """What each merchant id sold, by the month in which the sales reached the log, with those of earlier months as late.

    ``amount_to_date`` adds up all statements so far; it runs over one row per merchant and month.
    """
    late = month_start("purchase_date") < month_start("ingested_at")
    months = sales.groupBy("merchant_id", month_start("ingested_at").alias("statement_month")).agg(
        F.min("merchant").alias("merchant"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("purchase_amount").alias("amount"),
        F.count_if(late).alias("late_sales"),
        F.sum(F.when(late, F.col("purchase_amount")).otherwise(0.0)).alias("late_amount"),
    )
    so_far = Window.partitionBy("merchant_id").orderBy("statement_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("amount_to_date", F.sum("amount").over(so_far))


def write_statements(statements: DataFrame, path: str) -> None:
    """Write the statements by month; all earlier statements under ``path`` are replaced, also months that are gone."""
    by_month = statements.repartition("statement_month", F.pmod(F.xxhash64("merchant_id"), F.lit(8)))
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("statement_month").parquet(path)


MERCHANT_MONTHLY_STATEMENTS_SQL = with_clean_sales(
    """SELECT merchant_id, statement_month, merchant, sales, amount, late_sales, late_amount,
    sum(amount) OVER (PARTITION BY merchant_id ORDER BY statement_month) AS amount_to_date
FROM (SELECT merchant_id, date_trunc('month', ingested_at)::DATE AS statement_month, min(merchant) AS merchant, count(*) AS sales,
          sum(purchase_amount) AS amount, count(*) FILTER (date_trunc('month', purchase_date) < date_trunc('month', ingested_at)) AS late_sales,
          coalesce(sum(purchase_amount) FILTER (date_trunc('month', purchase_date) < date_trunc('month', ingested_at)), 0.0) AS late_amount
      FROM clean_sales GROUP BY 1, 2)"""
)


def city_category_association(sales: DataFrame) -> DataFrame:
    """Observed and expected sales of every category in every city, pairs without a sale included, and Cramer's V.

    Cells with sales come from one aggregate.  Each city's total then meets the list of category totals, so the
    table is as large as its contract asks and no larger step precedes it.
    """
    cells = sales.groupBy("city_id", "category").agg(F.count(F.lit(1)).alias("observed"))
    cities = cells.groupBy("city_id").agg(F.sum("observed").alias("in_city"))
    totals = cells.groupBy("category").agg(F.sum("observed").alias("in_category"))
    listed = totals.agg(F.collect_list(F.struct("category", "in_category")).alias("all")).scalar()
    grid = cities.select("city_id", "in_city", F.explode(listed).alias("other")).select("city_id", "in_city", "other.category", "other.in_category")
    n = cells.agg(F.sum("observed").alias("n")).scalar()
    observed = F.coalesce("observed", F.lit(0))
    expected = F.col("in_city") * F.col("in_category") / n
    on = (F.col("c.city_id").eqNullSafe(F.col("g.city_id"))) & (F.col("c.category") == F.col("g.category"))
    table = grid.alias("g").join(cells.alias("c"), on, "left").select("g.city_id", "g.category", observed.alias("observed"), expected.alias("expected"))
    table = table.withColumn("residual", (F.col("observed") - F.col("expected")) / F.sqrt("expected"))
    # Over all pairs, the squared residuals add up to N * (sum of observed squared over both totals - 1).
    with_totals = cells.join(cities, "city_id").join(totals, "category")
    spread = with_totals.agg(F.sum(F.col("observed") / F.col("in_city") * F.col("observed") / F.col("in_category")).alias("s")).scalar()
    smaller = F.least(cities.agg(F.count(F.lit(1)).alias("n")).scalar(), totals.agg(F.count(F.lit(1)).alias("n")).scalar())
    strength = F.when(smaller > 1, F.sqrt(F.greatest(spread - 1, F.lit(0.0)) / (smaller - 1)))
    return table.select(
        "city_id", "category", "observed", "expected", (F.col("observed") / F.col("expected")).alias("lift"), "residual", strength.alias("cramers_v")
    )


CITY_CATEGORY_ASSOCIATION_SQL = with_clean_sales(
    """SELECT city_id, category, observed, expected, observed / expected AS lift, (observed - expected) / sqrt(expected) AS residual,
    CASE WHEN least(count(DISTINCT city_id) OVER (), count(DISTINCT category) OVER ()) > 1 THEN
        sqrt(sum((observed - expected) ^ 2 / expected) OVER ()
             / (sum(observed) OVER () * (least(count(DISTINCT city_id) OVER (), count(DISTINCT category) OVER ()) - 1))) END AS cramers_v
FROM (SELECT a.city_id, b.category, count(s.city_id) AS observed, any_value(a.n) * any_value(b.n) / (SELECT count(*) FROM clean_sales) AS expected
      FROM (SELECT city_id, count(*) AS n FROM clean_sales GROUP BY 1) a
      CROSS JOIN (SELECT category, count(*) AS n FROM clean_sales GROUP BY 1) b
      LEFT JOIN clean_sales s ON s.city_id = a.city_id AND s.category = b.category GROUP BY 1, 2)"""
)
