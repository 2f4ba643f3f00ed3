"""Monthly sales per product category: a seasonal forecast that allows for sales not yet ingested.

The model has three parts, each small and stored as a table:

* how many of a month's sales are known after so many months, learned from months that have fully arrived;
* the expected total of every calendar month: its totals of the last years, raised to the coming year by the yearly growth;
* every category's share of the last year's sales.

Categories are too small to have seasons of their own, so they share those of the total.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.functions.time_labels import month_start
from merchantlens.sources.workspace import written

# Months after which practically all sales of a month have reached the log.
SETTLED_AFTER = 14
YEARS = 3


def _month_number(date):
    return F.year(date) * 12 + F.month(date)


def fit_category_model(sales: DataFrame, known_before: datetime.date) -> DataFrame:
    """One row per category known before the date and calendar month: ``category``, ``month_of_year``, ``expected`` sales.

    ``expected`` is the forecast for the twelve months from ``known_before`` on, which must be the first of a month.  Only sales made and ingested before it count.
    """
    cut = F.lit(known_before).cast("timestamp_ntz")
    now = known_before.year * 12 + known_before.month
    known = sales.where((F.col("purchase_date") < cut) & (F.col("ingested_at") < cut))
    bought, logged = _month_number("purchase_date"), _month_number("ingested_at")
    known = known.groupBy("category", (now - bought).alias("age"), F.greatest(logged - bought, F.lit(0)).alias("delay"))
    known = written(known.agg(F.count(F.lit(1)).alias("sales")), "category-months")

    # The share known after each delay; at most one row per month of the settling time.
    settled = known.where(F.col("age").between(SETTLED_AFTER, 12 * YEARS)).groupBy("delay").agg(F.sum("sales").alias("sales")).where(F.col("delay") <= SETTLED_AFTER)
    delays = {row.delay: row.sales for row in settled.collect()}
    everything = sum(delays.values())
    arrived = [sum(n for d, n in delays.items() if d < age) / everything if everything else 1.0 for age in range(1, SETTLED_AFTER + 1)]
    part = F.coalesce(F.try_element_at(F.array(*[F.lit(max(a, 0.1)) for a in arrived]), F.col("age")), F.lit(1.0))
    full = known.groupBy("category", "age").agg(F.sum("sales").alias("sales")).withColumn("sales", F.col("sales") / part)

    # The totals of the last years' months, at most 36 rows.
    totals = {row.age: row.sales for row in full.where(F.col("age") <= 12 * YEARS).groupBy("age").agg(F.sum("sales").alias("sales")).collect()}
    years = [sum(totals.get(age, 0.0) for age in range(12 * y + 1, 12 * y + 13)) for y in range(YEARS)]
    growth = years[0] / years[1] if years[1] and all(totals.get(age) for age in range(1, 25)) else 1.0
    seasons = []
    for ahead in range(12):
        past = [totals[12 * y - ahead] * growth**y for y in range(1, YEARS) if totals.get(12 * y - ahead)]
        seasons.append(((known_before.month - 1 + ahead) % 12 + 1, sum(past) / len(past) if past else years[0] / 12))

    last_year = F.sum(F.when(F.col("age") <= 12, F.col("sales")).otherwise(0.0))
    shares = full.groupBy("category").agg(last_year.alias("sales"))
    share = F.col("sales") / max(years[0], 1.0)
    season = F.explode(F.array(*[F.struct(F.lit(m).alias("month_of_year"), F.lit(float(t)).alias("total")) for m, t in seasons])).alias("season")
    return shares.select("category", share.alias("share"), season).select(
        "category", "season.month_of_year", (F.col("share") * F.col("season.total")).alias("expected")
    )


def category_sales_forecast(sales: DataFrame, model: DataFrame, first: datetime.date, months: int = 6) -> DataFrame:
    """The model's forecast for ``months`` months from ``first`` on, beside the number of sales made in them."""
    span = F.sequence(F.lit(first), F.add_months(F.lit(first), months - 1), F.expr("INTERVAL 1 MONTH"))
    ahead = model.select("category").distinct().select("category", F.explode(span).alias("month"))
    made = sales.groupBy("category", month_start("purchase_date").alias("month")).agg(F.count(F.lit(1)).alias("actual"))
    rows = ahead.withColumn("month_of_year", F.month("month")).join(model, ["category", "month_of_year"]).join(made, ["category", "month"], "left")
    return rows.select("category", "month", F.col("expected").alias("forecast_sales"), F.coalesce("actual", F.lit(0)).alias("actual_sales"))
