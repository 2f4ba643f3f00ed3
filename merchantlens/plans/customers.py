"""How card holders spread over merchants and how long they stay."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.functions.time_labels import month_start
from merchantlens.operators.ranking import top_k_per_group
from merchantlens.plans.sales import with_clean_sales
from merchantlens.sources.workspace import written

# Customers of more merchants than this are counted in blocks instead of pair by pair.
MOST_PAIRED_MERCHANTS = 128
PAIRS_PER_TASK = 1_000_000
MERCHANTS_PER_BLOCK = 1024
CUSTOMERS_PER_BLOCK = 4096


def _shared_in_block(rows: pa.Table) -> pa.Table:
    """Customers that merchants of one block share with those of another, from ``(left, merchant, customer)`` rows."""
    left, merchant, customer = (rows.column(name).to_numpy() for name in ("left", "merchant", "customer"))
    customers, column = np.unique(customer, return_inverse=True)
    sides = []
    for side in (left, ~left):
        merchants, row = np.unique(merchant[side], return_inverse=True)
        buys = np.zeros((len(merchants), len(customers)), np.float32)
        buys[row, column[side]] = 1
        sides.append((merchants, buys))
    (one, one_buys), (other, other_buys) = sides
    shared = (one_buys @ other_buys.T).astype(np.int64)
    a, b = np.nonzero(shared)
    return pa.table({"merchant_id": one[a], "partner_id": other[b], "shared": shared[a, b]})


def shared_customers(pairs: DataFrame) -> DataFrame:
    """``(merchant_id, partner_id, shared)`` for each two merchants with a common customer, in both orders.

    ``pairs`` holds each merchant number and customer number once.  Customers of a few merchants emit each two of them once, the
    smaller number first, from tasks with about as many of these as fit in memory.  Frequent customers would emit too many: they
    are dealt to blocks, in which one matrix product counts the shared customers of all merchants, so each pair of merchants leaves
    a block at most once.
    """
    reach = pairs.groupBy("customer").agg(F.count(F.lit(1)).alias("reach"))
    pairs = written(pairs.join(reach, "customer"), "customer-reach")
    frequent = pairs.where(F.col("reach") > MOST_PAIRED_MERCHANTS)
    sizes = frequent.agg(F.count_distinct("merchant"), F.count_distinct("customer")).first()
    blocks, groups = sizes[0] // MERCHANTS_PER_BLOCK + 1, sizes[1] // CUSTOMERS_PER_BLOCK + 1

    few = pairs.where(F.col("reach").between(2, MOST_PAIRED_MERCHANTS))
    emitted = few.agg(F.sum(F.col("reach") - 1)).first()[0] or 0
    few = few.repartition(emitted // (2 * PAIRS_PER_TASK) + 1, "customer").groupBy("customer").agg(F.collect_list("merchant").alias("merchants"))
    few = few.select("merchants", F.explode("merchants").alias("merchant_id"))
    few = few.select("merchant_id", F.explode(F.filter("merchants", lambda m: m > F.col("merchant_id"))).alias("partner_id"), F.lit(1).cast("bigint").alias("shared"))

    block = F.pmod(F.xxhash64("merchant"), F.lit(blocks))
    every = F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")
    duties = F.concat(
        F.transform(every, lambda i: F.struct(F.lit(True).alias("left"), block.alias("one"), i.alias("other"))),
        F.transform(every, lambda i: F.struct(F.lit(False).alias("left"), i.alias("one"), block.alias("other"))),
    )
    dealt = frequent.select("merchant", "customer", F.pmod(F.xxhash64("customer"), F.lit(groups)).alias("group"), F.explode(duties).alias("duty"))
    dealt = dealt.select("merchant", "customer", "group", "duty.left", "duty.one", "duty.other")
    many = dealt.groupBy("group", "one", "other").applyInArrow(_shared_in_block, "merchant_id long, partner_id long, shared long")
    both = few.union(many.where("merchant_id < partner_id")).groupBy("merchant_id", "partner_id").agg(F.sum("shared").alias("shared"))
    orders = F.array(F.struct("merchant_id", "partner_id"), F.struct(F.col("partner_id").alias("merchant_id"), F.col("merchant_id").alias("partner_id")))
    return both.select(F.inline(orders), "shared")


def merchants_sharing_customers(sales: DataFrame, k: int = 5) -> DataFrame:
    """For each merchant name, the ``k`` others that most of its customers also buy from, ties to the smaller name.

    ``share`` is the part of its customers that the two share, ``lift`` that share over the partner's share of all customers.
    Merchants are numbered in the order of their names, so ties are settled by number and only the best partners need their names.
    """
    member = sales.where(F.col("customer_id").isNotNull()).select("merchant", F.xxhash64("customer_id").alias("customer")).distinct()
    member = written(member, "merchant-customers")
    sizes = member.groupBy("merchant").agg(F.count(F.lit(1)).alias("size")).orderBy("merchant")
    sizes = written(sizes.withColumn("merchant_id", F.monotonically_increasing_id()), "merchant-sizes")
    shared = shared_customers(member.join(sizes, "merchant").select(F.col("merchant_id").alias("merchant"), "customer"))
    best = top_k_per_group(shared, ["merchant_id"], [F.desc("shared"), F.asc("partner_id")], k)
    partner = sizes.select(F.col("merchant_id").alias("partner_id"), F.col("merchant").alias("partner"), F.col("size").alias("partner_size"))
    everyone = member.agg(F.count_distinct("customer").alias("n")).scalar()
    share = F.col("shared") / F.col("size")
    return best.join(partner, "partner_id").join(sizes, "merchant_id").select(
        "merchant", "partner", F.col("shared").alias("shared_customers"), share.alias("share"),
        (share / (F.col("partner_size") / everyone)).alias("lift"),
    )


MERCHANTS_SHARING_CUSTOMERS_SQL = with_clean_sales(
    """SELECT merchant, partner, shared AS shared_customers, shared / m.size AS share,
    (shared / m.size) / (p.size / (SELECT count(DISTINCT customer_id) FROM member)) AS lift
FROM (SELECT a.merchant, b.merchant AS partner, count(*) AS shared,
          row_number() OVER (PARTITION BY a.merchant ORDER BY count(*) DESC, b.merchant) AS nth
      FROM member a JOIN member b ON a.customer_id = b.customer_id AND a.merchant <> b.merchant
      GROUP BY a.merchant, b.merchant)
JOIN sizes m USING (merchant) JOIN sizes p ON p.merchant = partner WHERE nth <= 5""",
    """member AS (SELECT DISTINCT merchant, customer_id FROM clean_sales WHERE customer_id IS NOT NULL),
sizes AS (SELECT merchant, count(*) AS size FROM member GROUP BY merchant)""",
)


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Activity and revenue of the customers who first bought in each month, for every month since, up to the last in the data.

    Sales are summed per customer and month first, so what follows is at most one row per customer and calendar month.
    """
    months = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month_start("purchase_date").alias("month"))
    months = months.agg(F.sum("purchase_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = months.withColumn("cohort_month", first).groupBy("cohort_month", "month")
    cells = written(cells.agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")), "cohort-months")

    def months_between(later, earlier):
        return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)

    last = cells.agg(F.max("month").alias("last")).scalar()
    cohorts = cells.where("month = cohort_month").select("cohort_month", F.col("active").alias("cohort_size"))
    grid = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), months_between(last, F.col("cohort_month")))))
    cells = cells.select("cohort_month", months_between(F.col("month"), F.col("cohort_month")).alias("months_since"), "active", "revenue")
    revenue = F.coalesce("revenue", F.lit(0.0))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    active = F.coalesce("active", F.lit(0))
    return grid.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", active.alias("active_customers"), (active / F.col("cohort_size")).alias("retention"),
        revenue.alias("revenue"), (F.sum(revenue).over(so_far) / F.col("cohort_size")).alias("value_to_date"),
    )


CUSTOMER_COHORT_RETENTION_SQL = with_clean_sales(
    """SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size, active_customers, active_customers / cohort_size AS retention, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_to_date
FROM (SELECT c.cohort_month, s.months_since, any_value(cohort_size) AS cohort_size, count(DISTINCT m.customer_id) AS active_customers,
          coalesce(sum(m.purchase_amount), 0.0) AS revenue
      FROM (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1) c
      CROSS JOIN (SELECT unnest(range(0, 1200)) AS months_since) s
      LEFT JOIN (firsts f JOIN bought b USING (customer_id)) m
          ON m.cohort_month = c.cohort_month AND date_diff('month', m.cohort_month, m.month) = s.months_since
      WHERE c.cohort_month + to_months(s.months_since::INTEGER) <= (SELECT max(month) FROM bought) GROUP BY 1, 2)""",
    """bought AS (SELECT customer_id, purchase_amount, date_trunc('month', purchase_date)::DATE AS month
    FROM clean_sales WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY 1)""",
)
