"""Signs of card misuse: attempts with one card in several states within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.functions.time_labels import hour_start
from merchantlens.plans.sales import CLASSIFIED_SQL
from merchantlens.schemas import BUSINESS_KEY

UNKNOWN_PLACE = -1


def card_travel_alerts(classified: DataFrame) -> DataFrame:
    """Attempts with another attempt by the same card, in another state, at the same time or up to 60 minutes before.

    ``recent_attempts`` counts the others of that hour in any state, ``states`` the distinct states among all of them.

    Attempts are first counted per card, moment and state.  A count enters a running total at its
    moment and leaves it an hour later; a state leaves when it is seen again or an hour has passed.  Totals run within
    a card and hour, which also gets the hour before, so a busy card spreads over many tasks and every row is read once.
    All windows share the shuffle by card and hour, and hours in which a card stays in one state are dropped first.
    """
    known = F.col("customer_id").isNotNull() & (F.col("state_id") != UNKNOWN_PLACE)
    attempts = classified.where(F.col("status").isin("clean", "denied") & known)
    moment = ["customer_id", "purchase_date", "state_id"]
    counted = attempts.groupBy(*moment).agg(F.count(F.lit(1)).alias("attempts"))
    own_hour = hour_start("purchase_date")
    hours = F.array(own_hour, own_hour + F.expr("INTERVAL 1 HOUR"))
    counted = counted.withColumn("hour", F.explode(hours))
    card_hour = Window.partitionBy("customer_id", "hour")
    counted = counted.withColumns({"lowest": F.min("state_id").over(card_hour), "highest": F.max("state_id").over(card_hour)})
    counted = counted.where("lowest != highest").drop("lowest", "highest")

    same_state = Window.partitionBy("customer_id", "hour", "state_id").orderBy("purchase_date")
    over = F.col("purchase_date") + F.expr("INTERVAL '60:00.000001' MINUTE TO SECOND")
    seen_again = F.lead("purchase_date").over(same_state)
    counted = counted.withColumns({"over": over, "state_over": F.least(seen_again, over)})
    zero = F.lit(0).cast("bigint")

    def event(at: str, attempts, states: int):
        return F.struct(F.col(at).alias("at"), attempts.alias("attempts"), F.lit(states).alias("states"))

    events = F.array(event("purchase_date", F.col("attempts"), 1), event("over", -F.col("attempts"), 0), event("state_over", zero, -1))
    events = counted.select("customer_id", "hour", "purchase_date", "state_id", F.explode(events).alias("event"))
    until_now = Window.partitionBy("customer_id", "hour").orderBy("event.at").rangeBetween(Window.unboundedPreceding, 0)
    running = events.withColumns({"near": F.sum("event.attempts").over(until_now), "states": F.sum("event.states").over(until_now)})
    alerts = running.where((F.col("event.states") == 1) & (hour_start("purchase_date") == F.col("hour")) & (F.col("states") > 1))
    alerts = alerts.select(*moment, (F.col("near") - 1).alias("recent_attempts"), F.col("states").cast("bigint").alias("states"))
    return attempts.join(alerts, moment).select(
        *BUSINESS_KEY, "state_id", (F.col("status") == "clean").alias("approved"), "recent_attempts", "states"
    )


CARD_TRAVEL_ALERTS_SQL = "WITH " + CLASSIFIED_SQL + """,
attempts AS (
    SELECT *, row_number() OVER () AS attempt FROM classified
    WHERE status IN ('clean', 'denied') AND customer_id IS NOT NULL AND state_id <> -1
)
SELECT a.customer_id, a.merchant_id, a.purchase_date, a.purchase_amount, a.installments, a.city_id, a.state_id,
    a.status = 'clean' AS approved, count(*) - 1 AS recent_attempts, count(DISTINCT b.state_id) AS states
FROM attempts a JOIN attempts b ON a.customer_id = b.customer_id
    AND b.purchase_date BETWEEN a.purchase_date - INTERVAL 60 MINUTE AND a.purchase_date
GROUP BY a.attempt, a.customer_id, a.merchant_id, a.purchase_date, a.purchase_amount, a.installments, a.city_id, a.state_id, a.status
HAVING count(DISTINCT b.state_id) > 1"""
