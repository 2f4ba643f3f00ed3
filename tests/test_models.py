"""Held-out quality of the denial model and the sketch error bounds over the real tables."""

from __future__ import annotations

import duckdb
import numpy as np
from pyspark.sql import functions as F

from merchantlens.plans import jobs, risk
from merchantlens.plans.profiles import APPROX_DISTINCT_CUSTOMERS_BY_MERCHANT_SQL
from tests.conftest import data_dir


def test_denial_model_beats_chance_on_later_attempts(spark):
    scored = jobs.run_denial_risk_model(spark, data_dir("sf0.01")).cache()
    assert scored.where((F.col("denial_probability") < 0) | (F.col("denial_probability") > 1)).count() == 0
    assert risk.roc_auc(scored) >= 0.60
    mean_label, mean_p = scored.agg(F.avg("label"), F.avg("denial_probability")).first()
    assert abs(mean_p - mean_label) <= 0.25 * mean_label


def test_distinct_estimates_within_bounds(spark):
    folder = data_dir("sf0.01")
    est = {r.merchant: r.est_customers for r in jobs.run_approx_distinct_customers_by_merchant(spark, folder).collect()}
    con = duckdb.connect()
    for t in ("card_txns", "merchants"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    exact = dict(con.execute(APPROX_DISTINCT_CUSTOMERS_BY_MERCHANT_SQL).fetchall())
    assert set(est) == set(exact)
    errors = [abs(est[m] - n) / max(n, 1) for m, n in exact.items()]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_actual_values_in_order(spark):
    folder = data_dir("sf0.01")
    q = jobs.run_approx_amount_quantiles_by_category(spark, folder)
    assert q.where(~((F.col("p50") <= F.col("p90")) & (F.col("p90") <= F.col("p99")))).count() == 0
    sales = jobs.clean_sales_from(spark, folder).select("category", "purchase_amount")
    missing = q.select("category", F.explode(F.array("p50", "p90", "p99")).alias("purchase_amount")).join(
        sales.distinct(), ["category", "purchase_amount"], "left_anti"
    )
    assert missing.count() == 0
    amounts = {c: np.sort(a.to_numpy()) for c, a in sales.toPandas().groupby("category")["purchase_amount"]}
    for row in q.collect():
        values = amounts[row.category]
        assert row.n == len(values)
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first, last = np.searchsorted(values, value) + 1, np.searchsorted(values, value, side="right")
            assert first - 0.01 * row.n <= np.ceil(share * row.n) <= last + 0.01 * row.n
