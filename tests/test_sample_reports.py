"""The ten reports on the six-row sample sale table, with hand-worked results.

The sample rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from merchantlens.plans import insights

ROWS = [
    ("Kiln & Co", 11, 4, "pottery", 12.5, dt.datetime(2018, 2, 3, 9, 10), 1),
    ("Kiln & Co", 11, 4, "pottery", 7.5, dt.datetime(2018, 2, 9, 9, 50), 0),
    ("Reed Shop", 11, 4, "baskets", 30.0, dt.datetime(2018, 2, 28, 17, 5), 4),
    ("Reed Shop", 12, 5, "baskets", 50.0, dt.datetime(2018, 3, 1, 17, 20), 2),
    ("Reed Shop", 12, 5, "baskets", 20.0, dt.datetime(2018, 3, 5, 6, 0), 1),
    ("Tin Man", 12, 5, "pottery", 8.0, dt.datetime(2018, 3, 2, 23, 59), 1),
]
SCHEMA = "merchant string, city_id int, state_id int, category string, purchase_amount double, purchase_date timestamp_ntz, installments int"


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_top_merchants_in_calendar_order(sales):
    got = [tuple(r) for r in insights.top_merchants_by_city_month(sales).collect()]
    assert got == [
        ("Feb 2018", 11, "Reed Shop", 30.0, 1), ("Feb 2018", 11, "Kiln & Co", 20.0, 2),
        ("Mar 2018", 12, "Reed Shop", 70.0, 2), ("Mar 2018", 12, "Tin Man", 8.0, 1),
    ]


def test_top_merchants_limit_breaks_ties_by_name(spark):
    rows = [(m, 1, 1, "x", 10.0, dt.datetime(2017, 1, 5), 1) for m in "GFEDCBA"]
    got = [r.merchant for r in insights.top_merchants_by_city_month(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == ["A", "B", "C", "D", "E"]


def test_avg_sale(sales):
    got = [tuple(r) for r in insights.avg_sale_by_merchant_state(sales).collect()]
    assert got == [("Reed Shop", 5, 35.0), ("Reed Shop", 4, 30.0), ("Kiln & Co", 4, 10.0), ("Tin Man", 5, 8.0)]


def test_peak_hours(sales):
    got = [tuple(r) for r in insights.peak_hours_by_category(sales).collect()]
    assert got == [("baskets", "0600"), ("baskets", "1700"), ("pottery", "0900"), ("pottery", "2300")]


def test_popular_merchants_and_primary_city(sales, spark):
    got = sorted(tuple(r) for r in insights.popular_merchants(sales).collect())
    assert got == [("Kiln & Co", 11, 2), ("Reed Shop", 12, 3), ("Tin Man", 12, 1)]
    rows = [("M", 1, 1, "x", 1.0, dt.datetime(2017, 1, 1), 1)] * 3 + [("M", 2, 1, "x", 1.0, dt.datetime(2017, 1, 1), 1)] * 2
    assert [tuple(r) for r in insights.popular_merchants(spark.createDataFrame(rows, SCHEMA)).collect()] == [("M", 1, 5)]


def test_top_categories_by_city(sales):
    got = sorted(tuple(r) for r in insights.top_categories_by_city(sales).collect())
    assert got == [(11, "baskets", 1), (11, "pottery", 2), (12, "baskets", 2), (12, "pottery", 1)]


def test_revenue_tables(sales):
    assert [tuple(r) for r in insights.top_cities_by_revenue(sales).collect()] == [(12, 78.0, 3, 26.0), (11, 50.0, 3, pytest.approx(50 / 3))]
    assert [tuple(r) for r in insights.top_categories_by_revenue(sales).collect()] == [("baskets", 100.0, 3), ("pottery", 28.0, 3)]
    assert [tuple(r) for r in insights.revenue_by_month_of_year(sales).collect()] == [(2, 50.0, 3), (3, 78.0, 3)]
    assert [tuple(r) for r in insights.revenue_by_hour_of_day(sales).collect()] == [
        (6, 20.0, 1), (9, 20.0, 2), (17, 80.0, 2), (23, 8.0, 1)
    ]


def test_installment_model(sales, spark):
    got = {r.installments: r for r in insights.installment_profitability(sales).collect()}
    assert got[1].is_installment is False and got[1].profit_margin == pytest.approx(0.25)
    assert got[2].revenue_collected == pytest.approx(44.275) and got[2].net_profit == pytest.approx(6.775)
    assert got[4].profit_margin == pytest.approx(0.1355)
    cash = [(None, 1.0), (-1, 1.0), (0, 1.0), (1, 0.0)]
    rows = [("M", 1, 1, "x", amount, dt.datetime(2017, 1, 1), n) for n, amount in cash]
    out = [(r.installments, r.is_installment, r.profit_margin) for r in insights.installment_profitability(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert out == [(None, False, 0.25), (-1, False, 0.25), (0, False, 0.25), (1, False, 0.0)]


def test_compounded_and_schedule(sales):
    got = {r.installments: r for r in insights.compounded_default_profitability(sales).collect()}
    assert got[1].default_probability == 0.0 and got[1].profit_margin == pytest.approx(0.25)
    assert got[2].default_probability == pytest.approx(1 - 0.771 ** 2)
    sched = [tuple(r) for r in insights.installment_cashflow_schedule(sales).collect()]
    assert [(n, k) for n, k, *_ in sched] == [(2, 1), (2, 2), (4, 1), (4, 2), (4, 3), (4, 4)]
    for n, k, survival, payment, cumulative in sched:
        assert survival == pytest.approx(0.771 ** k)
        assert cumulative <= {2: 50.0, 4: 30.0}[n]
