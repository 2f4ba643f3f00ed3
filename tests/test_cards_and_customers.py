"""Card alerts, shared customers, the clean sales store, deliveries and statements on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from merchantlens.plans import customers, jobs, statements
from merchantlens.plans.cards import card_travel_alerts
from merchantlens.plans.forecast import category_sales_forecast, fit_category_model
from merchantlens.plans.incremental import SalesStore
from merchantlens.plans.intake import take_in_delivery
from merchantlens.plans.sales import clean_sales
from merchantlens.schemas import MERCHANTS_SCHEMA, RAW_TRANSACTIONS_SCHEMA
from merchantlens.sources.workspace import new_run_folder
from tests.conftest import assert_same_rows, data_dir

START = dt.datetime(2018, 3, 1, 10)


def purchase(customer, at, state=1, *, merchant="M1", flag="Y", amount=5.0, logged=None, category="fuel"):
    return (customer, 0, at, flag, category, 1, 7, 3, merchant, amount, 4, state, logged or at)


@pytest.fixture(scope="module")
def no_merchants(spark):
    return spark.createDataFrame([], MERCHANTS_SCHEMA)


def test_alerts_for_one_very_busy_card(spark):
    rng = random.Random(2)
    rows = [("busy", START + dt.timedelta(seconds=rng.randrange(20_000)), rng.choice([1, 1, 1, 1, 2, 3, -1]), "clean") for _ in range(1500)]
    rows += [(None, START, 1, "clean"), (None, START, 2, "clean"), ("calm", START, 1, "clean"), ("calm", START + dt.timedelta(minutes=60), 2, "denied")]
    rows += [("late", START, 1, "clean"), ("late", START + dt.timedelta(minutes=60, microseconds=1), 2, "clean"), ("fake", START, 1, "clean"), ("fake", START, 2, "duplicate")]
    table = spark.createDataFrame(
        [(c, f"M{i}", t, 1.0, 1, 1, s, status) for i, (c, t, s, status) in enumerate(rows)],
        "customer_id string, merchant_id string, purchase_date timestamp_ntz, purchase_amount double, installments int, city_id int, state_id int, status string",
    )
    expected = []
    for i, (card, at, state, status) in enumerate(rows):
        if card is None or state == -1 or status == "duplicate":
            continue
        near = [s for c, t, s, other in rows if c == card and s != -1 and other != "duplicate" and dt.timedelta(0) <= at - t <= dt.timedelta(hours=1)]
        if len(set(near)) > 1:
            expected.append((card, f"M{i}", at, 1.0, 1, 1, state, status == "clean", len(near) - 1, len(set(near))))
    assert {r[0] for r in expected} == {"busy", "calm"}
    assert_same_rows(card_travel_alerts(table).collect(), expected)


def test_frequent_customers_count_the_same_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(customers, "MOST_PAIRED_MERCHANTS", 3)
    monkeypatch.setattr(customers, "MERCHANTS_PER_BLOCK", 7)
    monkeypatch.setattr(customers, "CUSTOMERS_PER_BLOCK", 4)
    rng = random.Random(6)
    member = {(m, c) for c in range(40) for m in rng.sample(range(30), 30 if c == 0 else rng.randint(1, 9))}
    got = customers.shared_customers(spark.createDataFrame(sorted(member), "merchant long, customer long")).collect()
    expected = Counter((a, b) for a, c in member for b, d in member if c == d and a != b)
    assert {(r.merchant_id, r.partner_id): r.shared for r in got} == dict(expected)
    assert len(got) == len(expected)


def test_pairs_of_merchants_are_shuffled_once(spark):
    pairs = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "merchant long, customer long")
    plan = customers.shared_customers(pairs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(merchant_id") == 1


@pytest.mark.parametrize("report", [jobs.run_top_merchant_ids_by_city_month])
def test_sales_are_hashed_not_sorted(spark, report):
    plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "city_id" in plan
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "city_id" in line]


def test_store_resumes_and_lets_late_twins_in(spark, no_merchants):
    day = dt.timedelta(days=1)
    rows = [
        purchase("a", START, flag="N"),
        purchase("a", START, flag="Y", logged=START + 3 * day),  # the approved twin comes three days later
        purchase("b", START),
        purchase("b", START, logged=START + 2 * day),  # a copy logged later never displaces the first
        purchase("c", START - 40 * day, logged=START + 2 * day),
        purchase("d", START + 2 * day),
        purchase(None, START),
        purchase("e", dt.datetime(1900, 1, 1), logged=START),
    ]
    log = spark.createDataFrame(rows, RAW_TRANSACTIONS_SCHEMA)
    store = SalesStore(spark, new_run_folder(spark, "test-store"))
    for last in range(5):
        until = START + last * day
        assert store.merge_pending(log, until=until.date(), days_at_once=1) == (1 if last in (0, 2, 3) else 0)
        so_far = log.where(log.ingested_at < dt.datetime.combine(until.date() + day, dt.time()))
        assert_same_rows(store.clean_sales(no_merchants).collect(), clean_sales(so_far, no_merchants).collect())
    before = store.clean_sales(no_merchants).collect()
    versions = store._latest()[2]
    store.merge_days(log, (START + 3 * day).date(), (START + 3 * day).date())
    assert_same_rows(store.clean_sales(no_merchants).collect(), before)
    after = store._latest()[2]
    assert {month for month in after if after[month] != versions[month]} == {dt.date(2018, 3, 1)}
    assert store.merge_pending(log) == 0


def test_files_of_a_stopped_merge_are_ignored(spark, no_merchants):
    log = spark.createDataFrame([purchase("a", START), purchase("b", START)], RAW_TRANSACTIONS_SCHEMA)
    store = SalesStore(spark, new_run_folder(spark, "test-store"))
    log.selectExpr("*", "DATE'2018-03-01' AS month").write.partitionBy("month").parquet(f"{store.path}/rows/stopped")
    assert store.clean_sales(no_merchants).count() == 0
    store.merge_pending(log)
    assert store.clean_sales(no_merchants).count() == 2


def test_delivery_refuses_only_the_file_without_ids(spark):
    files = {
        "good.csv": ["﻿merchant_id,merchant_name,city_id\r", 'M1,"A, ""B""",7\r', "M2,C,seven\r", "\r", 'M3,"torn,1', "M4,D"],
        "bad.csv": ["merchant_ID,merchant_name", "M5,E", "M6,F"],
        "header_only.csv": ["merchant_id"],
    }
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    folder = new_run_folder(spark, "test-delivery")
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    for _ in range(2):  # a second run replaces what the first wrote
        report = {r.file_name: r for r in take_in_delivery(table, folder).collect()}
    counts = {name: tuple(r)[3:] for name, r in report.items()}
    assert counts == {"good.csv": (4, 2, 2, 1), "bad.csv": (2, 0, 0, 0), "header_only.csv": (0, 0, 0, 0)}
    assert {name: r.status for name, r in report.items()} == {"good.csv": "loaded", "bad.csv": "refused", "header_only.csv": "loaded"}
    assert "merchant_id" in report["bad.csv"].missing_columns and "city_id" not in report["good.csv"].missing_columns
    assert report["good.csv"].missing_columns == sorted(set(MERCHANTS_SCHEMA.names) - {"merchant_id", "merchant_name", "city_id"})
    loaded = spark.read.parquet(f"{folder}/merchants")
    assert loaded.schema == MERCHANTS_SCHEMA
    assert {(r.merchant_id, r.merchant_name, r.city_id) for r in loaded.collect()} == {("M1", 'A, "B"', 7), ("M2", "C", None)}
    assert {tuple(r) for r in spark.read.parquet(f"{folder}/quarantine").collect()} == {("good.csv", 5, "bad_quoting"), ("good.csv", 6, "field_count")}


def test_statements_leave_no_month_of_an_earlier_run(spark, no_merchants):
    path = new_run_folder(spark, "test-statements")
    for month in (3, 4):
        log = spark.createDataFrame([purchase("a", START.replace(month=month))], RAW_TRANSACTIONS_SCHEMA)
        statements.write_statements(statements.merchant_monthly_statements(clean_sales(log, no_merchants)), path)
    assert [r.statement_month for r in spark.read.parquet(path).collect()] == [dt.date(2018, 4, 1)]


def test_association_of_one_category_has_no_strength(spark):
    rows = statements.city_category_association(spark.createDataFrame([(1, "a"), (2, "a"), (None, "a")], "city_id int, category string")).collect()
    assert [(r.observed, r.expected, r.cramers_v) for r in rows] == [(1, 1.0, None)] * 3


def test_forecast_follows_season_and_growth_and_sees_no_later_sale(spark):
    rows = []
    for n in range(36):
        month = dt.datetime(2015 + n // 12, n % 12 + 1, 1)
        for category, size in (("fuel", 30), ("toys", 10)):
            sales = int(size * (2 if month.month == 12 else 1) * 1.2 ** (n // 12))
            # A tenth of each month's sales reaches the log a month later.
            rows += [(category, month, month + dt.timedelta(days=35 if i % 10 == 0 else 1)) for i in range(sales)]
    schema = "category string, purchase_date timestamp_ntz, ingested_at timestamp_ntz"
    start = dt.date(2018, 1, 1)
    later = [("fuel", dt.datetime(2018, 1, 5), dt.datetime(2018, 1, 6))] * 500 + [("new", dt.datetime(2018, 2, 1), dt.datetime(2018, 2, 1))]
    model = fit_category_model(spark.createDataFrame(rows + later, schema), start)
    assert_same_rows(model.collect(), fit_category_model(spark.createDataFrame(rows, schema), start).collect())
    got = {(r.category, r.month): r for r in category_sales_forecast(spark.createDataFrame(rows + later, schema), model, start, 12).collect()}
    assert len(got) == 24 and got["fuel", start].actual_sales == 500 and got["toys", start].actual_sales == 0
    assert got["fuel", start].forecast_sales == pytest.approx(30 * 1.2**3, rel=0.05)
    assert got["toys", dt.date(2018, 12, 1)].forecast_sales == pytest.approx(20 * 1.2**3, rel=0.05)


def test_card_alerts_shuffle_moments_by_card_and_hour_only(spark, capsys):
    attempts = spark.createDataFrame([purchase("a", START)], RAW_TRANSACTIONS_SCHEMA)
    card_travel_alerts(attempts.selectExpr("*", "'clean' AS status")).explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert "hashpartitioning(customer_id, hour, state_id" not in plan
