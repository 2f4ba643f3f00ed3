"""Quality rules, survivorship, enrichment and the display helpers on small built tables.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from merchantlens.schemas import MissingColumnsError, RAW_TRANSACTIONS_SCHEMA, require_columns
from merchantlens.functions.display import format_for_display
from merchantlens.functions.time_labels import hour_label
from merchantlens.operators.dedup import dedup_business_key, dedup_merchants, duplicate_key_audit
from merchantlens.operators.enrich import build_clean_sales
from merchantlens.operators.quality import amount_in_range, authorization, classify_transactions, timestamp_in_range
from merchantlens.plans.audits import quality_summary
from merchantlens.sources.tables import read_table

T0 = dt.datetime(2017, 10, 15, 13, 0)


def txn(**kw):
    base = dict(
        customer_id="C1", month_lag=0, purchase_date=T0, authorized_flag="Y", category="food", installments=1,
        merchant_category_id=1, subsector_id=1, merchant_id="M1", purchase_amount=10.0, city_id=1, state_id=1,
        ingested_at=T0 + dt.timedelta(hours=1),
    )
    base.update(kw)
    return tuple(base[f.name] for f in RAW_TRANSACTIONS_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TRANSACTIONS_SCHEMA)


def statuses(spark, rows):
    out = classify_transactions(frame(spark, rows)).select("customer_id", "authorized_flag", "state_id", "status")
    return sorted((tuple(r) for r in out.collect()), key=repr)


def test_timestamp_bounds(spark):
    days = [dt.datetime(2011, 8, 17, 6, 30), dt.datetime(2044, 2, 29), dt.datetime(1999, 12, 31, 23, 59, 59),
            dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "purchase_date timestamp_ntz")
    got = [r.ok for r in df.select(timestamp_in_range().alias("ok")).collect()]
    assert got == [True, False, False, True, False, False]


def test_amount_bounds(spark):
    values = [0.01, 73.25, 1_000_000.0, -0.01, 0.0, 1_000_000.01, 1e9, float("nan"), float("inf"), float("-inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "purchase_amount double")
    got = [r.ok for r in df.select(amount_in_range().alias("ok")).collect()]
    assert got == [True, True, True] + [False] * 8


def test_authorization_classes(spark):
    df = spark.createDataFrame([(v,) for v in ["Y", "N", "y", " Y", "Y ", "", "yes", None]], "authorized_flag string")
    got = [r.a for r in df.select(authorization().alias("a")).collect()]
    assert got == ["approved"] + ["denied"] * 6 + ["unknown"]


def test_first_failing_rule_wins(spark):
    rows = [
        txn(customer_id="a", merchant_id=None),
        txn(customer_id="b", purchase_date=dt.datetime(2035, 1, 1), purchase_amount=-1.0, authorized_flag="N"),
        txn(customer_id="c", purchase_amount=float("nan")),
        txn(customer_id="d", authorized_flag=None),
        txn(customer_id="e", authorized_flag="y"),
        txn(customer_id="f"),
    ]
    assert [s for *_, s in statuses(spark, rows)] == [
        "malformed", "invalid_timestamp", "outlier_amount", "unknown_authorization", "denied", "clean"
    ]


def test_approved_twin_survives_and_copies_collapse(spark):
    rows = [txn(authorized_flag="N"), txn(authorized_flag="Y"), txn(authorized_flag="Y")]
    got = statuses(spark, rows)
    assert sorted(s for *_, s in got) == ["clean", "duplicate", "duplicate"]
    assert ("C1", "N", 1, "duplicate") in got


def test_malformed_rows_do_not_compete(spark):
    rows = [txn(state_id=None, authorized_flag="Y", month_lag=-5), txn(authorized_flag="Y")]
    assert sorted(s for *_, s in statuses(spark, rows)) == ["clean", "malformed"]


def test_hot_key_keeps_exactly_one_row(spark):
    rows = [txn() for _ in range(3000)] + [txn(customer_id="other")]
    out = classify_transactions(frame(spark, rows).repartition(16)).groupBy("status").count()
    assert dict(out.collect()) == {"clean": 2, "duplicate": 2999}


def test_dedup_business_key_is_idempotent(spark):
    rows = [txn(), txn(), txn(authorized_flag="N", ingested_at=T0), txn(purchase_amount=float("nan")), txn(purchase_amount=float("nan"))]
    once = dedup_business_key(frame(spark, rows))
    twice = dedup_business_key(once)
    assert once.count() == 2
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert {r.authorized_flag for r in once.collect()} == {"Y"}


def test_dedup_merchants_prefers_smallest_name(spark):
    df = spark.createDataFrame(
        [("Beta", "m1"), ("Alpha", "m1"), (None, "m2"), ("Real", "m2"), (None, None), ("x", None)],
        "merchant_name string, merchant_id string",
    )
    got = {r.merchant_id: r.merchant_name for r in dedup_merchants(df).collect()}
    assert got == {"m1": "Alpha", "m2": "Real", None: "x"}


def test_duplicate_key_audit_counts_null_as_a_key(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "merchant_id string")
    assert tuple(duplicate_key_audit(df).first()) == (4, 2, 2)
    empty = spark.createDataFrame([], "merchant_id string")
    assert tuple(duplicate_key_audit(empty).first()) == (0, 0, 0)


def test_enrichment_keeps_rows_and_falls_back(spark):
    merchants = spark.createDataFrame(
        [("M1", "Shop"), ("M1", "Shop (old)"), ("M1", None), ("M2", None)], "merchant_id string, merchant_name string"
    )
    clean = frame(spark, [txn(), txn(merchant_id="M2", category=None), txn(merchant_id="M9")]).drop("status")
    out = build_clean_sales(clean, merchants).select("merchant_id", "merchant", "category").collect()
    assert sorted(map(tuple, out)) == [("M1", "Shop", "food"), ("M2", "M2", "Unknown category"), ("M9", "M9", "food")]


def test_require_columns_names_every_missing_one(spark):
    df = frame(spark, [txn()])
    assert require_columns(df, ["merchant_id", "city_id"], "t") is df
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["merchant_id", "Merchant_ID", "card_id"], "card_txns")
    assert err.value.missing == ["Merchant_ID", "card_id"] and "card_txns" in str(err.value)


def test_read_table_checks_suffix_then_existence(spark, tmp_path):
    with pytest.raises(ValueError):
        read_table(spark, str(tmp_path / "missing.json"))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "missing.parquet"))


def test_hour_labels(spark):
    df = spark.createDataFrame([(0,), (8,), (13,), (None,)], "h int")
    assert [r.l for r in df.select(hour_label("h").alias("l")).collect()] == ["0000", "0800", "1300", None]


def test_display_text(spark):
    df = spark.createDataFrame(
        [(1234.5, 1234, True, 999, -40.65), (None, None, None, -1, 0.125)], "a double, b bigint, c boolean, k int, d double"
    )
    rows = [tuple(r) for r in format_for_display(df, plain=("k",)).collect()]
    assert rows == [("1,234.50", "1,234", "true", "999", "-40.65"), ("", "", "", "-1", "0.12")]


def test_display_rounds_the_binary_value(spark):
    df = spark.createDataFrame([(2.665,), (2.675,), (1e21,), (float("nan"),)], "v double")
    got = [r.v for r in format_for_display(df).collect()]
    assert got == ["2.67", "2.67", "1,000,000,000,000,000,000,000.00", "NaN"]


def test_quality_summary_of_empty_input(spark):
    out = {r.stage: (r.row_count, r.pct_of_input) for r in quality_summary(classify_transactions(frame(spark, []))).collect()}
    assert len(out) == 9 and all(v == (0, None) for v in out.values())


def test_quality_summary_adds_up(spark):
    rows = [txn(), txn(), txn(customer_id="x", merchant_id=None), txn(customer_id="y", authorized_flag="N")]
    out = {r.stage: r.row_count for r in quality_summary(classify_transactions(frame(spark, rows))).collect()}
    assert out["input"] == 4 and out["clean"] + out["total_removed"] == 4 and out["duplicate"] == 1


def test_only_recurring_keys_are_marked(spark):
    from merchantlens.operators.dedup import mark_recurring, recurring_hashes

    nan = float("nan")
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), (None, nan), (None, nan), ("c", 0.0), ("c", -0.0)], "name string, x double")
    words = recurring_hashes(rows.selectExpr("xxhash64(name, x) AS hash"))
    marked = mark_recurring(rows, words, key=["name", "x"]).collect()
    assert sorted((str(r.name), r._recurs) for r in marked) == [
        ("None", True), ("None", True), ("a", True), ("a", True), ("b", False), ("c", True), ("c", True)
    ]
