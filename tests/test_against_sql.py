"""Each query over the real tables equals its DuckDB statement over the same Parquet files."""

from __future__ import annotations

import duckdb
import pytest

from merchantlens.plans import audits, cards, customers, insights, jobs, profiles, row_views, sales, statements
from tests.conftest import assert_same_rows, data_dir

CASES = {
    "top_merchants_by_city_month": insights.TOP_MERCHANTS_BY_CITY_MONTH_SQL,
    "top_merchant_ids_by_city_month": insights.TOP_MERCHANT_IDS_BY_CITY_MONTH_SQL,
    "avg_sale_by_merchant_state": insights.AVG_SALE_BY_MERCHANT_STATE_SQL,
    "peak_hours_by_category": insights.PEAK_HOURS_BY_CATEGORY_SQL,
    "category_hour_revenue_matrix": insights.CATEGORY_HOUR_REVENUE_MATRIX_SQL,
    "primary_city": insights.PRIMARY_CITY_SQL,
    "merchant_city_totals": insights.MERCHANT_CITY_TOTALS_SQL,
    "popular_merchants": insights.POPULAR_MERCHANTS_SQL,
    "top_categories_by_city": insights.TOP_CATEGORIES_BY_CITY_SQL,
    "top_cities_by_revenue": insights.TOP_CITIES_BY_REVENUE_SQL,
    "top_categories_by_revenue": insights.TOP_CATEGORIES_BY_REVENUE_SQL,
    "revenue_by_month_of_year": insights.REVENUE_BY_MONTH_OF_YEAR_SQL,
    "revenue_by_hour_of_day": insights.REVENUE_BY_HOUR_OF_DAY_SQL,
    "revenue_rollup_city_category_month": insights.REVENUE_ROLLUP_CITY_CATEGORY_MONTH_SQL,
    "installment_profitability": insights.INSTALLMENT_PROFITABILITY_SQL,
    "installment_profitability_by_category": insights.INSTALLMENT_PROFITABILITY_BY_CATEGORY_SQL,
    "compounded_default_profitability": insights.COMPOUNDED_DEFAULT_PROFITABILITY_SQL,
    "installment_cashflow_schedule": insights.INSTALLMENT_CASHFLOW_SCHEDULE_SQL,
    "split_required_nulls": row_views.SPLIT_REQUIRED_NULLS_SQL,
    "split_timestamp_range": row_views.SPLIT_TIMESTAMP_RANGE_SQL,
    "split_amount_range": row_views.SPLIT_AMOUNT_RANGE_SQL,
    "split_authorization": row_views.SPLIT_AUTHORIZATION_SQL,
    "fill_category": row_views.FILL_CATEGORY_SQL,
    "sales_time_labels": row_views.SALES_TIME_LABELS_SQL,
    "attach_merchant_name": row_views.ATTACH_MERCHANT_NAME_SQL,
    "dedup_business_key": row_views.DEDUP_BUSINESS_KEY_SQL,
    "dedup_merchants": row_views.DEDUP_MERCHANTS_SQL,
    "duplicate_key_audit": row_views.DUPLICATE_KEY_AUDIT_SQL,
    "require_columns_check": row_views.RAW_TABLE_SQL,
    "load_transactions_checked": row_views.SCHEMA_TABLE_SQL,
    "read_table_by_suffix": row_views.RAW_TABLE_SQL,
    "quality_gate_with_quarantine": sales.QUALITY_GATE_SQL,
    "clean_sales_build": sales.CLEAN_SALES_BUILD_SQL,
    "quality_summary": audits.QUALITY_SUMMARY_SQL,
    "quality_by_ingest_day": audits.QUALITY_BY_INGEST_DAY_SQL,
    "denial_rate_by_merchant": audits.DENIAL_RATE_BY_MERCHANT_SQL,
    "duplicate_twins_audit": audits.DUPLICATE_TWINS_AUDIT_SQL,
    "late_arrival_profile": audits.LATE_ARRIVAL_PROFILE_SQL,
    "category_label_variants": audits.CATEGORY_LABEL_VARIANTS_SQL,
    "merchant_name_collisions": audits.MERCHANT_NAME_COLLISIONS_SQL,
    "merchant_dimension_conflicts": audits.MERCHANT_DIMENSION_CONFLICTS_SQL,
    "unmatched_merchant_ids": audits.UNMATCHED_MERCHANT_IDS_SQL,
    "merchant_scorecard": profiles.MERCHANT_SCORECARD_SQL,
    "approx_heavy_hitter_merchants": profiles.APPROX_HEAVY_HITTER_MERCHANTS_SQL,
    "statistical_amount_outliers": profiles.STATISTICAL_AMOUNT_OUTLIERS_SQL,
    "card_travel_alerts": cards.CARD_TRAVEL_ALERTS_SQL,
    "merchants_sharing_customers": customers.MERCHANTS_SHARING_CUSTOMERS_SQL,
    "customer_cohort_retention": customers.CUSTOMER_COHORT_RETENTION_SQL,
    "merchant_monthly_statements": statements.MERCHANT_MONTHLY_STATEMENTS_SQL,
    "city_category_association": statements.CITY_CATEGORY_ASSOCIATION_SQL,
    "incremental_merge_clean_sales": sales.CLEAN_SALES_BUILD_SQL,
    "result_preview": insights.TOP_MERCHANTS_BY_CITY_MONTH_SQL + "\nLIMIT 30",
    "sink_csv_overwrite": insights.TOP_MERCHANTS_BY_CITY_MONTH_SQL,
    "sink_parquet_overwrite": insights.AVG_SALE_BY_MERCHANT_STATE_SQL,
}


def duck(folder: str):
    con = duckdb.connect()
    for t in ("card_txns", "merchants", "merchant_csv_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param) if request.param != "odd" else data_dir("odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    df = getattr(jobs, f"run_{name}")(spark, folder)
    expected = duck(folder).execute(CASES[name]).fetchall()
    assert_same_rows(df.collect(), expected)
