"""Ready-made jobs over a folder holding ``card_txns``, ``merchants`` and ``merchant_csv_lines``.

Each ``run_<report>(spark, folder)`` loads the raw tables of ``folder`` and
returns the report as a lazy DataFrame.  They are the entry points a scheduler
or notebook calls; the operators underneath take DataFrames.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.schemas import RAW_TRANSACTIONS, REQUIRED_TRANSACTION_COLUMNS, TRANSACTIONS, require_columns
from merchantlens.functions.display import format_for_display
from merchantlens.operators.dedup import dedup_business_key, dedup_merchants, duplicate_key_audit
from merchantlens.operators.enrich import attach_merchant_name, fill_category
from merchantlens.operators.quality import classify_transactions, status_counts
from merchantlens.operators.ranking import preview
from merchantlens.plans import audits, cards, customers, forecast, profiles, row_views, statements
from merchantlens.plans import insights
from merchantlens.plans.batch import run_batch
from merchantlens.plans.incremental import SalesStore
from merchantlens.plans.intake import take_in_delivery
from merchantlens.plans.sales import accepted_rows, clean_sales_from
from merchantlens.sources import csv_lines
from merchantlens.sources.sinks import publish_results, read_back, write_csv, write_parquet, write_quarantine
from merchantlens.sources.tables import load_transactions, raw_merchants, raw_transactions, read_table, scan_csv_typed
from merchantlens.sources.workspace import new_run_folder, written


def run_top_merchants_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_merchants_by_city_month(clean_sales_from(spark, folder))


def run_top_merchant_ids_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_merchant_ids_by_city_month(accepted_rows(raw_transactions(spark, folder)), raw_merchants(spark, folder))


def run_avg_sale_by_merchant_state(spark: SparkSession, folder: str) -> DataFrame:
    return insights.avg_sale_by_merchant_state(clean_sales_from(spark, folder))


def run_peak_hours_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return insights.peak_hours_by_category(clean_sales_from(spark, folder))


def run_category_hour_revenue_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_hour_revenue_matrix(clean_sales_from(spark, folder))


def run_primary_city(spark: SparkSession, folder: str) -> DataFrame:
    return insights.primary_city(clean_sales_from(spark, folder))


def run_merchant_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    return insights.merchant_city_totals(clean_sales_from(spark, folder))


def run_popular_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return insights.popular_merchants(clean_sales_from(spark, folder))


def run_top_categories_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_categories_by_city(clean_sales_from(spark, folder))


def run_top_cities_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_cities_by_revenue(clean_sales_from(spark, folder))


def run_top_categories_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_categories_by_revenue(clean_sales_from(spark, folder))


def run_revenue_by_month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    return insights.revenue_by_month_of_year(clean_sales_from(spark, folder))


def run_revenue_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return insights.revenue_by_hour_of_day(clean_sales_from(spark, folder))


def run_revenue_rollup_city_category_month(spark: SparkSession, folder: str) -> DataFrame:
    return insights.revenue_rollup_city_category_month(clean_sales_from(spark, folder))


def run_installment_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return insights.installment_profitability(clean_sales_from(spark, folder))


def run_installment_profitability_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return insights.installment_profitability_by_category(clean_sales_from(spark, folder))


def run_compounded_default_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return insights.compounded_default_profitability(clean_sales_from(spark, folder))


def run_installment_cashflow_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return insights.installment_cashflow_schedule(clean_sales_from(spark, folder))



def _folder_file(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def run_split_required_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return row_views.mark_required_nulls(raw_transactions(spark, folder))


def run_split_timestamp_range(spark: SparkSession, folder: str) -> DataFrame:
    return row_views.mark_timestamp_range(raw_transactions(spark, folder))


def run_split_amount_range(spark: SparkSession, folder: str) -> DataFrame:
    return row_views.mark_amount_range(raw_transactions(spark, folder))


def run_split_authorization(spark: SparkSession, folder: str) -> DataFrame:
    return row_views.mark_authorization(raw_transactions(spark, folder))


def run_fill_category(spark: SparkSession, folder: str) -> DataFrame:
    return fill_category(raw_transactions(spark, folder))


def run_sales_time_labels(spark: SparkSession, folder: str) -> DataFrame:
    return row_views.sales_time_labels(raw_transactions(spark, folder))


def run_attach_merchant_name(spark: SparkSession, folder: str) -> DataFrame:
    return attach_merchant_name(raw_transactions(spark, folder), raw_merchants(spark, folder))


def run_dedup_business_key(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_business_key(raw_transactions(spark, folder))


def run_dedup_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_merchants(raw_merchants(spark, folder))


def run_duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_key_audit(raw_merchants(spark, folder))


def run_require_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log after the required-column check; no row is read by the check."""
    df = read_table(spark, _folder_file(folder, "card_txns"))
    return require_columns(df, REQUIRED_TRANSACTION_COLUMNS, "card_txns")


def run_load_transactions_checked(spark: SparkSession, folder: str) -> DataFrame:
    return load_transactions(spark, _folder_file(folder, "card_txns"))


def run_read_table_by_suffix(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, _folder_file(folder, "card_txns"))


# --- the gate, clean sales and audits -----------------------------------------------------------


def run_quality_gate_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with its status; the rejected rows are written to a quarantine partitioned by status."""
    classified = written(_classified(spark, folder), "classified")
    write_quarantine(classified, new_run_folder(spark, "quarantine"))
    return classified


def run_clean_sales_build(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales, written as a Parquet table and read back."""
    path = new_run_folder(spark, "clean_sales")
    write_parquet(clean_sales_from(spark, folder), path)
    return spark.read.parquet(path)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return classify_transactions(raw_transactions(spark, folder))


def run_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.quality_summary(status_counts(raw_transactions(spark, folder)))


def run_quality_by_ingest_day(spark: SparkSession, folder: str) -> DataFrame:
    return audits.quality_by_ingest_day(_classified(spark, folder))


def run_denial_rate_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return audits.denial_rate_by_merchant(_classified(spark, folder), raw_merchants(spark, folder))


def run_duplicate_twins_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_twins_audit(_classified(spark, folder))


def run_late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrival_profile(raw_transactions(spark, folder))


def run_category_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.category_label_variants(raw_transactions(spark, folder))


def run_merchant_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.merchant_name_collisions(raw_merchants(spark, folder))


def run_merchant_dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.merchant_dimension_conflicts(raw_merchants(spark, folder))


def run_unmatched_merchant_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched_merchant_ids(clean_sales_from(spark, folder), raw_merchants(spark, folder))


# --- profiles and sketches ----------------------------------------------------------------------


def run_merchant_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.merchant_scorecard(clean_sales_from(spark, folder))


def run_approx_distinct_customers_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_distinct_customers_by_merchant(clean_sales_from(spark, folder))


def run_approx_distinct_customers_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_distinct_customers_by_city_month(clean_sales_from(spark, folder))


def run_approx_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_amount_quantiles_by_category(clean_sales_from(spark, folder))


def run_approx_heavy_hitter_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_heavy_hitter_merchants(clean_sales_from(spark, folder))


# --- display, preview and sinks -----------------------------------------------------------------


def run_display_format_table(spark: SparkSession, folder: str) -> DataFrame:
    table = insights.installment_profitability(clean_sales_from(spark, folder))
    return format_for_display(table, plain=("installments",))


def run_result_preview(spark: SparkSession, folder: str) -> DataFrame:
    return preview(insights.top_merchants_by_city_month(clean_sales_from(spark, folder)), 30)


def run_sink_csv_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The top-merchants report written as CSV part files and read back under its schema."""
    result = insights.top_merchants_by_city_month(clean_sales_from(spark, folder))
    path = new_run_folder(spark, "top_merchants_csv")
    write_csv(result, path)
    return read_back(spark, path, "csv", result)


def run_sink_parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant-state averages written as Parquet and read back."""
    result = insights.avg_sale_by_merchant_state(clean_sales_from(spark, folder))
    path = new_run_folder(spark, "avg_sale_parquet")
    write_parquet(result, path)
    return read_back(spark, path, "parquet", result)


def run_sink_single_sorted_file(spark: SparkSession, folder: str) -> DataFrame:
    """The top-merchants report as one ordered CSV file, read back with its line numbers."""
    result = insights.top_merchants_by_city_month(clean_sales_from(spark, folder))
    path = new_run_folder(spark, "top_merchants_single")
    write_csv(result, path, single_file=True)
    back = scan_csv_typed(spark, path, result.schema)
    order = Window.orderBy("_block", "_pos")
    numbered = back.select(
        "*", F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos")
    )
    return numbered.select(F.row_number().over(order).cast("bigint").alias("line_no"), *result.columns)


# --- merchant CSV deliveries -------------------------------------------------------------------


def _staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    stage = new_run_folder(spark, "merchant_csv")
    csv_lines.stage_files(spark.read.parquet(_folder_file(folder, "merchant_csv_lines")), stage)
    return csv_lines.read_staged_lines(spark, stage)


def run_scan_csv_untyped(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.parse_strings(_staged_lines(spark, folder))


def run_load_merchants_csv_checked(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.parse_typed(_staged_lines(spark, folder))


def run_merchant_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.rejects(_staged_lines(spark, folder))


# --- the batch job ------------------------------------------------------------------------------


def run_batch_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "batch")
    return run_batch(spark, _folder_file(folder, "card_txns"), _folder_file(folder, "merchants"), out, "csv")


def run_publish_ten_results(spark: SparkSession, folder: str) -> DataFrame:
    from merchantlens.plans.batch import RESULT_TABLES

    sales = run_clean_sales_build(spark, folder)
    tables = [(name, (lambda f=fn: f(sales))) for name, fn in RESULT_TABLES]
    return publish_results(spark, tables, new_run_folder(spark, "publish"), "parquet")


def run_rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job run twice into one folder; the second manifest equals a single clean run."""
    out = new_run_folder(spark, "rerun")
    txns, merchants = _folder_file(folder, "card_txns"), _folder_file(folder, "merchants")
    run_batch(spark, txns, merchants, out, "csv").collect()
    return run_batch(spark, txns, merchants, out, "csv")


def run_statistical_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.statistical_amount_outliers(clean_sales_from(spark, folder))


def run_denial_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on attempts before the cut-off, save the fitted pipeline, score the later attempts."""
    from merchantlens.plans import risk

    attempts = risk.labelled_attempts(_classified(spark, folder)).checkpoint(eager=True)
    model = risk.fit_denial_model(attempts)
    model.write().overwrite().save(new_run_folder(spark, "denial_model"))
    return risk.score_attempts(model, attempts)


def run_merchant_segments(spark: SparkSession, folder: str) -> DataFrame:
    from merchantlens.plans.segments import merchant_segments

    return merchant_segments(accepted_rows(raw_transactions(spark, folder)), raw_merchants(spark, folder))


# --- cards, customers and statements --------------------------------------------------------------


def run_card_travel_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return cards.card_travel_alerts(written(_classified(spark, folder), "classified"))


def run_merchants_sharing_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.merchants_sharing_customers(clean_sales_from(spark, folder))


def run_customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(clean_sales_from(spark, folder))


def run_merchant_monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The statements, written by month and read back."""
    table = statements.merchant_monthly_statements(clean_sales_from(spark, folder))
    path = new_run_folder(spark, "statements")
    statements.write_statements(table, path)
    return spark.read.schema(table.schema).parquet(path).select(table.columns)


def run_city_category_association(spark: SparkSession, folder: str) -> DataFrame:
    return statements.city_category_association(written(clean_sales_from(spark, folder).select("city_id", "category"), "sold-categories"))


def run_incremental_merge_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales after merging all ingestion days, a year at a time."""
    store = SalesStore(spark, new_run_folder(spark, "sales_store"))
    store.merge_pending(raw_transactions(spark, folder))
    return store.clean_sales(raw_merchants(spark, folder))


def run_merchant_delivery_intake(spark: SparkSession, folder: str) -> DataFrame:
    return take_in_delivery(_staged_lines(spark, folder), new_run_folder(spark, "delivery"))


def run_category_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per category from July to December 2018, forecast from what was known before; the fitted model is saved."""
    sales = clean_sales_from(spark, folder).select("category", "purchase_date", "ingested_at")
    sales = written(sales, "category-sales")
    start = datetime.date(2018, 7, 1)
    path = new_run_folder(spark, "category_model")
    forecast.fit_category_model(sales, start).write.parquet(path)
    return forecast.category_sales_forecast(sales, spark.read.parquet(path), start, months=6)
