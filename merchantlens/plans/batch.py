"""The batch job: load, validate, classify and quarantine, enrich, report, publish.

Output layout under the output folder::

    quarantine/status=<reason>/   rejected rows with all their columns (Parquet)
    clean_sales/                  the clean sales table (Parquet)
    <report>/                     the ten result tables (CSV or Parquet)

A rerun replaces every output: the quarantine is overwritten as a whole, so a
reason without rows in this run disappears, and each table folder is replaced
by Spark's overwrite, whose committer never exposes a stopped write's files.
The quarantine and the clean sales are two views of one classification.  Only
the small table of recurring keys, the part that takes a shuffle of every row,
is written to the shared folder for both; the classified rows are not.  The
reports read the written clean sales, which cuts the lineage before the ten
aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchantlens.schemas import MERCHANTS, RAW_TRANSACTIONS, conform
from merchantlens.operators.enrich import build_clean_sales
from merchantlens.operators.quality import classify_transactions, clean_rows, recurring_keys
from merchantlens.plans import insights
from merchantlens.sources.sinks import check_format, publish_results, write_parquet, write_quarantine
from merchantlens.sources.tables import open_checked
from merchantlens.sources.workspace import written

# The ten published reports, in publishing order.
RESULT_TABLES = [
    ("top_merchants_by_city_month", insights.top_merchants_by_city_month),
    ("avg_sale_by_merchant_state", insights.avg_sale_by_merchant_state),
    ("peak_hours_by_category", insights.peak_hours_by_category),
    ("popular_merchants", insights.popular_merchants),
    ("top_categories_by_city", insights.top_categories_by_city),
    ("top_cities_by_revenue", insights.top_cities_by_revenue),
    ("top_categories_by_revenue", insights.top_categories_by_revenue),
    ("revenue_by_month_of_year", insights.revenue_by_month_of_year),
    ("revenue_by_hour_of_day", insights.revenue_by_hour_of_day),
    ("installment_profitability", insights.installment_profitability),
]

# Reports small enough by construction to be written as one ordered file.
BOUNDED_TABLES = {
    "peak_hours_by_category", "popular_merchants", "top_categories_by_city", "top_cities_by_revenue",
    "top_categories_by_revenue", "revenue_by_month_of_year", "revenue_by_hour_of_day", "installment_profitability",
}


def load_inputs(spark: SparkSession, transactions_path: str, merchants_path: str) -> tuple[DataFrame, DataFrame]:
    """Both inputs bound to their schemas; raises before any job when a required column is missing."""
    txns = open_checked(spark, transactions_path, RAW_TRANSACTIONS)
    merchants = open_checked(spark, merchants_path, MERCHANTS)
    return txns, merchants


def run_batch(
    spark: SparkSession,
    transactions_path: str,
    merchants_path: str,
    output_folder: str,
    fmt: str = "csv",
    *,
    single_file_results: bool = True,
    **rules,
) -> DataFrame:
    """Run the whole job and return the manifest ``(table, row_count, status)``."""
    check_format(fmt)
    txns, merchants = load_inputs(spark, transactions_path, merchants_path)
    out = output_folder.rstrip("/")
    recurring = written(recurring_keys(txns, **{k: v for k, v in rules.items() if k in ("required", "key")}), "recurring-keys")
    classified = classify_transactions(txns, recurring=recurring, **rules)
    write_quarantine(classified, f"{out}/quarantine")
    write_parquet(build_clean_sales(clean_rows(classified), merchants), f"{out}/clean_sales")
    sales = spark.read.parquet(f"{out}/clean_sales")
    tables = [(name, (lambda f=fn: f(sales))) for name, fn in RESULT_TABLES]
    return publish_results(spark, tables, out, fmt, single_file=BOUNDED_TABLES if single_file_results else ())
