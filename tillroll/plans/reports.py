"""Report jobs over a folder of tables. Each returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, customers, load_history, reports, summary
from tillroll.sources import tables


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_sales(tables.staging(spark, tables_dir))


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.kept_sales(tables.staging(spark, tables_dir))


def region_and_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.region_and_product_totals(_clean(spark, tables_dir))


def monthly_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_region(_clean(spark, tables_dir))


def top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_region(_clean(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_by_revenue(_clean(spark, tables_dir))


def distinct_customers_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_customers_by_group(_clean(spark, tables_dir))


def customer_purchase_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_purchase_stats(_clean(spark, tables_dir))


def quantity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quantity_distribution(_clean(spark, tables_dir))


def weekday_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_sales_profile(_clean(spark, tables_dir))


def product_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_revenue_share(_clean(spark, tables_dir))


def mean_inlier_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.mean_inlier_price(tables.staging(spark, tables_dir))


def repair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.repair_report(tables.staging(spark, tables_dir))


def clean_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_load_counts(tables.staging(spark, tables_dir))


def outliers_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.outliers_by_product(tables.staging(spark, tables_dir), tables.products(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.products_bought_together(_kept(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cohort_retention(_kept(spark, tables_dir))


def daily_active_customers(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Sales that conflict don't stop this one: which of them is right changes few days."""
    return customers.daily_active_customers(cleaning.repair_input(tables.staging(spark, tables_dir)), days)


def daily_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_product_demand(_kept(spark, tables_dir), tables.products(spark, tables_dir))


def revenue_at_catalog_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    details = cleaning.repair_details(tables.staging(spark, tables_dir)).filter(cleaning.conflict_guard())
    return reports.revenue_at_catalog_prices(details, tables.products(spark, tables_dir))


def recover_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recover_prices(cleaning.repair_input(tables.staging(spark, tables_dir)), tables.products(spark, tables_dir))


def figures_by_load_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_history.figures_by_load(tables.staging(spark, tables_dir))
