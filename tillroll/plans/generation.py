"""Generated sales: fill staging, resume a stopped load, and the whole weekly run on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.plans import weekly
from tillroll.sources import generate, storage, tables
from tillroll.workspace import new_run_folder


def generate_staging_sales(
    spark: SparkSession, tables_dir: str, num_sales: int = 1_000_000, seed: int = 42
) -> DataFrame:
    """Generate ``num_sales`` sales from the folder's catalog into a fresh staging folder."""
    staging = f"{new_run_folder(spark, 'generated_staging')}/sales_temp"
    generate.load_staging_batches(spark, tables.products(spark, tables_dir), staging, num_sales, seed)
    return generate.read_generated_staging(spark, staging).select(schemas.SALE_COLUMNS)


def generated_run(
    spark: SparkSession,
    products: DataFrame,
    num_sales: int,
    seed: int,
    run_date: dt.date,
    where: weekly.WeeklyLocations,
) -> DataFrame:
    """Reset staging and clean tables, generate and load staging, then the weekly job."""
    generate.reset_staging(spark, where.staging)
    storage.empty_table(spark, where.clean, schemas.SALES)
    generate.load_staging_batches(spark, products, where.staging, num_sales, seed)
    staging = generate.read_generated_staging(spark, where.staging)
    clean = weekly.clean_job(spark, staging, where.clean)
    summary_df = weekly.summary_job(spark, clean, where.summary)
    weekly.publish_job(spark, summary_df, where.history, run_date, mode="append")
    return summary_df


def generated_weekly_run(
    spark: SparkSession,
    tables_dir: str,
    num_sales: int = 1_000_000,
    seed: int = 42,
    run_date: dt.date | None = None,
) -> DataFrame:
    """The weekly run on ``num_sales`` sales generated from the folder's catalog."""
    run = new_run_folder(spark, "generated_weekly_run")
    where = weekly.WeeklyLocations(
        staging=f"{run}/sales_temp", clean=f"{run}/sales", summary=f"{run}/aggr_table", history=f"{run}/sales_aggr"
    )
    return generated_run(spark, tables.products(spark, tables_dir), num_sales, seed, run_date or dt.date.today(), where)
