"""History jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import cleaning, history, summary
from tillroll.sources import storage, tables
from tillroll.workspace import new_run_folder


def history_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_snapshot(tables.history(spark, tables_dir))


def history_rerun_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rerun_conflicts(tables.history(spark, tables_dir))


def history_missing_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.missing_weeks(tables.history(spark, tables_dir))


def history_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.week_over_week(tables.history(spark, tables_dir))


def history_region_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.region_trend(tables.history(spark, tables_dir))


def summary_vs_history_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaning.clean_sales(tables.staging(spark, tables_dir))
    return history.summary_vs_latest(summary.sales_summary(clean), tables.history(spark, tables_dir))


def read_history_ordered(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    """History rows between two insert dates (inclusive; default all), in date order."""
    return history.ordered_between(tables.history(spark, tables_dir), from_date, to_date)


def dedup_history(spark: SparkSession, source: DataFrame, history_table: str) -> DataFrame:
    """Rewrite history without exact repeats as a new version of ``history_table``.

    Readers keep seeing the previous version until the new one is committed. Running it
    on its own output changes nothing.
    """
    storage.replace_table(history.distinct_rows(source), history_table, schemas.HISTORY)
    return storage.read_table(spark, history_table, schemas.HISTORY)


def history_dedup_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "history_dedup")
    return dedup_history(spark, tables.history(spark, tables_dir), f"{run}/sales_aggr")
