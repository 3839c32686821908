"""Constraint checks and data-quality reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.operators import checks, cleaning, summary
from tillroll.sources import storage, tables
from tillroll.workspace import new_run_folder


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unique_key_violations(tables.staging(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str, columns=("sale_id", "product_id", "region")) -> DataFrame:
    return checks.not_null_violations(tables.staging(spark, tables_dir), columns)


def check_region_length(spark: SparkSession, tables_dir: str, max_length: int = 5) -> DataFrame:
    return checks.region_length_violations(tables.staging(spark, tables_dir), max_length)


def check_int32_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaning.clean_sales(tables.staging(spark, tables_dir))
    return checks.int32_range_violations(summary.sales_summary(clean))


def staging_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.staging_quality_report(tables.staging(spark, tables_dir), tables.products(spark, tables_dir))


def duplicate_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_sales(tables.staging(spark, tables_dir))


def load_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.load_batch_profile(tables.staging(spark, tables_dir))


def orphan_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.orphan_product_sales(tables.staging(spark, tables_dir), tables.products(spark, tables_dir))


def sale_date_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.sale_date_violations(tables.staging(spark, tables_dir))


def region_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.region_spelling_variants(tables.staging(spark, tables_dir))


def price_mismatch_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.price_mismatch_by_product(tables.staging(spark, tables_dir), tables.products(spark, tables_dir))


def price_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.price_sales(tables.staging(spark, tables_dir), tables.products(spark, tables_dir))


def scan_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole staging table with its declared schema, bound by name."""
    return tables.staging(spark, tables_dir)


def quarantine_split(staging: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Write staging with its reasons once, split into rejected and passed rows.

    The version is partitioned by ``rejected``, so the quarantine table and the rows passed
    on are its two partition folders, read without scanning the other. Returns (rejected
    rows with reasons, passed rows with the staging schema).
    """
    spark = staging.sparkSession
    flagged = cleaning.with_quarantine_reasons(staging).withColumn("rejected", F.size("reasons") > 0)
    version = storage.replace_table(flagged, table, partition_by=["rejected"])
    with_reasons = T.StructType(schemas.STAGING.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])

    def part(value: str, schema: T.StructType) -> DataFrame:
        path = f"{version}/rejected={value}"
        if not storage._Fs(spark, path).exists():
            return spark.createDataFrame([], schema)
        return schemas.conform(spark.read.parquet(path), schema)

    return part("true", with_reasons), part("false", schemas.STAGING)


def quarantine_bad_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set rejected staging rows aside in their own table; return them with their reasons."""
    run = new_run_folder(spark, "quarantine")
    rejected, _ = quarantine_split(tables.staging(spark, tables_dir), f"{run}/staging_checked")
    return rejected
