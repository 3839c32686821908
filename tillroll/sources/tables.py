"""Read the sales tables with their declared schemas.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``; this is
the layout the weekly job exchanges with other systems. Every reader binds columns by name
and casts them to the declared type, so a table written with narrower types (for example
INT ids) reads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Staging sales at ``path`` (Parquet), eight declared columns, every stored row."""
    return schemas.conform(spark.read.parquet(path), schemas.STAGING)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """The product catalog at ``path`` (Parquet)."""
    return schemas.conform(spark.read.parquet(path), schemas.PRODUCTS)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Published summaries at ``path``: a flat Parquet file or a date-partitioned folder."""
    return schemas.conform(spark.read.parquet(path), schemas.HISTORY)


def read_catalog_table(spark: SparkSession, name: str, schema) -> DataFrame:
    """A table registered in the session catalog, bound by name to ``schema``."""
    return schemas.conform(spark.table(name), schema)


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staging(spark, table_path(tables_dir, "sales_temp"))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_products(spark, table_path(tables_dir, "products"))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_history(spark, table_path(tables_dir, "sales_aggr"))
