"""Upsert of staging batches into the current-state sales table.

The current-state table is partitioned by ``id_bucket``: consecutive runs of ``bucket_width``
sale ids share a bucket, spread over ``num_buckets`` buckets. A new load mostly carries new,
consecutive ids, and re-sends touch a few older buckets, so merging a batch writes only the
buckets it touches. They form a new version, whose commit names the current folder of every bucket.
A stopped merge thus changes nothing, and the next one reads a single record.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import merge
from tillroll.sources import storage, tables
from tillroll.workspace import new_run_folder

BUCKET_WIDTH = 1_000_000
NUM_BUCKETS = 256
MERGES = 4


def id_bucket(sale_id: Column, bucket_width: int = BUCKET_WIDTH, num_buckets: int = NUM_BUCKETS) -> Column:
    return F.pmod(F.floor(sale_id / F.lit(bucket_width)), F.lit(num_buckets)).cast("int")


def current_buckets(spark: SparkSession, current_table: str) -> dict[str, str]:
    """Partition name and current folder of every bucket (``NUM_BUCKETS`` at most)."""
    return storage.current_folders(spark, current_table)


def _read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(schemas.STAGING).parquet(*folders) if folders else spark.createDataFrame([], schemas.STAGING)


def read_current(spark: SparkSession, current_table: str) -> DataFrame:
    """The current-state table: one row per sale_id, eight staging columns."""
    return _read_folders(spark, list(current_buckets(spark, current_table).values()))


def upsert_batches(spark: SparkSession, staging: DataFrame, current_table: str) -> DataFrame:
    """Merge ``staging`` rows into the current-state table at ``current_table``.

    Only the buckets the rows fall in are read and written again. Merging the same rows again
    gives the same buckets. Rows move once, to the task that merges and writes their bucket, so
    each bucket is one file.
    """
    incoming = staging.select(merge.CURRENT_COLUMNS)
    folders = current_buckets(spark, current_table)
    rows = incoming
    if folders:
        touched = incoming.select(id_bucket(F.col("sale_id")).alias("id_bucket")).distinct().collect()
        names = [f"id_bucket={r.id_bucket}" for r in touched]
        rows = incoming.unionByName(_read_folders(spark, [folders[n] for n in names if n in folders]))
    rows = rows.withColumn("id_bucket", id_bucket(F.col("sale_id"))).repartition("id_bucket")
    storage.replace_partitions(merge.merge_all(rows, ["id_bucket"]), current_table, "id_bucket")
    return read_current(spark, current_table)


def upsert_in_load_order(spark: SparkSession, staging: DataFrame, current_table: str) -> DataFrame:
    """Merge the load batches of ``staging`` in ``loaded_at`` order, in ``MERGES`` runs of them.

    Each run reads staging, so their number is fixed, however many batches there are. Within
    a run later batches win too. The list of batch times is one row per load batch.
    """
    micros = F.unix_micros("loaded_at")
    times = [r[0] for r in staging.select(micros.alias("t")).distinct().orderBy("t").collect()]
    size = max(1, math.ceil(len(times) / MERGES))
    for i in range(0, len(times), size):
        run = times[i : i + size]
        first, last = (F.timestamp_micros(F.lit(t)) for t in (run[0], run[-1]))
        upsert_batches(spark, staging.filter(F.col("loaded_at").between(first, last)), current_table)
    return read_current(spark, current_table)


def upsert_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the folder's staging batches, in loaded_at order, into a fresh current-state table."""
    table = f"{new_run_folder(spark, 'current_sales')}/sales_current"
    return upsert_in_load_order(spark, tables.staging(spark, tables_dir), table)
