"""Synthetic sales, generated on the executors.

Every random draw is a pure function of ``(seed, column tag, row id)``: the uniform value
``u`` in [0, 1) is the top 53 bits of ``xxhash64(seed, tag, id)``. The same ``N`` and seed
therefore give the same rows however the work is split into partitions or load batches,
and any batch can be regenerated on its own.

Distributions (with ``Exp(r)`` = ``-ln(1 - u) / r``):

- ``product_price`` = max(10, Exp(0.004)) for a generated catalog;
- ``customer_id`` uniform on 1..100,000;
- ``product_id`` uniform over the catalog's ids;
- ``quantity`` = max(1, Exp(0.6) rounded half to even);
- ``sale_date`` uniform over 2023-01-01..2024-07-31;
- ``region`` uniform over North, South, East and West;
- ``sale_amount`` = catalog price times quantity, rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll import schemas
from tillroll.functions import floor_at_minimum, round_half_even, store_int
from tillroll.workspace import stored

# Generator settings: customers drawn from, price and quantity rates and floors, date range.
NUM_CUSTOMERS = 100_000
PRICE_RATE = 0.004
MIN_PRICE = 10.0
QUANTITY_RATE = 0.6
MIN_QUANTITY = 1
FIRST_DATE = dt.date(2023, 1, 1)
LAST_DATE = dt.date(2024, 7, 31)
REGIONS = ["North", "South", "East", "West"]
BATCH_SIZE = 100_000

#: Tasks of one load at most; beyond that a task writes several batches.
MAX_TASKS = 50_000


def uniform(seed: int, tag: str, row_id: Column) -> Column:
    """A uniform double in [0, 1) fixed by seed, tag and row id."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), row_id)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def exponential(u: Column, rate: float) -> Column:
    return -F.log(F.lit(1.0) - u) / F.lit(rate)


def generate_products(spark: SparkSession, num_products: int, seed: int = 42) -> DataFrame:
    """A catalog of products 1..P with exponential prices of mean 250, at least 10."""
    ids = spark.range(1, num_products + 1).withColumnRenamed("id", "product_id")
    price = floor_at_minimum(exponential(uniform(seed, "price", F.col("product_id")), PRICE_RATE), MIN_PRICE)
    return ids.select("product_id", price.alias("product_price"))


def _indexed_catalog(products: DataFrame) -> DataFrame:
    """Catalog rows numbered 0..P-1 in product_id order.

    The window runs over the catalog, one row per product, not over sales.
    """
    order = Window.orderBy("product_id")
    return products.select(
        (F.row_number().over(order) - 1).alias("_product_index"), "product_id", "product_price"
    )


def draw_sales(ids: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """``ids`` (``sale_id`` and any other columns) with the six other sale columns.

    The catalog is numbered once and joined on a drawn index. Spark broadcasts it when it
    is under the broadcast threshold and shuffles otherwise, so a large catalog also works.
    """
    catalog = _indexed_catalog(products.select("product_id", "product_price"))
    n_products = catalog.agg(F.count(F.lit(1)).alias("_p"))
    sid = F.col("sale_id")
    days = (LAST_DATE - FIRST_DATE).days + 1
    drawn = ids.crossJoin(F.broadcast(n_products)).select(
        *ids.columns,
        (F.floor(uniform(seed, "customer", sid) * NUM_CUSTOMERS) + 1).cast("long").alias("customer_id"),
        F.floor(uniform(seed, "product", sid) * F.col("_p")).cast("long").alias("_product_index"),
        floor_at_minimum(round_half_even(exponential(uniform(seed, "quantity", sid), QUANTITY_RATE)), MIN_QUANTITY)
        .cast("int")
        .alias("quantity"),
        F.date_add(F.lit(FIRST_DATE), F.floor(uniform(seed, "date", sid) * days).cast("int")).alias("sale_date"),
        F.element_at(
            F.array(*[F.lit(r) for r in REGIONS]),
            (F.floor(uniform(seed, "region", sid) * len(REGIONS)) + 1).cast("int"),
        ).alias("region"),
    )
    amount = store_int(F.col("product_price") * F.col("quantity").cast("double")).alias("sale_amount")
    priced = drawn.join(catalog, "_product_index").select("*", amount)
    others = [c for c in ids.columns if c != "sale_id"]
    return priced.select(*schemas.SALE_COLUMNS, *others)


def generate_sales(
    spark: SparkSession,
    products: DataFrame,
    num_sales: int,
    seed: int = 42,
    first_id: int = 1,
    last_id: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Sales ``first_id..last_id`` (default 1..N) priced from ``products``, seven columns."""
    last_id = num_sales if last_id is None else last_id
    ids = spark.range(first_id, last_id + 1, numPartitions=num_partitions).withColumnRenamed("id", "sale_id")
    return draw_sales(ids, products, seed)


def batch_of(sale_id: Column, batch_size: int = BATCH_SIZE) -> Column:
    """The load batch number of a sale id: ids 1..batch_size are batch 0, and so on."""
    return F.floor((sale_id - F.lit(1)) / F.lit(batch_size)).cast("long")


def _batches_needed(num_sales: int, batch_size: int) -> int:
    return (num_sales + batch_size - 1) // batch_size


def _batch_sales(batches: DataFrame, products: DataFrame, num_sales: int, seed: int, batch_size: int) -> DataFrame:
    """The staging rows of ``batches`` (``load_batch``), with ``loaded_at``."""
    first = F.col("load_batch") * batch_size + 1
    last = F.least(first + batch_size - 1, F.lit(num_sales))
    ids = batches.select("load_batch", F.explode(F.sequence(first, last)).alias("sale_id"))
    rows = draw_sales(ids, products, seed).withColumn("loaded_at", F.current_timestamp())
    return rows.select(*schemas.STAGING.fieldNames(), "load_batch")


def _appended(rows: DataFrame) -> DataFrameWriter:
    """A writer that adds batches, each as soon as its task is done."""
    return rows.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("load_batch")


def load_staging_batches(
    spark: SparkSession,
    products: DataFrame,
    staging: str,
    num_sales: int,
    seed: int = 42,
    batch_size: int = BATCH_SIZE,
    batches=None,
) -> None:
    """Generate sales and store them at ``staging`` in committed load batches.

    Each load batch is one partition folder ``load_batch=k`` holding ids
    ``k*batch_size+1 .. (k+1)*batch_size`` (the last batch may be shorter). One Spark job writes all
    batches that aren't stored yet, each by a task of its own, and a task's file appears when the
    task commits. A load that is stopped midway therefore keeps every batch it has finished.
    Every row carries ``loaded_at``, the time its job started.

    ``batches``: a range of batch numbers to load (default: all).
    """
    wanted = range(_batches_needed(num_sales, batch_size)) if batches is None else batches
    tasks = min(max(1, len(wanted)), MAX_TASKS)
    numbers = spark.range(wanted.start, wanted.stop, numPartitions=tasks).withColumnRenamed("id", "load_batch")
    complete, partial = _stored_batches(spark, staging, num_sales, batch_size)
    missing = numbers
    if complete is not None:
        missing = numbers.join(F.broadcast(complete), "load_batch", "left_anti")
        # a batch with too few or too many rows was left by something else: it is replaced whole
        broken = numbers.join(F.broadcast(partial), "load_batch", "left_semi")
        missing = missing.join(F.broadcast(partial), "load_batch", "left_anti")
        if not broken.isEmpty():
            (
                _batch_sales(broken, products, num_sales, seed, batch_size)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("load_batch")
                .parquet(staging)
            )
    _appended(_batch_sales(missing, products, num_sales, seed, batch_size)).parquet(staging)


def reset_staging(spark: SparkSession, staging: str) -> None:
    """Make ``staging`` an empty, typed staging dataset (overwriting what was there)."""
    empty = spark.createDataFrame([], schemas.STAGING).withColumn("load_batch", F.lit(None).cast("long"))
    empty.write.mode("overwrite").partitionBy("load_batch").parquet(staging)


def _stored_batches(spark: SparkSession, staging: str, num_sales: int, batch_size: int):
    """The batches stored at ``staging``: complete ones, and those with another number of rows than
    they should have. Both None if nothing is stored. One small row per batch."""
    from tillroll.sources.storage import _Fs

    if not any(n.startswith("load_batch=") for n in _Fs(spark, staging).children()):
        return None, None
    types = T.StructType([*schemas.STAGING.fields, T.StructField("load_batch", T.LongType())])
    sizes = stored(spark.read.schema(types).parquet(staging).groupBy("load_batch").agg(F.count(F.lit(1)).alias("n_rows")), "batch_sizes")
    expected = F.least(F.lit(batch_size), F.lit(num_sales) - F.col("load_batch") * batch_size)
    return tuple(sizes.where(c).select("load_batch") for c in (F.col("n_rows") == expected, F.col("n_rows") != expected))


def missing_batches(spark: SparkSession, staging: str, num_sales: int, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Load batches absent from ``staging`` or holding another number of rows than they should."""
    numbers = spark.range(_batches_needed(num_sales, batch_size)).withColumnRenamed("id", "load_batch")
    complete, _ = _stored_batches(spark, staging, num_sales, batch_size)
    return numbers if complete is None else numbers.join(complete, "load_batch", "left_anti")


def resume_staging_load(
    spark: SparkSession,
    products: DataFrame,
    staging: str,
    num_sales: int,
    seed: int = 42,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Finish a stopped load: generate only the missing and the broken batches, in one plan.

    Regenerated rows equal those an uninterrupted load stores, because every value is a
    function of seed and sale id. A complete load stays as it is.
    """
    load_staging_batches(spark, products, staging, num_sales, seed, batch_size)


def read_generated_staging(spark: SparkSession, staging: str) -> DataFrame:
    """Generated staging rows with the staging schema (``load_batch`` dropped)."""
    return schemas.conform(spark.read.parquet(staging), schemas.STAGING)
