"""Constraint checks and data-quality reports on staging rows and summaries.

Checks return the violating rows (empty means the constraint holds); they never raise. Jobs
that must not write bad data run a check as its own action and refuse to write on any row.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll import schemas
from tillroll.functions import in_int32, region_length, row_hash, unit_price, utc_date
from tillroll.operators.cleaning import PRICE_LIMIT, REGION_MAX_LENGTH
from tillroll.operators.summary import REGIONS
from tillroll.workspace import stored

PERIOD_START = dt.date(2023, 1, 1)
PERIOD_END = dt.date(2024, 7, 31)


#: Rows that one task groups at most, unless more of them share their key.
ROWS_A_TASK = 500_000


def _dealt_out(staging: DataFrame, *columns: str) -> DataFrame:
    """``staging`` partitioned by ``columns``, in as many partitions as its number of rows asks for.

    Grouping by these columns then keeps a bounded number of groups in a task's memory, however
    large staging is. Counting the rows of a Parquet table reads only the files' footers.
    """
    parts = max(staging.sparkSession.sparkContext.defaultParallelism, math.ceil(staging.count() / ROWS_A_TASK))
    return staging.repartition(parts, *columns)


def unique_key_violations(staging: DataFrame, key: str = "sale_id") -> DataFrame:
    """Keys naming two or more different seven-column rows (loaded_at ignored).

    A key has different rows if its least and greatest row hash differ. Those two combine before
    they are shuffled, and only the rows of the few keys found are then counted in full.
    """
    columns = schemas.SALE_COLUMNS
    hashes = staging.select(key, row_hash(columns).alias("_hash"))
    different = hashes.groupBy(key).agg(F.min("_hash").alias("_low"), F.max("_hash").alias("_high")).where("_low < _high")
    keys = stored(different.select(F.col(key).alias("_key")), "conflicting_keys")
    rows = staging.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    versions = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy(key).agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))


def not_null_violations(
    staging: DataFrame, columns=("sale_id", "product_id", "region")
) -> DataFrame:
    """One row per stored row and required column that is NULL in it."""
    columns = list(columns)
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return staging.select(
        "sale_id", "loaded_at", F.explode(missing).alias("column_name")
    )


def region_length_violations(staging: DataFrame, max_length: int = REGION_MAX_LENGTH) -> DataFrame:
    """Rows whose region without trailing spaces has more than ``max_length`` characters."""
    length = region_length("region")
    return staging.filter(length > F.lit(max_length)).select(
        "sale_id", "loaded_at", "region", length.cast("int").alias("region_length")
    )


def int32_range_violations(summary: DataFrame) -> DataFrame:
    """Summary groups whose count or non-NULL sum lies outside the signed 32-bit range."""
    bad = ~in_int32("count_sales") | (F.col("sum_sales").isNotNull() & ~in_int32("sum_sales"))
    return summary.filter(bad).select("product_id", "region", "count_sales", "sum_sales")


def sale_date_violations(
    staging: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Rows dated before ``start``, after ``end`` or after the UTC date of their load."""
    d = F.col("sale_date")
    problem = (
        F.when(d < F.lit(start), F.lit("before_period"))
        .when(d > F.lit(end), F.lit("after_period"))
        .when(d > utc_date("loaded_at"), F.lit("after_load"))
    )
    return (
        staging.filter(d.isNotNull())
        .select("sale_id", "sale_date", "loaded_at", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def region_spelling_variants(staging: DataFrame) -> DataFrame:
    """Distinct stored region values with row counts, canonical flag and a folded form."""
    grouped = staging.groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))
    canonical = F.when(F.col("region").isNotNull(), F.col("region").isin(REGIONS))
    folded = F.lower(F.regexp_replace(F.col("region"), r"^\s+|\s+$", ""))
    return grouped.select("region", "n_rows", canonical.alias("canonical"), folded.alias("folded"))


def duplicate_sales(staging: DataFrame) -> DataFrame:
    """Seven-column records stored two or more times, with copies and first/last load time.

    Most records are stored once, so combining copies before the shuffle would only fill memory.
    """
    return (
        _dealt_out(staging, *schemas.SALE_COLUMNS).groupBy(*schemas.SALE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("copies") > 1)
    )


def load_batch_profile(staging: DataFrame) -> DataFrame:
    """What each load batch (rows of one ``loaded_at``) brought: rows, sales not seen in earlier
    batches, rows that repeat earlier ones, and sales sent again with changes.

    Staging is shuffled once, by sale_id. When a sale and when a whole row was first loaded is
    found there; only a few counts per batch move after that.
    """
    copies = _dealt_out(staging, "sale_id").groupBy(*schemas.SALE_COLUMNS, "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    same_row = Window.partitionBy(*schemas.SALE_COLUMNS)
    fresh = F.col("loaded_at") == F.min("loaded_at").over(same_row)
    per_sale = (
        copies.withColumn("fresh", fresh)
        .groupBy("sale_id", "loaded_at")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(F.when(~F.col("fresh"), F.col("copies")).otherwise(0)).alias("repeats"),
            F.max("fresh").alias("fresh"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
        .withColumn("new", F.col("loaded_at") == F.min("loaded_at").over(Window.partitionBy("sale_id")))
    )
    known = F.col("sale_id").isNotNull()
    return per_sale.groupBy("loaded_at").agg(
        F.sum("rows").alias("n_rows"),
        F.count_if(known & F.col("new")).alias("n_new_ids"),
        F.sum("repeats").alias("n_repeats"),
        F.count_if(known & ~F.col("new") & F.col("fresh")).alias("n_changed"),
        F.min("first_date").alias("min_sale_date"),
        F.max("last_date").alias("max_sale_date"),
    )


def orphan_product_sales(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of product ids missing from the catalog, one row per unknown id.

    The rows are aggregated per product id before the anti join, so the join sees one row
    per distinct id on each side and no skewed product can weigh on it.
    """
    per_product = (
        staging.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("sale_amount").cast("long")).alias("total_amount"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    return per_product.join(products.select("product_id"), "product_id", "left_anti")


def staging_quality_report(
    staging: DataFrame,
    products: DataFrame,
    limit: float = PRICE_LIMIT,
    max_length: int = REGION_MAX_LENGTH,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Defect counts of staging as (metric, value) rows, from one pass over staging.

    Staging is read and shuffled once, by sale_id, and grouped there into its distinct
    eight-column rows with their copy counts. Every metric is derived from those: row-level
    defects are copy-weighted sums, repeats and conflicts come from grouping further within
    the same partitions, and unknown products from per-product totals anti-matched with the
    catalog. Spark reuses the shuffle in every branch.
    """
    eight = _dealt_out(staging, "sale_id").groupBy(*schemas.SALE_COLUMNS, "loaded_at").agg(F.count(F.lit(1)).alias("_c"))
    price = unit_price()

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_c"))), F.lit(0))

    row_level = eight.agg(
        F.count(F.lit(1)).alias("_distinct8"),
        rows_where(F.col("customer_id").isNull()).alias("null_customer_id"),
        rows_where(F.col("product_id").isNull()).alias("null_product_id"),
        rows_where(F.col("quantity").isNull()).alias("null_quantity"),
        rows_where(F.col("sale_date").isNull()).alias("null_sale_date"),
        rows_where(F.col("sale_amount").isNull()).alias("null_sale_amount"),
        rows_where(F.col("region").isNull()).alias("null_region"),
        rows_where(F.col("quantity") == 0).alias("zero_quantity"),
        rows_where(F.col("quantity") < 0).alias("negative_quantity"),
        rows_where(F.col("sale_amount") < 0).alias("negative_amount"),
        rows_where(region_length("region") > F.lit(max_length)).alias("region_too_long"),
        rows_where((F.col("sale_date") < F.lit(start)) | (F.col("sale_date") > F.lit(end))).alias(
            "date_out_of_range"
        ),
        rows_where(price > F.lit(limit)).alias("price_above_1000"),
    )
    # One chain eight -> seven -> sale_id: each level carries the copy counts, so Spark
    # keeps every level (none is a plain distinct it could fold away) and reads staging once.
    seven = eight.groupBy(*schemas.SALE_COLUMNS).agg(F.sum("_c").alias("_copies"))
    versions = seven.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_v"), F.sum("_copies").alias("_rows"))
    repeat_counts = versions.agg(
        F.count("sale_id").alias("sale_ids"),
        F.count(F.when(F.col("_v") > 1, F.lit(1))).alias("conflicting_sale_ids"),
        F.coalesce(F.sum("_v"), F.lit(0)).alias("_distinct7"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
    )
    per_product = eight.groupBy("product_id").agg(F.sum("_c").alias("_n"))
    known = products.select("product_id", F.lit(True).alias("_known"))
    is_unknown = F.col("product_id").isNotNull() & F.col("_known").isNull()
    unknown = per_product.join(known, "product_id", "left").agg(
        F.coalesce(F.sum(F.when(is_unknown, F.col("_n"))), F.lit(0)).alias("unknown_product")
    )
    wide = row_level.crossJoin(repeat_counts).crossJoin(unknown)
    metrics = [
        ("rows", F.col("rows")),
        ("sale_ids", F.col("sale_ids")),
        ("exact_repeats", F.col("rows") - F.col("_distinct8")),
        ("resent_rows", F.col("_distinct8") - F.col("_distinct7")),
        ("conflicting_sale_ids", F.col("conflicting_sale_ids")),
        ("null_customer_id", F.col("null_customer_id")),
        ("null_product_id", F.col("null_product_id")),
        ("null_quantity", F.col("null_quantity")),
        ("null_sale_date", F.col("null_sale_date")),
        ("null_sale_amount", F.col("null_sale_amount")),
        ("null_region", F.col("null_region")),
        ("zero_quantity", F.col("zero_quantity")),
        ("negative_quantity", F.col("negative_quantity")),
        ("negative_amount", F.col("negative_amount")),
        ("unknown_product", F.col("unknown_product")),
        ("region_too_long", F.col("region_too_long")),
        ("date_out_of_range", F.col("date_out_of_range")),
        ("price_above_1000", F.col("price_above_1000")),
    ]
    pairs = F.array(
        *[F.struct(F.lit(name).alias("metric"), value.cast("long").alias("value")) for name, value in metrics]
    )
    return wide.select(F.inline(pairs))


def price_sales(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Each staging row of a known product with a quantity, priced from the catalog.

    The catalog join is a plain equi-join; Spark broadcasts the catalog when its size is
    under the broadcast threshold and otherwise shuffles both sides.
    """
    priced = staging.filter(F.col("quantity").isNotNull() & F.col("product_id").isNotNull()).join(
        products, "product_id"
    )
    catalog_amount = F.round(F.col("product_price") * F.col("quantity").cast("double"), 0).cast("long")
    return priced.select(
        "sale_id",
        "product_id",
        "quantity",
        "sale_amount",
        catalog_amount.alias("catalog_amount"),
        (F.col("sale_amount").cast("long") == catalog_amount).alias("matches"),
    )


def price_mismatch_by_product(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Per known product: rows, amounts differing from catalog price times quantity, max ratio."""
    priced = price_sales(staging.filter(F.col("sale_amount").isNotNull()), products)
    ratio = F.when(
        F.col("catalog_amount") != 0,
        F.col("sale_amount").cast("double") / F.col("catalog_amount").cast("double"),
    )
    return (
        priced.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(~F.col("matches"), F.lit(1))).alias("n_mismatch"),
            F.max(ratio).alias("max_ratio"),
        )
        .select(
            "product_id",
            "n_rows",
            "n_mismatch",
            (F.col("n_mismatch") / F.col("n_rows")).cast("double").alias("mismatch_share"),
            "max_ratio",
        )
    )


def load_monitor_counts(limit: float = PRICE_LIMIT, max_length: int = REGION_MAX_LENGTH):
    """Aggregate expressions for per-batch defect counts (used by batch and streaming jobs)."""

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    q = F.col("quantity")
    return [
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("sale_amount").isNull()).alias("null_amounts"),
        count_if(q.isNull() | (q <= 0)).alias("bad_quantity"),
        count_if(unit_price() > F.lit(limit)).alias("price_above_1000"),
        count_if(region_length("region") > F.lit(max_length)).alias("region_too_long"),
        count_if(~F.coalesce(F.col("region").isin(REGIONS), F.lit(False))).alias("unknown_region"),
    ]
