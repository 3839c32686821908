"""Cleaning of staging sales into the clean sales table.

The rules, applied to the staging rows:

1. Quarantine: a row whose region, without trailing spaces, is longer than five characters
   cannot enter the five-character region column and is set aside.
2. Latest load: of the remaining rows, each ``sale_id`` keeps only the rows with its latest
   ``loaded_at``, so a corrected re-send replaces the original.
3. Repeats: rows equal in the seven sale columns (NULLs equal) collapse to one.
4. Mean price: ``m`` is the unweighted mean of unit prices (amount / quantity) of the rows
   whose unit price is at most the limit (1000), negative and zero prices included.
5. Repair: an amount whose unit price exceeds the limit becomes ``m * quantity``, rounded
   half away from zero and clamped to 32 bits; a NULL amount becomes ``round(m)``. With no
   inliers ``m`` is NULL and such amounts become or stay NULL.
6. A ``sale_id`` that still has two rows is a conflict; writing jobs refuse to write.

Plan shape: steps 2, 3 and 6 share one shuffle on ``sale_id`` and one sort. The rows they leave are
stored once, for ``m`` (a one-row aggregate, joined back by broadcast) and for the repair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll import schemas
from tillroll.functions import region_length, round_half_away, row_hash, saturating_int, unit_price
from tillroll.workspace import stored

PRICE_LIMIT = 1000.0
REGION_MAX_LENGTH = 5


def is_quarantined(max_length: int = REGION_MAX_LENGTH) -> Column:
    """True for rows whose region cannot be stored in the region column."""
    return F.coalesce(region_length("region") > F.lit(max_length), F.lit(False))


def without_quarantine(staging: DataFrame, max_length: int = REGION_MAX_LENGTH) -> DataFrame:
    return staging.filter(~is_quarantined(max_length))


def ranked_loads(staging: DataFrame, keys=("sale_id",)) -> DataFrame:
    """Staging with ``_rank``, 1 in each sale's latest load, and ``_differ``, true where the load
    that brought a row has different rows for its sale. ``keys`` tell sales apart."""
    newest_first = Window.partitionBy(*keys).orderBy(F.col("loaded_at").desc())
    same_load = newest_first.rangeBetween(Window.currentRow, Window.currentRow)
    rows = staging.withColumn("_hash", row_hash(schemas.SALE_COLUMNS))
    return rows.withColumns(
        {
            "_rank": F.rank().over(newest_first),
            "_differ": F.min("_hash").over(same_load) < F.max("_hash").over(same_load),
        }
    )


def latest_versions(staging: DataFrame) -> DataFrame:
    """The distinct rows of each sale_id at its latest ``loaded_at``, and ``conflict``.

    Rows equal in the seven sale columns are one; rows that differ all stay, and ``conflict``
    is then true for each of them. One window over each sale's loads finds the latest and compares
    the hashes of the rows that came with it. The grouping that follows reuses its partitioning on
    sale_id, so staging moves and is sorted once. It moves before the hashes are made, which hardly
    compress. Rows of one id can spill to disk; none are gathered in an array.
    """
    latest = ranked_loads(staging.repartition("sale_id")).filter("_rank = 1").groupBy(*schemas.SALE_COLUMNS)
    return latest.agg(F.max("loaded_at").alias("loaded_at"), F.max("_differ").alias("conflict"))


def repair_input(staging: DataFrame, max_length: int = REGION_MAX_LENGTH) -> DataFrame:
    """The rows the repair works on: quarantine removed, latest load, repeats collapsed."""
    return latest_versions(without_quarantine(staging, max_length))


def price_stats(rows: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    """One row: ``mean_price`` over inlier unit prices, ``n_inliers``, ``n_outliers``, and
    ``n_conflicts`` (sale_ids with two different latest rows)."""
    price = unit_price()
    return rows.agg(
        F.avg(F.when(price <= F.lit(limit), price)).alias("mean_price"),
        F.count(F.when(price <= F.lit(limit), F.lit(1))).alias("n_inliers"),
        F.count(F.when(price > F.lit(limit), F.lit(1))).alias("n_outliers"),
        F.count(F.when(F.col("conflict"), F.lit(1))).alias("n_conflicts"),
    )


def with_mean_price(rows: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    """Attach the global mean inlier price as column ``_m`` (a one-row broadcast join).

    The rows are stored first, so that finding them isn't done twice. They are as many as the clean
    sales and read twice only, so they are stored small.
    """
    rows = stored(rows, "kept_sales", compression="zstd")
    stats = price_stats(rows, limit).select(
        F.col("mean_price").alias("_m"), F.col("n_conflicts").alias("_n_conflicts")
    )
    return rows.crossJoin(F.broadcast(stats))


def repaired_amount(m: Column, limit: float = PRICE_LIMIT) -> Column:
    """The amount after repair, given the mean inlier price ``m``."""
    price = unit_price()
    replaced = F.when(price > F.lit(limit), m * F.col("quantity").cast("double")).otherwise(
        F.col("sale_amount").cast("double")
    )
    stored = saturating_int(round_half_away(replaced))
    return F.coalesce(stored, saturating_int(round_half_away(m)))


def repair_reason(limit: float = PRICE_LIMIT) -> Column:
    """'outlier', 'missing' or NULL for a sale before repair."""
    return F.when(unit_price() > F.lit(limit), F.lit("outlier")).when(
        F.col("sale_amount").isNull(), F.lit("missing")
    )


def conflict_guard() -> Column:
    """A filter condition that fails the query on a sale_id with two remaining rows."""
    return F.when(
        F.col("conflict"),
        F.raise_error(
            F.concat(
                F.lit("sale_id "),
                F.col("sale_id").cast("string"),
                F.lit(" has different rows in its latest load"),
            )
        ),
    ).otherwise(F.lit(True))


def repair(rows: DataFrame, m: Column, limit: float = PRICE_LIMIT) -> DataFrame:
    """Apply the amount repair to ``rows`` (from ``repair_input``) with mean price ``m``."""
    return rows.select(
        *[
            repaired_amount(m, limit).alias(c) if c == "sale_amount" else F.col(c)
            for c in schemas.SALE_COLUMNS
        ]
    )


def clean_sales(
    staging: DataFrame,
    limit: float = PRICE_LIMIT,
    max_length: int = REGION_MAX_LENGTH,
) -> DataFrame:
    """Clean sales from staging, one row per sale_id, seven sale columns.

    Lazy; evaluating it fails on a conflicting sale_id.
    """
    rows = with_mean_price(repair_input(staging, max_length), limit).filter(conflict_guard())
    return repair(rows, F.col("_m"), limit)


def kept_sales(staging: DataFrame, max_length: int = REGION_MAX_LENGTH) -> DataFrame:
    """The rows of the clean table without their amounts, for questions that don't need them.

    Skips the mean price. Evaluating it fails on a conflicting sale_id, as the cleaning does.
    """
    rows = repair_input(staging, max_length).filter(conflict_guard())
    return rows.select(*[c for c in schemas.SALE_COLUMNS if c != "sale_amount"])


def repair_details(staging: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    """Repair input rows with ``reason`` ('outlier', 'missing' or NULL), ``old_amount``,
    ``new_amount`` and ``_after_outlier_step`` (the amount before NULLs are imputed)."""
    rows = with_mean_price(repair_input(staging), limit)
    price = unit_price()
    after_outlier = saturating_int(
        round_half_away(
            F.when(price > F.lit(limit), F.col("_m") * F.col("quantity").cast("double")).otherwise(
                F.col("sale_amount").cast("double")
            )
        )
    )
    return rows.select(
        *schemas.SALE_COLUMNS,
        "conflict",
        repair_reason(limit).alias("reason"),
        F.col("sale_amount").alias("old_amount"),
        repaired_amount(F.col("_m"), limit).alias("new_amount"),
        after_outlier.alias("_after_outlier_step"),
    )


def repair_report(staging: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    """Every written sale whose amount was repriced ('outlier') or imputed ('missing')."""
    return (
        repair_details(staging, limit)
        .filter(conflict_guard())
        .filter(F.col("reason").isNotNull())
        .select(
            "sale_id",
            "product_id",
            "quantity",
            "reason",
            F.col("old_amount").cast("int").alias("old_amount"),
            F.col("new_amount").cast("int").alias("new_amount"),
        )
    )


def clean_load_counts(staging: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    """Row counts of one cleaning run as (metric, value) rows.

    read = quarantined + superseded + repeats_removed + written. Fails on a conflicting
    sale_id, as the cleaning does. Staging is read and shuffled once.
    """
    by_id = Window.partitionBy("_quarantined", "sale_id")
    ranked = staging.withColumn("_quarantined", is_quarantined()).withColumn(
        "_latest", F.rank().over(by_id.orderBy(F.col("loaded_at").desc())) == 1
    )
    rows = ranked.groupBy("_quarantined", "_latest", *schemas.SALE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    written = ~F.col("_quarantined") & F.col("_latest")
    rows = rows.withColumn("_written", written).withColumn("conflict", F.sum(written.cast("int")).over(by_id) > 1)

    def total(condition: Column, value: Column = F.lit(1)) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    price, copies = unit_price(), F.col("_copies")
    kept = F.col("_written")
    wide = (
        rows.filter(F.when(kept, conflict_guard()).otherwise(F.lit(True)))
        .agg(
            total(F.lit(True), copies).alias("read"),
            total(F.col("_quarantined"), copies).alias("quarantined"),
            total(~F.col("_quarantined") & ~F.col("_latest"), copies).alias("superseded"),
            total(kept, copies - 1).alias("repeats_removed"),
            total(kept & (price > limit)).alias("outliers_replaced"),
            total(kept & F.col("sale_amount").isNull()).alias("_missing"),
            total(kept & (price <= limit)).alias("_inliers"),
            total(kept).alias("written"),
        )
        # without inliers there is no mean price, and replaced outliers are missing too
        .withColumn("amounts_imputed", F.col("_missing") + F.when(F.col("_inliers") == 0, F.col("outliers_replaced")).otherwise(0))
    )
    names = [
        "read",
        "quarantined",
        "superseded",
        "repeats_removed",
        "outliers_replaced",
        "amounts_imputed",
        "written",
    ]
    pairs = F.array(
        *[F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("value")) for n in names]
    )
    return wide.select(F.inline(pairs))


def mean_inlier_price(staging: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    """One row: the global mean inlier unit price and the inlier and outlier counts."""
    return price_stats(repair_input(staging), limit).select("mean_price", "n_inliers", "n_outliers")


def outliers_by_product(staging: DataFrame, products: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    """Per product among the repair input: sales, unit-price outliers, their share and the
    catalog price. Grouped before the catalog join, so the join sees one row per product."""
    price = unit_price()
    grouped = repair_input(staging).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count(F.when(price > F.lit(limit), F.lit(1))).alias("n_outliers"),
    )
    return grouped.join(products, "product_id", "left").select(
        "product_id",
        "n_sales",
        "n_outliers",
        (F.col("n_outliers") / F.col("n_sales")).cast("double").alias("outlier_share"),
        F.col("product_price").alias("catalog_price"),
    )


def quarantine_reasons(staging: DataFrame, max_length: int = REGION_MAX_LENGTH) -> DataFrame:
    """Staging rows that cannot enter the clean table, with the sorted list of reasons."""
    return with_quarantine_reasons(staging, max_length).filter(F.size("reasons") > 0)


def with_quarantine_reasons(staging: DataFrame, max_length: int = REGION_MAX_LENGTH) -> DataFrame:
    """Every staging row with ``reasons``, the sorted list of why it cannot enter the clean
    table (empty when it can).

    Reasons: 'conflicting_sale_id' (the row is among its sale_id's latest rows and those
    differ), 'null_sale_id' and 'region_too_long'. Conflicts are found on distinct rows and
    joined back as (sale_id, loaded_at) pairs, one per conflicting sale.
    """
    conflicts = (
        latest_versions(staging)
        .filter(F.col("conflict"))
        .select("sale_id", "loaded_at")
        .distinct()
        .withColumn("_conflicting", F.lit(True))
    )
    flagged = staging.join(conflicts, ["sale_id", "loaded_at"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_conflicting"), F.lit("conflicting_sale_id")),
            F.when(F.col("sale_id").isNull(), F.lit("null_sale_id")),
            F.when(is_quarantined(max_length), F.lit("region_too_long")),
        )
    )
    return flagged.select(*schemas.STAGING.fieldNames(), reasons.alias("reasons"))
