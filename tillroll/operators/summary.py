"""Count, revenue and average ticket per group.

All measures are decomposable (count, 64-bit sum, count of amounts), so Spark computes them
in a partial aggregate before the shuffle and the final aggregate moves one row per group
and task. The average is derived from the sum and the count of non-NULL amounts after the
aggregate, rounded once (see ``average_one_decimal``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import average_one_decimal

GROUP_KEYS = ["product_id", "region"]

# The four regions a sale may be booked in.
REGIONS = ["North", "South", "East", "West"]


def standard_region(region="region") -> Column:
    """The one of the four regions that is meant, whatever the case of A-Z and the spaces around it;
    NULL for anything else."""
    folded = F.translate(F.trim(region), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.lit(None).cast("string")
    for name in REGIONS:
        found = F.when(folded == name.lower(), name).otherwise(found)
    return found


def sales_measures():
    """Aggregate expressions: count of rows, 64-bit sum and count of non-NULL amounts."""
    return [
        F.count(F.lit(1)).alias("count_sales"),
        F.sum(F.col("sale_amount").cast("long")).alias("sum_sales"),
        F.count("sale_amount").alias("_n_amounts"),
    ]


def finish_measures(df: DataFrame, keys) -> DataFrame:
    return df.select(
        *keys,
        "count_sales",
        "sum_sales",
        average_one_decimal("sum_sales", "_n_amounts").alias("average_sale_amount"),
    )


def sales_summary(sales: DataFrame, keys=GROUP_KEYS) -> DataFrame:
    """One row per distinct key (NULL its own group): count_sales, sum_sales, average_sale_amount."""
    keys = list(keys)
    return finish_measures(sales.groupBy(*keys).agg(*sales_measures()), keys)


def region_and_product_totals(sales: DataFrame) -> DataFrame:
    """Totals per region, per product and overall in one grouping-sets aggregate.

    ``level`` is 'region', 'product' or 'all'; it tells a NULL group value from a rolled-up
    one. One shuffle serves all three levels.
    """
    grouped = sales.groupingSets(
        [["region"], ["product_id"], []], "region", "product_id"
    ).agg(*sales_measures(), F.grouping_id("region", "product_id").alias("_gid"))
    # grouping_id bits: region is the high bit, product_id the low bit; a set bit means rolled up.
    level = (
        F.when(F.col("_gid") == 1, F.lit("region"))
        .when(F.col("_gid") == 2, F.lit("product"))
        .otherwise(F.lit("all"))
    )
    return grouped.select(
        level.alias("level"),
        "product_id",
        "region",
        "count_sales",
        "sum_sales",
        average_one_decimal("sum_sales", "_n_amounts").alias("average_sale_amount"),
    )
