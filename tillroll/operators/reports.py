"""Reports over clean sales: time, customer, quantity and product breakdowns.

Each function takes clean sales (seven sale columns) and returns a lazy DataFrame. Group
keys keep NULL as its own group and compare regions exactly. Sums are 64-bit. Rankings use
window functions partitioned by the report's group (region), or, for a single global
ranking, a top-k that Spark runs as per-partition top-k plus one small merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.checks import PERIOD_END, PERIOD_START
from tillroll.operators.summary import sales_measures


def _revenue():
    """64-bit sum of non-NULL amounts; NULL when there is none."""
    return F.sum(F.col("sale_amount").cast("long"))


def monthly_revenue_by_region(sales: DataFrame) -> DataFrame:
    """Sale count and revenue per (first day of month, region)."""
    return (
        sales.groupBy(F.trunc("sale_date", "month").alias("month"), "region")
        .agg(F.count(F.lit(1)).alias("count_sales"), _revenue().alias("sum_sales"))
    )


def weekday_sales_profile(sales: DataFrame) -> DataFrame:
    """Sale count and revenue per (ISO weekday 1=Monday..7=Sunday, region); NULL dates left out."""
    weekday = ((F.dayofweek("sale_date") + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")
    return (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy(weekday.alias("weekday"), "region")
        .agg(F.count(F.lit(1)).alias("count_sales"), _revenue().alias("sum_sales"))
    )


def quantity_distribution(sales: DataFrame) -> DataFrame:
    """Per quantity value: sales, revenue and share of all clean sales.

    The share's denominator is a one-row total joined back by broadcast.
    """
    grouped = sales.groupBy("quantity").agg(
        F.count(F.lit(1)).alias("n_sales"), _revenue().alias("sum_sales")
    )
    total = grouped.agg(F.sum("n_sales").alias("_total"))
    return grouped.crossJoin(F.broadcast(total)).select(
        "quantity",
        "n_sales",
        "sum_sales",
        F.try_divide(F.col("n_sales").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def top_products_by_region(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue per region (ties by product_id)."""
    revenue = (
        sales.filter(F.col("product_id").isNotNull() & F.col("region").isNotNull())
        .groupBy("region", "product_id")
        .agg(_revenue().alias("sum_sales"))
        .filter(F.col("sum_sales").isNotNull())
    )
    order = Window.partitionBy("region").orderBy(F.col("sum_sales").desc(), F.col("product_id"))
    return (
        revenue.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("region", "rank", "product_id", "sum_sales")
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per non-NULL customer: n_sales and 64-bit sum_sales."""
    return (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_sales"), _revenue().alias("sum_sales"))
    )


def top_customers_by_revenue(sales: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest spend, ranked 1..k (ties by customer_id).

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: each task keeps its own top k and
    only those rows are merged, so no task sees all customers.
    """
    top = (
        customer_totals(sales)
        .filter(F.col("sum_sales").isNotNull())
        .orderBy(F.col("sum_sales").desc(), F.col("customer_id"))
        .limit(k)
    )
    order = Window.orderBy(F.col("sum_sales").desc(), F.col("customer_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "customer_id", "n_sales", "sum_sales"
    )


def distinct_customers_by_group(sales: DataFrame) -> DataFrame:
    """Exact distinct non-NULL customers and rows per (product_id, region).

    Distinct counting is planned as two aggregates: first (product, region, customer), which
    combines map-side, then a count per group.
    """
    return sales.groupBy("product_id", "region").agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count(F.lit(1)).alias("n_sales"),
    )


def customer_purchase_stats(sales: DataFrame) -> DataFrame:
    """Per customer: sales, spend, distinct products and days, first and last purchase.

    Distinct products and days are sizes of per-customer sets, which combine map-side and
    are bounded by the catalog and the calendar, even for a customer with a large share
    of all sales.
    """
    return (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            _revenue().alias("sum_sales"),
            F.size(F.collect_set("product_id")).cast("long").alias("n_products"),
            F.size(F.collect_set("sale_date")).cast("long").alias("n_days"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )


def product_revenue_share(sales: DataFrame) -> DataFrame:
    """Each product's revenue, share of the total, rank and cumulative share.

    Ranking and the running sum need one global order. They are windows over the grouped
    result, one row per product id, whose size follows the catalog and not the sales.
    """
    revenue = sales.groupBy("product_id").agg(
        F.coalesce(_revenue(), F.lit(0).cast("long")).alias("revenue")
    )
    order = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last())
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.try_divide(F.col("revenue").cast("double"), total.cast("double"))
    ranked = revenue.select(
        "product_id",
        "revenue",
        share.alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.withColumn("cumulative_share", F.sum("share").over(running))


def group_totals(sales: DataFrame, keys) -> DataFrame:
    """Count, sum and count of non-NULL amounts per key; used by derived reports."""
    return sales.groupBy(*keys).agg(*sales_measures())


def daily_product_demand(
    sales: DataFrame, products: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END, days: int = 28
) -> DataFrame:
    """Units sold per catalog product and day of the period, without gaps, and their running total
    over ``days`` days.

    Sales are summed before they meet the calendar, so a product that carries a tenth of all sales
    is one row a day like any other.
    """
    sold = sales.groupBy("product_id", "sale_date").agg(F.sum(F.col("quantity").cast("long")).alias("_sold"))
    grid = products.select("product_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("sale_date"))
    daily = grid.join(sold, ["product_id", "sale_date"], "left")
    recent = Window.partitionBy("product_id").orderBy("sale_date").rowsBetween(1 - days, 0)
    daily = daily.select("product_id", "sale_date", F.coalesce("_sold", F.lit(0)).alias("units"))
    return daily.withColumn(f"units_{days}_days", F.sum("units").over(recent))


def revenue_at_catalog_prices(details: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product and region as published, and as it would be with catalog prices.

    ``details`` are the clean sales with the reason of their repair (``cleaning.repair_details``).
    A repaired sale of a known product gets the catalog price times its quantity instead of the
    mean price.
    """
    priced = details.join(products, "product_id", "left")
    restated = F.col("reason").isNotNull() & F.col("product_price").isNotNull() & (F.col("quantity") > 0)
    at_catalog = F.round(F.col("product_price") * F.col("quantity").cast("double"), 0).cast("long")
    amount = F.col("new_amount").cast("long")
    return (
        priced.groupBy("product_id", "region")
        .agg(
            F.count(F.lit(1)).alias("count_sales"),
            F.count_if(restated).alias("n_restated"),
            F.sum(amount).alias("sum_sales"),
            F.sum(F.when(restated, at_catalog).otherwise(amount)).alias("restated_sum"),
        )
        .withColumn("sum_change", F.col("restated_sum") - F.col("sum_sales"))
    )


def recover_prices(rows: DataFrame, products: DataFrame) -> DataFrame:
    """The unit price that most recorded sales of each product agree with.

    A sale's rounded amount allows a range of prices. Going up through all range ends of a product,
    the number of open ranges tells how many sales a price agrees with; the lowest stretch with the
    most of them is the answer. Ends are counted before the shuffle, and a product has few
    different ones.
    """
    sold = rows.where((F.col("quantity") > 0) & (F.col("sale_amount") > 0) & F.col("product_id").isNotNull())
    amount, quantity = F.col("sale_amount").cast("double"), F.col("quantity").cast("double")
    begin = F.struct(((amount - 0.5) / quantity).alias("price"), F.lit(1).alias("change"))
    end = F.struct(((amount + 0.5) / quantity).alias("price"), F.lit(-1).alias("change"))
    ends = sold.select("product_id", F.inline(F.array(begin, end)))
    ends = ends.groupBy("product_id", "price").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"))
    upwards = Window.partitionBy("product_id").orderBy("price")
    whole = Window.partitionBy("product_id")
    agreeing = ends.withColumn("agreeing", F.sum("change").over(upwards))
    best = agreeing.withColumn("most", F.max("agreeing").over(whole))
    low = F.min(F.when(F.col("agreeing") == F.col("most"), F.col("price"))).over(whole)
    found = best.withColumn("price_low", low)
    after = (F.col("price") > F.col("price_low")) & (F.col("agreeing") < F.col("most"))
    return (
        found.groupBy("product_id")
        .agg(
            F.sum("begun").alias("n_sales"),
            F.max("most").alias("n_agreeing"),
            F.min("price_low").alias("price_low"),
            F.min(F.when(after, F.col("price"))).alias("price_high"),
        )
        .join(products.withColumnRenamed("product_price", "catalog_price"), "product_id", "left")
    )
