"""Customers over time and across products.

Amounts don't matter to any of these, so they take sales before the amount repair
(``cleaning.kept_sales``) and need no mean price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.checks import PERIOD_END, PERIOD_START
from tillroll.workspace import stored

#: Products of one customer that are paired up in one row's work.
BASKET_PART = 64


def product_pairs(baskets: DataFrame, size: int = BASKET_PART) -> DataFrame:
    """How many ``baskets`` (``customer_id`` and a sorted array of distinct products) hold each pair:
    ``product_a`` < ``product_b`` and ``n_both``.

    A basket of p products makes p * (p - 1) / 2 pairs, so the few large ones are cut into parts
    first. Every two parts make a row, and those rows are spread over all tasks. Counts combine
    before they are shuffled.
    """
    small = F.size("basket") <= size
    # a basket that is no larger than a part meets itself
    whole = baskets.where(small).select(F.col("basket").alias("left"), F.col("basket").alias("right"))
    firsts = F.sequence(F.lit(1), F.size("basket"), F.lit(size))
    left = baskets.where(~small).select("customer_id", "basket", F.explode(firsts).alias("left_at"))
    both = left.select("*", F.explode(F.sequence(F.col("left_at"), F.size("basket"), F.lit(size))).alias("right_at"))
    parts = both.select("customer_id", "left_at", "right_at", *[F.slice("basket", f"{p}_at", F.lit(size)).alias(p) for p in ("left", "right")])
    spread = parts.repartition("customer_id", "left_at", "right_at").select("left", "right")
    pairs = whole.union(spread).select("right", F.explode("left").alias("product_a")).select("product_a", F.explode("right").alias("product_b"))
    return pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_both"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Each pair of products that some customer bought both of, with its lift: how many times more
    customers did than if purchases were independent.

    A customer counts once per product. Sales without a customer or a product are left out.
    """
    known = sales.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    # a basket is at most as large as the catalog; stored, as three counts are made from it
    baskets = stored(known.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket")), "baskets")
    buyers = baskets.select(F.explode("basket").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    customers = baskets.agg(F.count(F.lit(1)).alias("n_customers"))
    return (
        product_pairs(baskets)
        .join(buyers.toDF("product_a", "n_a"), "product_a")
        .join(buyers.toDF("product_b", "n_b"), "product_b")
        .crossJoin(F.broadcast(customers))
        .select(
            "product_a",
            "product_b",
            "n_both",
            "n_a",
            "n_b",
            (F.col("n_both") * F.col("n_customers").cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def _in_period(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").between(F.lit(start), F.lit(end)))


def cohort_retention(sales: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """How many customers of each first-purchase month buy again ``months_since`` months later.

    Two levels: a customer's distinct months (at most as many as the period has), then counts per
    cohort. Both combine before their shuffle.
    """
    month = F.trunc("sale_date", "month")
    months = _in_period(sales, start, end).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months").alias("cohort_month")
    active = months.select(first, F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("n_active"))
    # every customer is active in the first month; a cohort has one row per month
    size = F.first("n_active").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("n_active") / F.col("cohort_size"))


def daily_active_customers(
    sales: DataFrame, days: int = 28, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """For every day of the period the customers who buy, are active, join and leave.

    A purchase keeps a customer active for ``days`` days. So they join with a purchase that comes
    later than that after the one before, and leave ``days`` days after one that isn't followed in
    time. Only these changes are counted per day; their running total gives the active ones.
    """
    bought = _in_period(sales, start, end).select("customer_id", "sale_date").distinct()
    in_order = Window.partitionBy("customer_id").orderBy("sale_date")

    def apart(later: Column, earlier: Column) -> Column:
        return F.coalesce(F.datediff(later, earlier) > days, F.lit(True))

    day = F.col("sale_date")
    visits = bought.select(
        "sale_date", apart(day, F.lag("sale_date").over(in_order)).alias("joins"), apart(F.lead("sale_date").over(in_order), day).alias("leaves")
    )
    per_day = visits.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_buyers"), F.count_if("joins").alias("n_joined"), F.count_if("leaves").alias("last_visits")
    )
    left = per_day.select(F.date_add("sale_date", days).alias("sale_date"), F.col("last_visits").alias("n_left"))
    calendar = sales.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("sale_date"))
    counts = calendar.join(per_day, "sale_date", "left").join(left, "sale_date", "left").na.fill(0)
    # one row per day, so a single task is enough
    active = F.sum(F.col("n_joined") - F.col("n_left")).over(Window.orderBy("sale_date"))
    return counts.select("sale_date", "n_buyers", active.alias("n_active"), "n_joined", "n_left")
