"""Products and customers on small made-up sales."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from rows import d, sales_df
from tillroll.operators import customers


def test_pairs_of_large_baskets_are_each_counted_once(spark):
    draw = random.Random(1)
    baskets = [sorted(draw.sample(range(100), draw.choice([0, 1, 3, 4, 5, 17, 60]))) for _ in range(60)]
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    rows = spark.createDataFrame(list(enumerate(baskets)), "customer_id long, basket array<long>")
    for size in (4, 64):
        found = customers.product_pairs(rows, size).collect()
        assert {(r["product_a"], r["product_b"]): r["n_both"] for r in found} == expected


def test_large_baskets_are_spread_over_tasks(spark):
    rows = spark.range(1).select(F.col("id").alias("customer_id"), F.sequence(F.lit(1), F.lit(1000)).cast("array<long>").alias("basket"))
    pairs = customers.product_pairs(rows)
    assert pairs.count() == 1000 * 999 // 2
    assert "hashpartitioning(customer_id" in pairs._jdf.queryExecution().executedPlan().toString()


def test_active_customers_join_and_leave(spark):
    days = {1: ["2023-01-02", "2023-01-04", "2023-01-08"], 2: ["2023-01-03", "2023-01-03"], 3: ["2023-01-10"]}
    rows = [(i, c, 1, 1, d(day), 1, "North") for i, (c, day) in enumerate((c, x) for c, all_days in days.items() for x in all_days)]
    found = customers.daily_active_customers(sales_df(spark, rows), 3, dt.date(2023, 1, 1), dt.date(2023, 1, 10))
    got = [tuple(r)[1:] for r in found.orderBy("sale_date").collect()]
    assert got == [
        (0, 0, 0, 0), (1, 1, 1, 0), (1, 2, 1, 0), (1, 2, 0, 0), (0, 2, 0, 0),
        (0, 1, 0, 1), (0, 0, 0, 1), (1, 1, 1, 0), (0, 1, 0, 0), (1, 2, 1, 0),
    ]


def test_sales_without_customers_have_no_cohorts(spark):
    rows = [(1, None, 1, 1, d("2023-01-02"), 1, "North"), (2, 5, 1, 1, None, 1, "North"), (3, 6, None, 1, d("2025-01-02"), 1, "North")]
    assert customers.cohort_retention(sales_df(spark, rows)).count() == 0
    assert customers.products_bought_together(sales_df(spark, rows)).count() == 0
