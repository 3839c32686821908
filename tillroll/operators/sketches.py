"""Approximate answers for data too large to count exactly.

All estimates come from mergeable sketches that Spark builds per task and merges in the
final aggregate (HyperLogLog, the quantile summaries behind ``percentile_approx``), so
their cost per group is fixed however many rows the group holds. Heavy hitters are found
with a frequent-items summary and then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import unit_price

DEFAULT_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999)


def approx_distinct_customers(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL customers per (product_id, region), HyperLogLog sketches.

    ``lg_config_k`` = 14 gives 2^14 buckets, a relative standard error of about 0.8%, so
    estimates stay well inside 5%. Small groups stay in the sketch's exact list mode, and a
    group's sketch is a few kilobytes however many rows it has.
    """
    return sales.groupBy("product_id", "region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("est_customers"),
        F.count(F.lit(1)).alias("n_sales"),
    )


def approx_unit_price_quantiles(rows: DataFrame, quantiles=DEFAULT_QUANTILES, accuracy: int = 20000) -> DataFrame:
    """Approximate unit-price quantiles; rank error at most ``1/accuracy`` of the count."""
    qs = [float(q) for q in quantiles]
    prices = rows.select(unit_price().alias("price")).filter(F.col("price").isNotNull())
    summary = prices.agg(F.percentile_approx("price", qs, accuracy).alias("_p"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_p").alias("price"))
    return summary.select(F.inline(pairs)).select(
        F.col("quantile").cast("double").alias("quantile"), F.col("price").cast("double").alias("price")
    )


def approx_median_ticket(sales: DataFrame, accuracy: int = 500) -> DataFrame:
    """Approximate median amount per (product_id, region); rank error at most 1/accuracy."""
    return sales.groupBy("product_id", "region").agg(
        F.percentile_approx("sale_amount", 0.5, accuracy).cast("int").alias("median_amount"),
        F.count("sale_amount").alias("n_amounts"),
    )


def heavy_hitter_customers(
    sales: DataFrame, report_share: float = 0.001, ignore_share: float = 0.0005
) -> DataFrame:
    """Customers holding at least ``report_share`` of the non-NULL-customer rows.

    1. A frequent-items summary (Karp, Schenker and Papadimitriou) at support
       ``ignore_share`` returns at most ``1/ignore_share`` candidates, a superset of every
       customer above that share. It is merged across tasks as one small object.
    2. The candidates, a bounded list, are counted exactly with a broadcast semi-join.
    3. A customer is reported when its exact share is at least the midpoint of the two
       shares, so every customer at ``report_share`` or more appears and none under
       ``ignore_share`` does.
    """
    rows = sales.filter(F.col("customer_id").isNotNull()).select("customer_id")
    spark = sales.sparkSession
    candidates_row = rows.stat.freqItems(["customer_id"], support=ignore_share).collect()
    candidates = [c for c in (candidates_row[0][0] if candidates_row else []) if c is not None]
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    if not candidates:
        return spark.createDataFrame([], "customer_id BIGINT, est_sales BIGINT, est_share DOUBLE")
    cand = spark.createDataFrame([(int(c),) for c in candidates], "customer_id BIGINT")
    counted = rows.join(F.broadcast(cand), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("est_sales")
    )
    threshold = (report_share + ignore_share) / 2
    return (
        counted.crossJoin(F.broadcast(total))
        .select(
            "customer_id",
            "est_sales",
            (F.col("est_sales") / F.col("n")).cast("double").alias("est_share"),
        )
        .filter(F.col("est_share") >= F.lit(threshold))
    )


def sample_fraction(key, fraction: float, seed: int) -> "F.Column":
    """True for a pseudo-random ``fraction`` of keys, fixed by ``seed`` and the key alone.

    Unlike ``DataFrame.sample``, the choice does not depend on how rows are partitioned.
    """
    h = F.xxhash64(F.lit(seed), F.lit("sample"), F.col(key) if isinstance(key, str) else key)
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return u < F.lit(float(fraction))


def sampled_summary(sales: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """The weekly summary estimated from a Bernoulli sample of clean sales (one per sale_id)."""
    sample = sales.filter(sample_fraction("sale_id", fraction, seed))
    return sample.groupBy("product_id", "region").agg(
        (F.count(F.lit(1)) / F.lit(float(fraction))).cast("double").alias("est_count"),
        (F.sum(F.col("sale_amount").cast("double")) / F.lit(float(fraction))).alias("est_sum"),
    )
