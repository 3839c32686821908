"""Queries and rewrites of the history of published weekly summaries.

History holds one row per (product_id, region) per published run date. Reruns can store a
date twice, with identical rows (exact repeats) or different numbers (a differing rerun),
so neither the key nor whole rows are unique. Every query here first collapses exact
repeats with a map-side-combining aggregate on the six columns.

History grows by one snapshot per week (products times regions rows), so per-key windows
over dates stay small; windows over the list of dates are bounded by the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll import schemas

KEY = ["product_id", "region"]
DATED_KEY = KEY + ["insert_date"]


def distinct_rows(history: DataFrame) -> DataFrame:
    return history.select(schemas.HISTORY_COLUMNS).distinct()


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Distinct rows of each key at its latest date, with ``n_versions`` rows on that date."""
    rows = distinct_rows(history)
    per_key = Window.partitionBy(*KEY)
    per_key_date = Window.partitionBy(*DATED_KEY)
    return (
        rows.withColumn("_latest", F.max("insert_date").over(per_key))
        .filter(F.col("insert_date") == F.col("_latest"))
        .withColumn("n_versions", F.count(F.lit(1)).over(per_key_date))
        .select(*schemas.HISTORY_COLUMNS, "n_versions")
    )


def rerun_conflicts(history: DataFrame) -> DataFrame:
    """Keys stored two or more times for one date: rows, distinct versions, least and greatest sum."""
    versions = history.groupBy(*schemas.HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*DATED_KEY)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("sum_sales").alias("min_sum"),
            F.max("sum_sales").alias("max_sum"),
        )
        .filter(F.col("n_rows") > 1)
    )


def missing_weeks(history: DataFrame, weekday: str = "Tue") -> DataFrame:
    """Run dates (every ``weekday`` between the first and last published date) with no rows.

    ``weeks_since_previous`` counts whole weeks back to the latest earlier published date.
    The calendar has one row per week of history, so its window is small.
    """
    dates = history.select("insert_date").distinct()
    bounds = dates.agg(F.min("insert_date").alias("lo"), F.max("insert_date").alias("hi"))
    first = F.next_day(F.date_sub("lo", 1), weekday)
    weekly = F.when(first <= F.col("hi"), F.sequence(first, F.col("hi"), F.expr("INTERVAL 7 DAYS")))
    calendar = bounds.select(F.explode(weekly).alias("run_date"))
    marked = calendar.join(
        dates.select(F.col("insert_date").alias("run_date"), F.lit(True).alias("_published")),
        "run_date",
        "full",
    )
    in_order = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.max(F.when(F.col("_published"), F.col("run_date"))).over(in_order)
    return (
        marked.withColumn("_previous", previous)
        .filter(F.col("_published").isNull())
        .select(
            F.col("run_date").alias("missing_date"),
            F.floor(F.datediff("run_date", "_previous") / 7).cast("int").alias("weeks_since_previous"),
        )
    )


def unambiguous_rows(history: DataFrame) -> DataFrame:
    """Distinct rows of keys and dates that hold exactly one distinct row."""
    rows = distinct_rows(history)
    return (
        rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*DATED_KEY)))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )


def week_over_week(history: DataFrame) -> DataFrame:
    """Revenue change per key between consecutive unambiguous published dates."""
    order = Window.partitionBy(*KEY).orderBy("insert_date")
    rows = unambiguous_rows(history)
    return rows.select(
        *DATED_KEY,
        "sum_sales",
        F.lag("insert_date").over(order).alias("prev_date"),
        F.lag("sum_sales").over(order).alias("prev_sum"),
    ).select(
        *DATED_KEY,
        "sum_sales",
        "prev_date",
        "prev_sum",
        (F.col("sum_sales").cast("long") - F.col("prev_sum").cast("long")).alias("change"),
        F.floor(F.datediff("insert_date", "prev_date") / 7).cast("int").alias("weeks"),
    )


def region_trend(history: DataFrame) -> DataFrame:
    """Published revenue per (date, region) over distinct rows, as a weekly series."""
    per_product = distinct_rows(history).groupBy("insert_date", "region", "product_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum(F.col("count_sales").cast("long")).alias("_sales"),
        F.sum(F.col("sum_sales").cast("long")).alias("_revenue"),
    )
    return per_product.groupBy("insert_date", "region").agg(
        F.count("product_id").alias("n_products"),
        F.max("_versions").cast("long").alias("n_versions"),
        F.sum("_sales").alias("total_sales"),
        F.sum("_revenue").alias("total_revenue"),
    )


def latest_published(history: DataFrame) -> DataFrame:
    """Distinct rows of the most recent insert_date in history."""
    rows = distinct_rows(history)
    last = rows.agg(F.max("insert_date").alias("_last"))
    return rows.join(F.broadcast(last), rows["insert_date"] == last["_last"]).drop("_last")


def summary_vs_latest(summary: DataFrame, history: DataFrame) -> DataFrame:
    """This week's summary against the latest published snapshot, matched on (product, region).

    A full outer equi-join: NULL keys match nothing, and a key with two different published
    rows yields two rows. Both sides have one row per group, so the join is small.
    """
    now = summary.select(
        F.col("product_id").alias("_p_now"),
        F.col("region").alias("_r_now"),
        F.col("count_sales").alias("count_now"),
        F.col("sum_sales").alias("sum_now"),
    )
    prev = latest_published(history).select(
        F.col("product_id").alias("_p_prev"),
        F.col("region").alias("_r_prev"),
        F.col("count_sales").alias("count_prev"),
        F.col("sum_sales").alias("sum_prev"),
    )
    joined = now.join(
        prev, (now["_p_now"] == prev["_p_prev"]) & (now["_r_now"] == prev["_r_prev"]), "full"
    )
    return joined.select(
        F.when(F.col("count_now").isNotNull(), F.col("_p_now")).otherwise(F.col("_p_prev")).alias("product_id"),
        F.when(F.col("count_now").isNotNull(), F.col("_r_now")).otherwise(F.col("_r_prev")).alias("region"),
        "count_now",
        "sum_now",
        "count_prev",
        "sum_prev",
        (F.col("sum_now") - F.col("sum_prev").cast("long")).alias("sum_change"),
    )


def ordered_between(history: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """History rows with ``from_date <= insert_date <= to_date`` in date order.

    On a date-partitioned history the range filter prunes partitions at planning time; on
    a flat file it is pushed into the Parquet scan.
    """
    rows = history
    if from_date is not None:
        rows = rows.filter(F.col("insert_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        rows = rows.filter(F.col("insert_date") <= F.lit(to_date).cast("date"))
    return rows.select(schemas.HISTORY_COLUMNS).orderBy("insert_date")
