"""What the weekly figures were after each load batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll import schemas
from tillroll.functions import round_half_away, saturating_int, unit_price
from tillroll.operators.cleaning import PRICE_LIMIT, without_quarantine
from tillroll.workspace import stored

_GROUP = ["product_id", "region"]


def _changes(staging: DataFrame, limit: float) -> DataFrame:
    """By how much each load changed the clean sales, per group and kind of repair.

    A row counts from its own load up to the next one that has its sale_id. ``quantity`` is kept
    for sales that get the mean price, whose amount depends on the load it is asked for.
    """
    micros = F.unix_micros("loaded_at")
    rows = without_quarantine(staging).repartition("sale_id").groupBy(*schemas.SALE_COLUMNS, micros.alias("load")).agg(F.lit(1).alias("_"))
    later = Window.partitionBy("sale_id").orderBy("load").rangeBetween(1, Window.unboundedFollowing)
    price = unit_price()
    kind = F.when(price > limit, "outlier").when(F.col("sale_amount").isNull(), "missing").otherwise("stored")
    begin = F.struct(F.col("load"), F.lit(1).alias("sign"))
    end = F.struct(F.min("load").over(later).alias("load"), F.lit(-1).alias("sign"))
    counted = rows.select(
        *_GROUP,
        "sale_amount",
        kind.alias("kind"),
        F.when(price > limit, F.col("quantity")).alias("quantity"),
        F.when(price <= limit, price).alias("price"),
        F.array(begin, end).alias("times"),
    )
    signed = counted.select("*", F.inline("times")).where(F.col("load").isNotNull())
    sign = F.col("sign")
    return signed.groupBy("load", *_GROUP, "kind", "quantity").agg(
        F.sum(sign).alias("n"),
        F.sum(F.when(F.col("kind") == "stored", sign * F.col("sale_amount").cast("long"))).alias("amount"),
        F.sum(F.when(F.col("price").isNotNull(), sign)).alias("inliers"),
        F.sum(sign * F.col("price")).alias("prices"),
    )


def figures_by_load(staging: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    """For each ``loaded_at`` what cleaning and summarising all rows up to it gives: sales, revenue,
    mean price, groups, and how many of those already have their final figures.

    Staging is gone through once, whatever the number of loads: what each load changed is summed per
    group, and running totals over the loads give the figures. A sale_id with different rows in its
    latest load doesn't stop this; all of them count.
    """
    changes = stored(_changes(staging, limit), "load_changes")
    # also loads whose rows were all set aside; one row per load
    loads = stored(staging.select(F.unix_micros("loaded_at").alias("load")).distinct(), "loads")
    so_far = Window.orderBy("load")

    def total(column: str, window=so_far) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    per_load = loads.join(changes.groupBy("load").agg(F.sum("inliers").alias("inliers"), F.sum("prices").alias("prices")), "load", "left")
    means = per_load.select("load", F.when(total("inliers") > 0, total("prices") / total("inliers")).alias("mean_price"))
    # every group at every load, as most don't change with each
    series = [*_GROUP, "kind", "quantity"]
    grid = changes.select(*series).distinct().crossJoin(F.broadcast(means))
    changed = changes.select(*[F.col(c).alias(f"_{c}") for c in ("load", *series)], "n", "amount")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("load", *series)]
    of_series = Window.partitionBy(*series).orderBy("load")
    states = grid.join(changed, same, "left").select(
        "load", *series, "mean_price", total("n", of_series).alias("n"), total("amount", of_series).alias("amount")
    )
    at_mean = F.when(F.col("kind") == "outlier", F.col("mean_price") * F.col("quantity").cast("double")).otherwise(F.col("mean_price"))
    amount = F.when(F.col("kind") == "stored", F.col("amount")).otherwise(F.col("n") * saturating_int(round_half_away(at_mean)).cast("long"))
    groups = states.where("n > 0").groupBy("load", *_GROUP).agg(F.sum("n").alias("n"), F.sum(amount).alias("amount"))
    final = Window.partitionBy(*_GROUP).orderBy("load").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.last(F.struct("load", "n", "amount")).over(final)
    settled = groups.withColumn("last", last).crossJoin(F.broadcast(loads.agg(F.max("load").alias("latest"))))
    is_final = (F.col("last.load") == F.col("latest")) & (F.col("last.n") == F.col("n")) & F.col("last.amount").eqNullSafe(F.col("amount"))
    figures = settled.groupBy("load").agg(
        F.sum("n").alias("count_sales"), F.sum("amount").alias("sum_sales"), F.count(F.lit(1)).alias("n_groups"), F.count_if(is_final).alias("n_settled")
    )
    return means.join(figures, "load", "left").select(
        F.timestamp_micros("load").alias("loaded_at"),
        F.coalesce("count_sales", F.lit(0)).alias("count_sales"),
        "sum_sales",
        "mean_price",
        F.coalesce("n_groups", F.lit(0)).alias("n_groups"),
        F.coalesce("n_settled", F.lit(0)).alias("n_settled"),
    )
