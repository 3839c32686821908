"""Places of rows in a whole table, and totals over all rows before them.

``monotonically_increasing_id`` numbers rows in order, with gaps between partitions. Totals per
run of rows close the gaps: no task ever goes through more than one run, or through the totals of
a few runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.stored import stored

#: Rows of a run, and runs whose totals are added up together, as powers of two. A partition's
#: number begins at bit 33 of a place.
RUN_BITS = 16
STRETCH_BITS = 20


def placed(rows: DataFrame) -> DataFrame:
    """``rows`` in the order they have, stored with their ``place``."""
    return stored(rows.withColumn("place", F.monotonically_increasing_id()), "placed")


def sorted_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` in the order of ``keys`` over the whole table (NULL first), stored with their ``place``."""
    return placed(rows.repartitionByRange(*keys).sortWithinPartitions(*keys))


def with_totals_before(rows: DataFrame, **values: Column) -> DataFrame:
    """Placed ``rows`` with ``row``, their number from 0 without gaps, and for each of ``values`` its
    total over all rows before."""
    run = F.shiftright("place", RUN_BITS)
    sums = [F.sum(v).alias(f"{n}_in_run") for n, v in values.items()]
    runs = rows.groupBy(run.alias("run")).agg(F.count(F.lit(1)).alias("row_in_run"), *sums)
    names = ["row", *values]
    stretch = F.shiftright("run", STRETCH_BITS).alias("stretch")
    stretches = runs.groupBy(stretch).agg(*[F.sum(f"{n}_in_run").alias(n) for n in names])

    def earlier(window, column: str | Column) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    stretches = stretches.select("stretch", *[earlier(Window.orderBy("stretch"), n).alias(n) for n in names])
    within = Window.partitionBy("stretch").orderBy("run")
    before = runs.withColumn("stretch", stretch).select("run", "stretch", *[earlier(within, f"{n}_in_run").alias(f"{n}_in_stretch") for n in names])
    before = before.join(stretches, "stretch").select("run", *[(F.col(n) + F.col(f"{n}_in_stretch")).alias(f"{n}_before") for n in names])
    found = rows.withColumn("run", run).join(before, "run")
    number = F.col("row_before") + F.col("place").bitwiseAND(F.lit((1 << RUN_BITS) - 1))
    in_order = Window.partitionBy("run").orderBy("place")
    totals = [(F.col(f"{n}_before") + earlier(in_order, v)).alias(n) for n, v in values.items()]
    return found.select(*rows.columns, number.alias("row"), *totals)
