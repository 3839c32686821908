"""Properties of cleaning and summarising, checked on generated staging rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import LATER, LOAD, staging_df
from tillroll.functions import average_one_decimal
from tillroll.operators import cleaning, summary

# each example is a Spark job, so failing ones aren't made smaller
SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.reuse, Phase.generate]
)

sale = st.tuples(
    st.integers(1, 30),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(-2, 6)),
    st.one_of(st.none(), st.dates(dt.date(2023, 1, 1), dt.date(2024, 7, 31))),
    st.one_of(st.none(), st.integers(-500, 20_000)),
    st.one_of(st.none(), st.sampled_from(["North", "South", "East", "West", " East", "north", "Central"])),
)


def _unique_ids(rows):
    seen, out = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


@SETTINGS
@given(st.lists(sale, min_size=1, max_size=25).map(_unique_ids), st.data())
def test_repeats_in_a_batch_change_nothing(spark, rows, data):
    repeated = rows + data.draw(st.lists(st.sampled_from(rows), max_size=10))
    a = sorted(cleaning.clean_sales(staging_df(spark, rows)).collect(), key=repr)
    b = sorted(cleaning.clean_sales(staging_df(spark, repeated)).collect(), key=repr)
    assert a == b


@SETTINGS
@given(st.lists(sale, min_size=1, max_size=25).map(_unique_ids), st.data())
def test_later_load_wins_and_totals_add_up(spark, rows, data):
    resent = data.draw(st.lists(st.sampled_from(rows), max_size=5))
    corrected = [r[:5] + (None if r[5] is None else r[5] + 1,) + r[6:] for r in resent]
    staging = staging_df(spark, [r + (LOAD,) for r in rows] + [r + (LATER,) for r in corrected])
    clean = cleaning.clean_sales(staging)
    amounts = {r.sale_id: r for r in clean.collect()}
    kept = [r for r in rows if r[6] is None or len(r[6].rstrip(" ")) <= 5]
    assert set(amounts) == {r[0] for r in kept}
    latest = {r[0]: r for r in kept}
    latest.update({r[0]: r for r in corrected if r[0] in latest})
    for sid, r in latest.items():
        got = amounts[sid]
        assert (got.customer_id, got.product_id, got.quantity, got.sale_date, got.region) == (r[1], r[2], r[3], r[4], r[6])
    out = summary.sales_summary(clean)
    totals = out.agg(F.sum("count_sales"), F.sum("sum_sales")).collect()[0]
    assert (totals[0] or 0) == len(latest)
    assert totals[1] == clean.agg(F.sum(F.col("sale_amount").cast("long"))).collect()[0][0]


@SETTINGS
@given(st.lists(st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_average_is_exact_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "s BIGINT, n BIGINT").select("s", "n", average_one_decimal("s", "n").alias("a"))
    for r in df.collect():
        expected = (Decimal(r.s) / Decimal(r.n)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert r.a == expected
