import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rows import d, sales_df
from tillroll.operators import cleaning, reports, sketches
from tillroll.sources import tables


@pytest.fixture(scope="module")
def clean001(spark, sf001):
    return cleaning.clean_sales(tables.staging(spark, sf001)).cache()


def test_approx_distinct_within_bound(spark, clean001):
    est = sketches.approx_distinct_customers(clean001)
    exact = reports.distinct_customers_by_group(clean001)
    joined = est.join(exact, [est.product_id.eqNullSafe(exact.product_id), est.region.eqNullSafe(exact.region)])
    rows = joined.select("est_customers", "n_customers", est.n_sales.alias("a"), exact.n_sales.alias("b")).collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        assert abs(r.est_customers - r.n_customers) <= max(2, 0.05 * r.n_customers)
        assert r.a == r.b


def test_unit_price_quantiles_rank_bound(spark, sf001):
    rows = cleaning.repair_input(tables.staging(spark, sf001))
    out = sketches.approx_unit_price_quantiles(rows).collect()
    prices = np.sort(np.array([r.p for r in rows.select(
        F.try_divide(F.col("sale_amount").cast("double"), F.col("quantity").cast("double")).alias("p")).collect()
        if r.p is not None]))
    n = len(prices)
    last = -np.inf
    slack = 0.001 * n + 1
    for r in out:
        # Many prices are tied (thousands equal 10.0), so the value's ranks form an interval:
        # below = prices < v, at_most = prices <= v. The target rank must fall inside it.
        below = np.searchsorted(prices, r.price, side="left")
        at_most = np.searchsorted(prices, r.price, side="right")
        assert below - slack <= r.quantile * n <= at_most + slack
        assert r.price >= last
        last = r.price


def test_median_ticket_rank_bound(spark, clean001):
    out = sketches.approx_median_ticket(clean001).collect()
    amounts = clean001.select("product_id", "region", "sale_amount").toPandas()
    groups = {k: np.sort(g.dropna().to_numpy()) for k, g in amounts.groupby(["product_id", "region"], dropna=False)["sale_amount"]}
    checked = 0
    for r in out:
        key = (np.nan if r.product_id is None else r.product_id, np.nan if r.region is None else r.region)
        vals = next((v for k, v in groups.items() if all((a == b) or (pd.isna(a) and pd.isna(b)) for a, b in zip(k, key))), None)
        assert vals is not None
        assert r.n_amounts == len(vals)
        if len(vals):
            # Amounts repeat (price times quantity), so ranks of a value form an interval.
            below = np.searchsorted(vals, r.median_amount, side="left")
            at_most = np.searchsorted(vals, r.median_amount, side="right")
            slack = 0.01 * len(vals) + 1
            assert below - slack <= len(vals) / 2 <= at_most + slack
            checked += 1
    assert checked > 100


def test_heavy_hitters(spark):
    # 40 rows of customer 1 (4%), 12 of customer 2 (1.2%), 3 of customer 3 (0.3%); the rest
    # are single buyers.
    def buyer(i):
        return 1 if i <= 40 else 2 if i <= 52 else 3 if i <= 55 else 1000 + i

    rows = [(i, buyer(i), 1, 1, d("2024-01-01"), 10, "North") for i in range(1, 1001)]
    out = {r.customer_id: r for r in sketches.heavy_hitter_customers(sales_df(spark, rows), 0.01, 0.005).collect()}
    assert set(out) == {1, 2}
    assert out[1].est_sales == 40 and out[1].est_share == pytest.approx(0.04)


def test_heavy_hitters_on_clean_sales(spark, clean001):
    out = {r.customer_id: r.est_sales for r in sketches.heavy_hitter_customers(clean001).collect()}
    exact = reports.customer_totals(clean001).select("customer_id", "n_sales")
    n = clean001.filter(F.col("customer_id").isNotNull()).count()
    for r in exact.collect():
        if r.n_sales >= 0.001 * n:
            assert r.customer_id in out
        if r.n_sales < 0.0005 * n:
            assert r.customer_id not in out
        if r.customer_id in out:
            assert abs(out[r.customer_id] - r.n_sales) <= 0.0005 * n


def test_sampled_summary_is_stable_and_close(spark, clean001):
    a = sorted(sketches.sampled_summary(clean001, 0.1, 5).collect(), key=repr)
    b = sorted(sketches.sampled_summary(clean001.repartition(7), 0.1, 5).collect(), key=repr)
    assert a == b
    total = sum(r.est_count for r in a)
    assert total == pytest.approx(clean001.count(), rel=0.05)


def _brute_trimmed(prices):
    kept = np.array(prices, dtype=float)
    passes = 0
    while True:
        mu, sigma = kept.mean(), kept.std()
        keep = np.abs(kept - mu) <= 3 * sigma
        if keep.all():
            return mu, len(kept), passes
        kept = kept[keep]
        passes += 1
