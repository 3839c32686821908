import datetime as dt

import pytest

from rows import GOLDEN, GOLDEN_CLEAN, GOLDEN_SUMMARY, LATER, LOAD, d, sales_df, staging_df
from tillroll.operators import cleaning, history, summary
from tillroll.sources import tables


def _clean_map(df):
    return {r.sale_id: r.sale_amount for r in df.collect()}


def test_golden_rows_clean(spark):
    clean = cleaning.clean_sales(staging_df(spark, GOLDEN))
    assert _clean_map(clean) == GOLDEN_CLEAN
    assert clean.count() == 8


def test_golden_mean_price(spark):
    row = cleaning.mean_inlier_price(staging_df(spark, GOLDEN)).collect()[0]
    assert row.mean_price == pytest.approx(272.5)
    assert (row.n_inliers, row.n_outliers) == (4, 1)


def test_golden_summary(spark):
    out = summary.sales_summary(cleaning.clean_sales(staging_df(spark, GOLDEN))).collect()
    got = {(r.product_id, r.region): (r.count_sales, r.sum_sales, float(r.average_sale_amount)) for r in out}
    assert got == GOLDEN_SUMMARY


def test_only_sale_amount_changes(spark):
    staging = staging_df(spark, GOLDEN)
    clean = cleaning.clean_sales(staging).drop("sale_amount")
    before = staging.drop("sale_amount", "loaded_at").distinct()
    assert sorted(clean.collect()) == sorted(before.collect())


def test_no_inliers_leaves_amounts_null(spark):
    clean = cleaning.clean_sales(staging_df(spark, [(1, 1, 1, 1, d("2024-01-01"), 5000, "North")]))
    assert _clean_map(clean) == {1: None}
    out = summary.sales_summary(clean).collect()[0]
    assert (out.count_sales, out.sum_sales, out.average_sale_amount) == (1, None, None)


def test_empty_staging(spark):
    staging = staging_df(spark, [])
    assert cleaning.clean_sales(staging).count() == 0
    assert summary.sales_summary(cleaning.clean_sales(staging)).count() == 0
    assert cleaning.mean_inlier_price(staging).collect()[0].mean_price is None


def test_latest_load_replaces_earlier_version(spark):
    rows = [
        (1, 1, 1, 1, d("2024-01-01"), 100, "North", LOAD),
        (1, 1, 1, 1, d("2024-01-01"), 120, "North", LATER),  # corrected re-send
        (2, 1, 1, 1, d("2024-01-01"), 50, "North", LOAD),
        (2, 1, 1, 1, d("2024-01-01"), 50, "North", LATER),  # retry of the same row
    ]
    assert _clean_map(cleaning.clean_sales(staging_df(spark, rows))) == {1: 120, 2: 50}


def test_conflicting_sale_id_fails(spark):
    rows = [(1, 1, 1, 1, d("2024-01-01"), 100, "North"), (1, 1, 1, 1, d("2024-01-01"), 101, "North")]
    with pytest.raises(Exception, match="different rows"):
        cleaning.clean_sales(staging_df(spark, rows)).collect()


def test_quarantine_region_too_long(spark):
    rows = [
        (1, 1, 1, 1, d("2024-01-01"), 100, "Central"),
        (2, 1, 1, 1, d("2024-01-01"), 100, "West   "),  # trailing spaces do not count
        (3, 1, 1, 1, d("2024-01-01"), 100, "  East "),  # leading spaces do: 6 characters
        (4, 1, 1, 1, d("2024-01-01"), 100, "Nоrth"),  # Cyrillic o: 5 characters, kept
    ]
    assert sorted(_clean_map(cleaning.clean_sales(staging_df(spark, rows)))) == [2, 4]


def test_saturating_repair(spark):
    # m is -1500 here, so m * quantity overflows 32 bits and saturates.
    rows = [
        (1, 1, 1, 1, d("2024-01-01"), -1500, "North"),
        (2, 1, 1, 2_000_000, d("2024-01-01"), 2_100_000_000, "North"),
    ]
    assert _clean_map(cleaning.clean_sales(staging_df(spark, rows))) == {1: -1500, 2: -2147483648}


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([1] * 17 + [2] * 3, 1.2),
        ([-1] * 17 + [-2] * 3, -1.2),
        ([1] * 1249 + [0] * 23751, 0.0),
        ([2_000_000_000, 2_000_000_000], 2_000_000_000.0),
    ],
)
def test_average_rounds_once(spark, amounts, expected):
    rows = [(i + 1, 1, 1, 1, d("2024-01-01"), a, "North") for i, a in enumerate(amounts)]
    out = summary.sales_summary(sales_df(spark, rows)).collect()[0]
    assert float(out.average_sale_amount) == expected
    assert out.sum_sales == sum(amounts)


def test_repair_report_and_counts(spark):
    staging = staging_df(spark, GOLDEN + [(9, 1, 1, 1, d("2024-01-01"), 100, "Central")])
    report = {r.sale_id: (r.reason, r.old_amount, r.new_amount) for r in cleaning.repair_report(staging).collect()}
    assert report == {3: ("outlier", 5005, 1363), 4: ("missing", None, 273)}
    counts = {r.metric: r.value for r in cleaning.clean_load_counts(staging).collect()}
    assert counts == {
        "read": 10,
        "quarantined": 1,
        "superseded": 0,
        "repeats_removed": 1,
        "outliers_replaced": 1,
        "amounts_imputed": 1,
        "written": 8,
    }
    assert counts["read"] == counts["quarantined"] + counts["superseded"] + counts["repeats_removed"] + counts["written"]


def test_quarantine_reasons(spark):
    rows = [
        (1, 1, 1, 1, d("2024-01-01"), 100, "North"),
        (1, 1, 1, 1, d("2024-01-01"), 101, "North"),
        (2, 1, 1, 1, d("2024-01-01"), 100, "Central"),
        (3, 1, 1, 1, d("2024-01-01"), 100, "South"),
    ]
    out = {(r.sale_id, r.sale_amount): r.reasons for r in cleaning.quarantine_reasons(staging_df(spark, rows)).collect()}
    assert out == {(1, 100): ["conflicting_sale_id"], (1, 101): ["conflicting_sale_id"], (2, 100): ["region_too_long"]}


def test_quarantine_split_passes_every_other_row(spark, scratch):
    from tillroll.plans.checks import quarantine_split

    rows = [
        (1, 1, 1, 1, d("2024-01-01"), 100, "North"),
        (1, 1, 1, 1, d("2024-01-01"), 101, "North"),
        (2, 1, 1, 1, d("2024-01-01"), 100, "Central"),
        (3, 1, 1, 1, d("2024-01-01"), 100, "South"),
        (3, 1, 1, 1, d("2024-01-01"), 100, "South"),
    ]
    rejected, passed = quarantine_split(staging_df(spark, rows), f"{scratch}/checked")
    assert rejected.count() == 3
    assert sorted(r.sale_id for r in passed.collect()) == [3, 3]


def test_quarantine_split_with_nothing_rejected(spark, scratch):
    from tillroll.plans.checks import quarantine_split

    rows = [(1, 1, 1, 1, d("2024-01-01"), 100, "North")]
    rejected, passed = quarantine_split(staging_df(spark, rows), f"{scratch}/checked")
    assert rejected.count() == 0 and passed.count() == 1
    assert "reasons" in rejected.columns


def test_one_wednesday_has_no_missing_weeks(spark):
    day = spark.createDataFrame([(dt.date(2024, 7, 31),)], "insert_date date")
    assert history.missing_weeks(day).count() == 0


def test_kept_sales_are_stored_small(spark):
    rows = cleaning.with_mean_price(cleaning.repair_input(staging_df(spark, GOLDEN)))
    files = rows.inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
