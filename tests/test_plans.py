"""The physical plans have the shape the jobs rely on at scale."""

from tillroll.operators import checks, cleaning, summary
from tillroll.plans import history, reports
from tillroll.sources import tables


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _staging_steps(plan: str) -> tuple[int, int, int]:
    """Scans, shuffles and sorts of the plan that ran."""
    final = plan.split("== Initial Plan ==")[0]
    return final.count("FileScan parquet"), final.count("Exchange hashpartitioning("), final.count(" Sort [")


def test_cleaning_moves_and_sorts_staging_once(spark, sf0001):
    assert _staging_steps(_plan(cleaning.repair_input(tables.staging(spark, sf0001)))) == (1, 1, 1)


def test_key_check_shuffles_only_hashes(spark, sf0001):
    plan = _plan(checks.unique_key_violations(tables.staging(spark, sf0001)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_load_profile_shuffles_staging_once(spark, sf0001):
    plan = _plan(checks.load_batch_profile(tables.staging(spark, sf0001))).split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange hashpartitioning(") == 2
    assert plan.count("Exchange hashpartitioning(loaded_at") == 1  # a few counts per batch


def test_more_rows_are_grouped_in_more_tasks(spark, sf0001, monkeypatch):
    staging = tables.staging(spark, sf0001)
    monkeypatch.setattr(checks, "ROWS_A_TASK", 100)
    tasks = f", {-(-staging.count() // 100)})"
    for df in (checks.duplicate_sales(staging), checks.staging_quality_report(staging, tables.products(spark, sf0001))):
        final = _plan(df).split("== Initial Plan ==")[0]
        moved = [line for line in final.splitlines() if "- Exchange hashpartitioning(sale_id" in line]
        assert len(moved) == 1 and tasks in moved[0]


def test_cleaning_moves_no_hashes(spark, sf0001):
    cleaned = cleaning.repair_input(tables.staging(spark, sf0001))
    below = _plan(cleaned).split("== Initial Plan ==")[0].split("Exchange hashpartitioning(sale_id")[1]
    assert "xxhash64" not in below


def test_narrow_check_reads_only_its_columns(spark, sf0001):
    plan = _plan(checks.region_length_violations(tables.staging(spark, sf0001)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<sale_id:bigint,region:string,loaded_at:timestamp>" in scan


def test_history_range_is_pushed_into_the_scan(spark, sf0001):
    plan = _plan(history.read_history_ordered(spark, sf0001, "2024-01-01", "2024-01-31"))
    assert "PushedFilters: [IsNotNull(insert_date), GreaterThanOrEqual(insert_date,2024-01-01)" in plan


def test_catalog_join_is_broadcast_when_small(spark, sf0001):
    plan = _plan(checks.price_sales(tables.staging(spark, sf0001), tables.products(spark, sf0001)))
    assert "BroadcastHashJoin" in plan


def test_top_customers_use_partial_top_k(spark, sf0001):
    plan = _plan(reports.top_customers_by_revenue(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_group_summary_combines_map_side(spark, sf0001):
    plan = _plan(summary.sales_summary(cleaning.clean_sales(tables.staging(spark, sf0001))))
    assert "partial_count" in plan and "partial_sum" in plan


def test_quality_report_reads_staging_once(spark, sf0001):
    plan = _plan(checks.staging_quality_report(tables.staging(spark, sf0001), tables.products(spark, sf0001)))
    final = plan.split("== Initial Plan ==")[0]
    staging_scans = [line for line in final.splitlines() if "FileScan parquet" in line and "sales_temp" in line]
    assert len(staging_scans) == 1
    assert "ReusedExchange" in final
    # besides staging itself, only totals per product move by key
    shuffles = [line.split("hashpartitioning(")[1].split("#")[0] for line in final.splitlines() if "- Exchange hashpartitioning(" in line]
    assert set(shuffles) <= {"sale_id", "product_id"} and shuffles.count("sale_id") == 1


def test_load_counts_read_and_shuffle_staging_once(spark, sf0001):
    plan = _plan(reports.clean_load_counts(spark, sf0001)).split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning(") == 1
