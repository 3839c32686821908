import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import d, sales_df, staging_df
from tillroll import schemas
from tillroll.operators import summary
from tillroll.sources import storage


def _summary_rows(spark):
    rows = [(1, 1, 1, 1, d("2024-01-01"), 10, "North"), (2, 2, 2, 1, d("2024-01-01"), 20, "South"),
            (3, 3, 3, 1, d("2024-01-01"), 30, "East")]
    return summary.sales_summary(sales_df(spark, rows))


def test_replace_table_keeps_previous_version_on_failure(spark, scratch):
    table = f"{scratch}/t"
    first = spark.range(3).withColumnRenamed("id", "sale_id")
    storage.replace_table(first, table)
    failing = spark.range(5).select(
        F.when(F.col("id") == 4, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("id")).alias("sale_id")
    )
    with pytest.raises(Exception):
        storage.replace_table(failing, table)
    assert sorted(r.sale_id for r in storage.read_table(spark, table).collect()) == [0, 1, 2]
    assert len(storage.committed_versions(spark, table)) == 1


def test_uncommitted_version_is_never_read(spark, scratch):
    table = f"{scratch}/t"
    storage.replace_table(spark.range(2), table)
    spark.range(100).write.parquet(f"{table}/v-9999999999999-stopped")
    assert storage.read_table(spark, table).count() == 2


def test_command_line_weekly_run(spark, scratch):
    from tillroll import cli

    rows = [(i, i, 1 + i % 3, 1, d("2024-01-01"), 10 * i, ["North", "South"][i % 2]) for i in range(1, 30)]
    staging = f"{scratch}/staging.parquet"
    staging_df(spark, rows).write.parquet(staging)
    args = ["weekly", "--run-date", "2024-08-06", "--staging", staging, "--clean", f"{scratch}/sales",
            "--summary", f"{scratch}/aggr", "--history", f"{scratch}/history"]
    assert cli.main(args) == 0
    assert storage.read_history_store(spark, f"{scratch}/history").count() == 6


def test_command_line_generate_and_resume(spark, scratch):
    from tillroll import cli
    from tillroll.sources import generate

    staging = f"{scratch}/gen"
    assert cli.main(["generate", "--staging", staging, "--num-sales", "1000", "--num-products", "5"]) == 0
    assert cli.main(["generate", "--staging", staging, "--num-sales", "1000", "--num-products", "5", "--resume"]) == 0
    assert generate.read_generated_staging(spark, staging).count() == 1000


def test_catalog_table_follows_committed_versions(spark, scratch):
    from tillroll.sources import tables

    table = f"{scratch}/aggr"
    storage.replace_table(_summary_rows(spark), table, schemas.SUMMARY)
    storage.publish_to_catalog(spark, table, "weekly_summary_test")
    assert spark.table("weekly_summary_test").count() == 3
    storage.replace_table(_summary_rows(spark).limit(2), table, schemas.SUMMARY)
    storage.publish_to_catalog(spark, table, "weekly_summary_test")
    assert tables.read_catalog_table(spark, "weekly_summary_test", schemas.SUMMARY).count() == 2
    spark.sql("DROP TABLE weekly_summary_test")


def test_regions_are_told_by_their_letters(spark):
    names = ["North", " north ", "SOUTH", "eAsT", "West", "wеst", "Nort", "", None, "\tEast", "North South"]  # one has a Cyrillic letter
    rows = spark.createDataFrame([(n,) for n in names], "region string")
    found = [r[0] for r in rows.select(summary.standard_region()).collect()]
    assert found == ["North", "North", "South", "East", "West", None, None, None, None, None, None]


def test_only_versions_in_use_are_needed(spark, scratch):
    table = f"{scratch}/t"
    rows = spark.range(10).withColumn("part", F.col("id") % 2)
    storage.replace_partitions(rows, table, "part")
    storage.replace_partitions(rows.where("part = 1"), table, "part")
    assert storage.unused_versions(spark, table) == []
    storage.replace_partitions(rows.where("part = 1"), table, "part")
    assert [v.split("/")[-1] for v in storage.unused_versions(spark, table)] == storage.committed_versions(spark, table)[1:2]
    assert set(storage.current_folders(spark, table)) == {"part=0", "part=1"}
