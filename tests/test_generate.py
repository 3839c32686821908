import pytest
from pyspark.sql import functions as F

from tillroll.sources import generate


@pytest.fixture(scope="module")
def catalog(spark):
    return generate.generate_products(spark, 10, seed=42)


def test_catalog_prices(spark):
    prices = generate.generate_products(spark, 20_000, seed=1)
    stats = prices.agg(F.min("product_price"), F.avg("product_price"),
                       F.avg((F.col("product_price") == 10).cast("int")),
                       F.avg((F.col("product_price") > 1000).cast("int"))).collect()[0]
    assert stats[0] == 10.0
    assert stats[1] == pytest.approx(250.2, rel=0.03)
    assert stats[2] == pytest.approx(0.039, abs=0.01)
    assert stats[3] == pytest.approx(0.018, abs=0.01)


def test_same_rows_under_any_partitioning(spark, catalog):
    a = generate.generate_sales(spark, catalog, 5000, seed=7, num_partitions=1).collect()
    b = generate.generate_sales(spark, catalog, 5000, seed=7, num_partitions=13).collect()
    assert sorted(a) == sorted(b)
    c = generate.generate_sales(spark, catalog, 5000, seed=8, num_partitions=3).collect()
    assert sorted(a) != sorted(c)


def test_distributions(spark, catalog):
    n = 200_000
    sales = generate.generate_sales(spark, catalog, n, seed=42)
    prices = {r.product_id: r.product_price for r in catalog.collect()}
    s = sales.agg(
        F.count(F.lit(1)), F.countDistinct("sale_id"), F.min("sale_id"), F.max("sale_id"),
        F.avg("quantity"), F.avg((F.col("quantity") == 1).cast("int")), F.min("quantity"),
        F.min("sale_date"), F.max("sale_date"), F.min("customer_id"), F.max("customer_id"),
        F.avg("customer_id"),
    ).collect()[0]
    assert (s[0], s[1], s[2], s[3]) == (n, n, 1, n)
    assert s[4] == pytest.approx(1.90, rel=0.02)
    assert s[5] == pytest.approx(0.593, abs=0.01)
    assert s[6] == 1
    assert str(s[7]) == "2023-01-01" and str(s[8]) == "2024-07-31"
    assert s[9] >= 1 and s[10] <= 100_000 and s[11] == pytest.approx(50_000, rel=0.02)
    shares = {r.region: r["count"] / n for r in sales.groupBy("region").count().collect()}
    assert set(shares) == {"North", "South", "East", "West"}
    assert all(abs(v - 0.25) < 0.01 for v in shares.values())
    per_product = {r.product_id: r["count"] / n for r in sales.groupBy("product_id").count().collect()}
    assert set(per_product) == set(prices) and all(abs(v - 0.1) < 0.01 for v in per_product.values())
    bad = sales.join(catalog, "product_id").filter(
        F.col("sale_amount") != F.round(F.col("product_price") * F.col("quantity"), 0).cast("int")
    )
    assert bad.count() == 0
    assert sales.filter(F.greatest(*[F.col(c).isNull() for c in sales.columns])).count() == 0


def test_load_stores_every_row_and_resume(spark, scratch, catalog):
    staging = f"{scratch}/staging"
    generate.load_staging_batches(spark, catalog, staging, 1501, seed=3, batch_size=500)
    full = generate.read_generated_staging(spark, staging).drop("loaded_at")
    assert full.count() == 1501 and full.select("sale_id").distinct().count() == 1501
    # A stopped attempt: batches 0 and 1 committed, half of batch 2 written.
    stopped = f"{scratch}/stopped"
    generate.load_staging_batches(spark, catalog, stopped, 1501, seed=3, batch_size=500, batches=range(2))
    (generate.generate_sales(spark, catalog, 1501, seed=3, first_id=1001, last_id=1250)
     .withColumn("loaded_at", F.current_timestamp())
     .withColumn("load_batch", generate.batch_of(F.col("sale_id"), 500))
     .write.mode("append").partitionBy("load_batch").parquet(stopped))
    before = {r.sale_id: r for r in generate.read_generated_staging(spark, stopped).collect()}
    assert sorted(r[0] for r in generate.missing_batches(spark, stopped, 1501, 500).collect()) == [2, 3]
    generate.resume_staging_load(spark, catalog, stopped, 1501, seed=3, batch_size=500)
    assert generate.missing_batches(spark, stopped, 1501, 500).isEmpty()
    generate.resume_staging_load(spark, catalog, stopped, 1501, seed=3, batch_size=500)
    after = generate.read_generated_staging(spark, stopped)
    assert sorted(after.drop("loaded_at").collect()) == sorted(full.collect())
    kept = {r.sale_id: r for r in after.filter(F.col("sale_id") <= 1000).collect()}
    assert all(kept[i] == before[i] for i in range(1, 1001))


def test_a_stopped_load_keeps_its_finished_batches(spark, scratch):
    # The load is made to stop in its last batch.
    staging = f"{scratch}/staging"
    catalog = generate.generate_products(spark, 10, seed=42)
    full = generate.generate_sales(spark, catalog, 4000, seed=5)
    last = full.agg(F.max("sale_id")).first()[0]
    batch = 200
    ids = spark.range(0, last // batch, numPartitions=last // batch).withColumnRenamed("id", "load_batch")
    rows = generate._batch_sales(ids, catalog, last, 5, batch)
    stop = F.when(F.col("sale_id") == 3_900, F.raise_error(F.lit("made-up stop"))).otherwise(F.col("sale_id"))
    writer = generate._appended(rows.withColumn("sale_id", stop))
    with pytest.raises(Exception, match="made-up stop"):
        writer.parquet(staging)
    missing = {r[0] for r in generate.missing_batches(spark, staging, last, batch).collect()}
    assert 19 in missing and len(missing) < 20
    generate.resume_staging_load(spark, catalog, staging, last, seed=5, batch_size=batch)
    assert generate.read_generated_staging(spark, staging).drop("loaded_at").exceptAll(full).isEmpty()
    assert generate.read_generated_staging(spark, staging).count() == last
