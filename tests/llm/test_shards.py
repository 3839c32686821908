"""Contiguous shards of equal size."""

import random
import zlib

from pyspark.sql import functions as F

from tests.llm.rows import documents
from tillroll.llm import ordering, shards


def _cut(sizes, n):
    total, begins, out = sum(sizes), 0, []
    for size in sizes:
        out.append((2 * begins + size) * n // (2 * total))
        begins += size
    return out


def test_shards_follow_the_running_size(spark):
    draw = random.Random(1)
    texts = [None, "", "é" * 5000, *["w" * draw.randint(0, 400) for _ in range(500)], None, "same", "same"]
    docs = documents(spark, texts).repartition(7).persist()
    rows = docs.select("doc_id", "text").collect()
    found = {r["doc_id"]: r for r in shards.shard_report(docs, 24).collect()}
    sizes = [len((r["text"] or "").encode()) + 8 for r in rows]
    slots = {}
    for r, size, shard in zip(rows, sizes, _cut(sizes, 24)):
        slot = slots[shard] = slots.get(shard, -1) + 1
        crc = zlib.crc32((r["text"] or "").encode())
        assert tuple(found[r["doc_id"]]) == (r["doc_id"], size, crc, "bytes", shard, slot, None)
    docs.unpersist()


def test_totals_go_on_across_runs(spark, monkeypatch):
    monkeypatch.setattr(ordering, "RUN_BITS", 3)
    monkeypatch.setattr(ordering, "STRETCH_BITS", 2)
    rows = ordering.sorted_rows(spark.range(200).select((F.col("id") * 37 % 200).alias("n")), "n")
    found = ordering.with_totals_before(rows, total=F.col("n")).collect()
    assert sorted((r["n"], r["row"], r["total"]) for r in found) == [(n, n, n * (n - 1) // 2) for n in range(200)]


def test_written_shards_hold_every_row_in_order(spark, scratch):
    docs = documents(spark, ["a" * (i % 50) for i in range(300)]).withColumn("row", F.lit(1)).withColumn("size", F.lit("x"))
    shards.write_shards(docs, 4, scratch)
    back = spark.read.parquet(scratch)
    assert back.drop("shard").exceptAll(docs).isEmpty() and back.count() == 300
    for shard in range(4):
        ids = [r["doc_id"] for r in spark.read.parquet(f"{scratch}/shard={shard}").collect()]
        assert ids == sorted(ids)


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a", "b"])
    assert sorted(r["slot"] for r in shards.shard_report(docs.union(docs), 1).collect()) == [0, 1, 2, 3]
    assert shards.shard_report(docs.limit(0)).count() == 0
    nothing = docs.selectExpr("cast(null as bigint) doc_id", "cast(null as string) text", "7 shard")
    assert [r["size"] for r in shards.shard_report(nothing).collect()] == [8, 8]
