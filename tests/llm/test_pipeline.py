"""The stages on documents whose fate is known."""

import random

import pytest

import corpus_pipeline
from tests.llm.rows import documents


@pytest.fixture()
def tables(spark, scratch):
    draw = random.Random(1)
    plain = [" ".join("".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 9))) for _ in range(120)) for _ in range(30)]
    passage = "every one of these twelve plain words belongs to a benchmark question here"
    # the credential is made up for the test
    texts = plain + [plain[0], plain[0], f"{plain[1]} {passage}", f"{plain[2][::-1]} token = 'abcdef0123456789abcd'", "12 34", None]
    docs = documents(spark, texts).selectExpr("*", "'kept' row", "1 number")
    docs.union(docs.limit(1)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        ids.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
        if name != "tokens":
            assert docs.columns == columns
        if name == "secrets":
            masked = docs.where("doc_id = 33").first()
            assert "[ASSIGN]" in masked["text"] and masked["n_chars"] == len(masked["text"]) and "0123456789" not in masked["text"]
    assert ids[0] == sorted([0, *range(34)])
    assert len(ids[1]) == 32 and set(range(1, 30)) < set(ids[1])
    assert set(ids[1]) - set(ids[2]) == {32} and ids[2] == ids[3] == ids[4]


def test_no_documents(spark, tables, scratch):
    empty = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0
