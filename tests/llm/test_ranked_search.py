"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from tillroll.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(texts, items, best):
    counts = [Counter(_terms(t)) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    found = set()
    for item, text in items:
        scores = []
        for doc, (count, size) in enumerate(zip(counts, sizes)):
            score = 0
            for term in _terms(text):
                if tf := count[term]:
                    df = sum(term in c for c in counts)
                    m = 100 - 25 + (25 * size * n) // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * ((1000000000 * tf) // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)}
    return found


def _texts(n):
    """Texts of a few common and many rare words, with copies."""
    draw = random.Random(2)
    words = ["the", "The", "of", "Été", "été", "x1", "日本"] * 6 + [f"w{i}" for i in range(120)]
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randint(0, 30))) for _ in range(n)]
    return [None, "", "... !", "the " * 3000, *texts, *texts[:60], *[texts[5]] * 40]


ITEMS = [(0, "the the of"), (1, "w1 w2 w3 THE été"), (2, "Été w7"), (3, ""), (4, None), (5, "nowhere"), (6, "w9 nowhere 日本"), (6, "w9")]


@pytest.mark.parametrize("block_bits, owners", [(12, 4), (5, 3)])
def test_equals_scoring_every_document(spark, monkeypatch, block_bits, owners):
    monkeypatch.setattr(ranked_search, "BLOCK_BITS", block_bits)
    texts = _texts(300)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = ranked_search.search(documents(spark, texts).repartition(3), items, best=7, owners=owners).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _ranked(texts, ITEMS, 7)


def test_bundles_change_nothing(spark, monkeypatch):
    texts = _texts(50)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    monkeypatch.setattr(ranked_search, "BUNDLE_TERMS", 1000)
    found = ranked_search.search(documents(spark, texts), items).collect()
    assert {tuple(r) for r in found} == _ranked(texts, ITEMS, 20)


def test_repeated_documents_null_keys_and_empty_tables(spark):
    docs = documents(spark, ["a b", "a"]).withColumn("rank", F.lit("x"))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    items = docs.selectExpr("'q' item_id", "'b' text", "1 score").limit(1)
    found = ranked_search.search(docs, items).collect()
    assert sorted((r["rank"], r["doc_id"]) for r in found if r["doc_id"] is not None) == [(2, 0), (3, 0)]
    assert [r["rank"] for r in found if r["doc_id"] is None] == [1]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
