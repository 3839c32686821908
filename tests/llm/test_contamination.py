"""Benchmark matches against a search of every window in every document."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tillroll.llm import contamination
from tests.llm.rows import documents


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(text, items, window=10):
    document, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(window, len(theirs))
        for i in range(len(theirs) - size + 1) if theirs else []:
            for j in range(len(document) - size + 1):
                if document[j : j + size] == theirs[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(document), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_matches_every_window(spark):
    draw = random.Random(8)
    vocabulary = ["the", "of", "The", "É", "é", "a1", *[f"w{i}" for i in range(30)]]

    def pick(n):
        return [draw.choice(vocabulary) for _ in range(n)]

    passages = [pick(n) for n in (10, 11, 14, 25, 60, 60, 9, 2, 1)]
    passages += [["the"] * 12, ["absent"] + pick(12), passages[3]]
    items = [(i, draw.choice([" ", ", "]).join(p)) for i, p in enumerate(passages)] + [(98, None), (99, "-- ")]
    texts = [None, "", "...", "the " * 3_000]
    for _ in range(150):
        parts = []
        for _ in range(draw.randint(1, 4)):
            p = draw.choice(passages)
            begin = draw.randrange(len(p))
            parts += pick(draw.randint(0, 20)) + p[begin : begin + draw.randint(1, 40)]
        texts.append(draw.choice([" ", "\n"]).join(parts))
    texts.append(texts[-1])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r[0]: tuple(r)[1:6] for r in contamination.contamination_report(documents(spark, texts), benchmark).collect()}
    assert found == {i: expected(t, items) for i, t in enumerate(texts)}
    turns = contamination.find_contamination(documents(spark, texts), benchmark, broadcast_bytes=20_000)
    assert {r["document"]["key"]: (r["n_words"], r["n_hit"], len(r["items"])) for r in turns.collect()} == {k: v[:3] for k, v in found.items()}


def test_near_matches_ignore_order(spark):
    item = "one two three four five six seven eight nine ten"
    docs = documents(spark, ["two one three four five six seven eight ten nine", "one of many two", item])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    items = contamination.distinct_items(benchmark, "item_id", "text")
    anchors = contamination.rarest_terms(items, contamination.term_frequencies(docs, items, "text"))
    index = contamination.positional_index(docs, anchors, "doc_id", "text")
    near = contamination.near_matches(index, anchors).select(F.col("document.key")).distinct().collect()
    assert sorted(r[0] for r in near) == [0, 2]


def test_edited_passages_are_returned(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    edited = ["two one three four five six seven eight ten nine twelve eleven", "one two three four five OTHER seven eight nine ten eleven twelve"]
    # no document has the word "absent"
    benchmark = spark.createDataFrame([(1, item), (2, "red green blue absent pink grey black white brown gold")], "item_id long, text string")
    texts = [*edited, "red green blue changed pink grey black white brown gold", "one of many two", item]
    rows = contamination.find_contamination(documents(spark, texts), benchmark).collect()
    assert {r["document"]["key"]: (r["items"], r["near_items"]) for r in rows} == {
        0: ([], ["1"]), 1: ([], ["1"]), 2: ([], ["2"]), 3: ([], []), 4: (["1"], ["1"])
    }


def test_short_items_match_only_as_they_are(spark):
    benchmark = spark.createDataFrame([(1, "the answer"), (2, "one two three four five")], "item_id long, text string")
    texts = ["please answer the phone", "this is the answer", "one two three four six", "five four three two one"]
    rows = contamination.find_contamination(documents(spark, texts), benchmark).collect()
    assert {r["document"]["key"]: (r["items"], r["near_items"]) for r in rows} == {0: ([], []), 1: (["1"], []), 2: ([], []), 3: ([], [])}


def test_most_edited_passages_are_found(spark):
    draw = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)]
    common = ["the", "of", "and", "in"]

    def pick(n):
        return [draw.choice(common if draw.random() < 0.4 else vocabulary) for _ in range(n)]

    items = [pick(draw.randint(20, 50)) for _ in range(60)]
    texts = []
    for item in items:  # every tenth word is another one, and two neighbours change places
        edited = [draw.choice(vocabulary) if i % 10 == 9 else w for i, w in enumerate(item)]
        edited[4:6] = edited[5], edited[4]
        texts.append(" ".join(pick(30) + edited + pick(30)))
    clean = [" ".join(pick(120)) for _ in range(200)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    rows = contamination.find_contamination(documents(spark, texts + clean), benchmark).collect()
    near = {r["document"]["key"]: r["near_items"] for r in rows}
    assert sum(near[i] == [str(i)] for i in range(60)) >= 54
    assert all(near[i] == [] for i in range(60, 260))


def test_odd_tables(spark):
    benchmark = spark.createDataFrame([(1, "a b"), (None, "a b"), (2, None)], "item_id long, text string")
    clash = documents(spark, ["x a b", "x a b", None]).selectExpr("1L doc_id", "text", "'t' term", "'w' words", "'d' document")
    rows = contamination.contamination_report(clash, benchmark).collect()
    assert sorted((r["n_words"], r["n_hit"], r["n_items"]) for r in rows) == [(0, 0, 0), (3, 2, 1), (3, 2, 1)]
    assert contamination.contamination_report(clash.limit(0), benchmark).count() == 0
    assert [r["contaminated"] for r in contamination.contamination_report(clash, benchmark.limit(0)).collect()] == [False] * 3
