"""Text statistics against plain loops, and verdicts on planted outliers."""

import random
import re
from itertools import combinations

import numpy as np

from tillroll.llm import quality
from tillroll.llm.quality import judge_quality, text_statistics
from tests.llm.rows import documents, noisy_texts


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), dup, len(repeated)


def test_statistics():
    pieces = ["a ", "b ", "é#", "\n", "\x1c", " ", "x\ty ", " ", "$ "]
    texts = noisy_texts(pieces, 200) + [t * 4 for t in noisy_texts(pieces, 200, seed=6)] + ["", "a " * 9, "a " * 8]
    assert [text_statistics(t) for t in texts] == [plain_statistics(t) for t in texts]


def test_outliers_go_and_normal_texts_stay(spark):
    draw = random.Random(2)
    texts = [" ".join("x" * draw.choice([2, 3, 5, 7]) for _ in range(draw.randint(20, 300))) for _ in range(300)]
    texts = [t + "".join(f" w{i}" for i in range(15)) for t in texts]
    junk = [" ".join(w + "###" for w in t.split()) for t in texts[:12]]
    rare = [texts[5]]
    docs = documents(spark, texts + junk + rare, sources=["big"] * (len(texts) + len(junk)) + [None], langs=["en"] * (len(texts) + len(junk)) + [None])
    kept = {r["doc_id"]: r["kept"] or r["base_failed"] for r in judge_quality(docs).collect()}
    assert [kept[i] for i in range(len(texts), len(texts) + len(junk))] == [False] * len(junk)
    assert all(kept[i] for i in [*range(len(texts)), len(texts) + len(junk)])


def test_finds_the_least_determinant(spark):
    """Against every choice of three quarters of a small group."""
    draw = random.Random(3)
    features, size = list(quality.FEATURES), 12
    least = np.diag([spread**2 for _, spread in quality.FEATURES.values()])
    groups = []
    for _ in range(12):
        centre = [draw.gauss(0, 3) for _ in features]
        rows = [[draw.gauss(c, 1) for c in centre] for _ in range(9)]
        groups.append(rows + [[c + draw.gauss(6, 3) for c in centre] for _ in range(3)])
    rows = [(str(g), *r) for g, some in enumerate(groups) for r in some]
    table = spark.createDataFrame(rows, "g string, " + ", ".join(f"{f} double" for f in features))
    found = {int(r["g"]): r["determinant"] for r in quality.robust_estimates(table, ["g"], prior_rows=0).collect()}
    same = 0
    for g, some in enumerate(groups):
        points = np.array(some)
        choices = [points[list(c)] for c in combinations(range(size), 9)]
        best = min(np.linalg.det(np.cov(c.T, bias=True) * quality.CORE_FACTOR + least) for c in choices)
        assert found[g] >= best * 0.999
        same += found[g] <= best * 1.001
    assert same >= 10


def test_odd_tables(spark):
    docs = documents(spark, [None, "", "word " * 200, "word " * 200]).selectExpr("1L doc_id", "text", "lang", "source", "'x' kept", "'y' group_0")
    assert [(r["base_failed"], r["kept"]) for r in judge_quality(docs).collect()] == [(True, False)] * 4
    assert judge_quality(docs.limit(0)).count() == 0
