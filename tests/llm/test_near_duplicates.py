"""SimHash groups against all pairs."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import close_links, near_duplicate_groups
from tests.llm.rows import documents


def plain_fingerprint(text, shingle=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, bits=2):
    """The smallest index that chains of close values reach, for each value."""
    low = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= bits and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_groups_match_all_pairs(spark):
    draw = random.Random(3)
    vocabulary = ["Thé", "of", "AND", "é", "x.", *[f"w{i}" for i in range(400)]]
    texts = [None, "", " \t\n", "one", "One", "a b", "a\x1cb c", "a b c", "w " * 5_000]
    for _ in range(25):
        words = [draw.choice(vocabulary) for _ in range(draw.choice([5, 40, 900]))]
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 8)):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append("\n".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints)
    assert 20 < len(set(groups)) < len(set(prints))
    found = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == {
        i: (p, g) for i, (p, g) in enumerate(zip(prints, groups))
    }


def test_no_close_pair_is_lost(spark):
    draw = random.Random(4)
    values = {draw.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(4):
            v ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.add(v)
    values = sorted(values)
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    parts = connected_components(close_links(table)).collect()
    component = {r["node"] % (1 << 64): r["component"] for r in parts}
    groups = plain_groups(values)
    for i, v in enumerate(values):
        for j, w in enumerate(values):
            linked = v == w or (v in component and component.get(w) == component[v])
            assert linked == (groups[i] == groups[j])


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 200)]
    star = [(1000, i) for i in range(1001, 1400)]
    links = spark.createDataFrame(chain + star + [(7, 7), (5, 3), (3, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 201)}, **{i: 1000 for i in range(1000, 1400)}, 3: 3, 5: 3}


def test_odd_tables(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    clash = documents(spark, ["a b", "a b", None]).select(
        F.when(F.col("text").isNotNull(), 4).alias("doc_id"), "text", F.lit("x").alias("fingerprint"), F.lit("y").alias("component_id")
    )
    assert sorted(near_duplicate_groups(clash).select("component_id").collect(), key=str) == [(4,), (4,), (None,)]
