"""The dataset manifest against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from tests.llm.rows import documents
from tillroll.llm import manifest


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(nodes, at, new):
    """Root of ``nodes``, the siblings of node ``at`` and the root with ``new`` in its place."""
    siblings = []
    while len(nodes) > 1:
        first = at - at % 8
        siblings += [n for i, n in enumerate(nodes[first : first + 8], first) if i != at]
        new = _sha("".join(nodes[first:at]) + new + "".join(nodes[at + 1 : first + 8]))
        nodes = [_sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0], siblings, new


def _expected(rows, changed, only=None):
    """What the manifest says of ``rows`` (of ``only`` these ids), if ``changed`` ones are in capitals."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(r[2], []).append(r)
    tops = [_climb([_leaf(*r) for r in g], 0, "")[0] for g in groups.values()]
    found = []
    for number, group in enumerate(groups.values()):
        leaves = [_leaf(*r) for r in group]
        for at, r in enumerate(group):
            if only is None or r[0] in only:
                text = r[4].upper() if r[4] and r[0] in changed else r[4]
                subroot, beside, new = _climb(leaves, at, _leaf(*r[:4], text))
                root, above, folded = _climb(tops, number, new)
                found.append((r[0], leaves[at], subroot, root, _sha("".join(beside + above)), folded, folded == root))
    return found


def _check(spark, texts, langs, only=None):
    docs = documents(spark, texts, langs=langs)
    edited = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    found = [tuple(r) for r in manifest.verification_report(docs.repartition(5), edited).collect()]
    rows = [(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"]) for r in docs.collect()]
    assert len(found) == len(rows)
    assert sorted(r for r in found if only is None or r[0] in only) == sorted(_expected(rows, range(0, len(rows), 3), only))


TEXTS = [None, "", "é", "A", *[f"text {i}" for i in range(150)]]


def test_small_trees_in_one_block(spark):
    _check(spark, TEXTS, [None, "en", "", "one", *["en" if i % 3 else "fr" for i in range(150)]])


def test_many_groups(spark):
    _check(spark, TEXTS, [f"l{i % 20}" if i % 7 else "l0" for i in range(len(TEXTS))])


def test_a_tree_over_several_blocks(spark):
    n = manifest.BLOCK * 2 + 1  # the last block has one leaf
    _check(spark, [f"text {i}" for i in range(n)], ["en"] * n, only={0, 7, manifest.BLOCK - 1, manifest.BLOCK, n - 2, n - 1})


def test_a_version_copies_only_its_path(spark):
    docs = documents(spark, [f"t{i}" for i in range(100)])
    rows = manifest.versions(docs, F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text"))).collect()
    assert {r["doc_id"]: len(r["copies"]) for r in rows if r["copies"]} == {5: 4}
    assert [r["doc_id"] for r in rows if r["folded_root"] != r["root"]] == [5]


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = documents(spark, ["a", "b"])
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long"))).withColumn("root", F.lit("x"))
    found = manifest.verification_report(docs, F.col("text"))
    assert found.where("verified").count() == 6 and found.select("root").distinct().count() == 1
    assert manifest.verification_report(docs.limit(0), F.col("text")).count() == 0
