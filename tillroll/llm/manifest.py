"""A manifest of a dataset: a hash tree whose root names every value of every row.

Rows are leaves, in the order of their key, with a tree for each group and one over the groups'
tops. Every eight consecutive nodes have one parent. The tree is persistent: when a row changes,
its new version copies only the nodes above that row and shares all others, so a version is a
list of a few hashes, and its last one tells whether the dataset is still the one it claims to be.

The tree is built in blocks of whole subtrees, each by one task, and the tops of blocks are the
leaves of the next tier. Versions continue in the same way: copied within their block, then along
the path above its top, which all rows of a block share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ordering import sorted_rows, with_totals_before
from tillroll.llm.stored import stored

#: Children of a node, levels of a block, and the nodes at a block's foot.
CHILDREN = 8
LEVELS = 4
BLOCK = CHILDREN**LEVELS

#: The columns that a leaf covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES = "tree long, place long, size long, hash string"
_PATHS = "tree long, place long, lefts array<string>, rights array<string>, subroot string, root string"


def leaf(columns: Sequence[Column]) -> Column:
    """The hash of a row's values, each with its length, so that no two rows read the same."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*[written(c) for c in columns]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(hashes: list[str], size: int) -> list[list[str]]:
    """A block's levels from its foot to its top, in a tree with ``size`` nodes on this tier."""
    levels = [hashes]
    while len(levels) <= LEVELS if size > BLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + CHILDREN])) for i in range(0, len(below), CHILDREN)])
    return levels


def _sides(levels: list[list[str]], at: int) -> Iterator[tuple[str, str]]:
    """What stands left and right of the path from node ``at`` to the block's top."""
    for level in levels[:-1]:
        first = at - at % CHILDREN
        yield "".join(level[first:at]), "".join(level[at + 1 : first + CHILDREN])
        at //= CHILDREN


def _copied(hash_: str, sides: Sequence[tuple[str, str]]) -> list[str]:
    """The nodes above a new node, given what it shares with the version before."""
    copies = []
    for left, right in sides:
        hash_ = _hash(left + hash_ + right)
        copies.append(hash_)
    return copies


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The tops of all blocks, which are the nodes of the next tier."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        found = _levels(block["hash"].tolist(), size)[-1]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // BLOCK, "size": -(-size // BLOCK), "hash": found})

    return nodes.select("tree", "place", "size", "hash").groupBy("tree", _block()).applyInPandas(top, _NODES)


def _tiers(nodes: DataFrame, most: int) -> list[DataFrame]:
    """All tiers of the trees, whose largest has ``most`` nodes, up to one node for each tree."""
    tiers = [nodes]
    while most > 1:
        tiers.append(stored(_tops(tiers[-1]), "tier"))
        most = -(-most // BLOCK)
    return tiers


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The path of every node to the root, given those of the blocks' tops."""

    def paths(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = _levels(block["hash"].tolist(), int(block["size"].iloc[0]))
        lefts, rights = [], []
        for at in range(len(block)):
            sides = list(_sides(levels, at))
            lefts.append([left for left, _ in sides] + list(top["lefts"].iloc[0]))
            rights.append([right for _, right in sides] + list(top["rights"].iloc[0]))
        same = {c: top[c].iloc[0] for c in ("subroot", "root")}
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "lefts": lefts, "rights": rights, **same})

    by_top = above.groupBy("tree", F.col("place").alias("block"))
    return nodes.groupBy("tree", _block()).cogroup(by_top).applyInPandas(paths, _PATHS)


def versions(documents: DataFrame, edited: Column, text: str = "text", columns: Sequence[str] = COLUMNS, key: str = "doc_id", group: str = "lang") -> DataFrame:
    """One row per document: ``key``, ``leaf``, ``subroot`` (its group's top), ``root``,
    ``proof_sha256`` (the hash of all nodes beside its path), ``copies`` and ``folded_root``.

    ``edited`` is the text that the row is said to have now. Where it differs, ``copies`` are the
    nodes that this version has for itself, from the leaf to its root; other rows have none.
    ``folded_root`` is the root that the row's present text leads to: ``root`` if nothing changed.

    NULL is a value of its own, in keys and groups too, and comes first. Rows with the same key
    are in the order of their hashes. An empty table has no rows and no root.
    """
    now = [edited if c == text else F.col(c) for c in columns]
    leaves = documents.select(
        F.col(group).cast("string").alias("group"), F.col(key).alias("key"), leaf([F.col(c) for c in columns]).alias("hash"), leaf(now).alias("edited")
    )
    leaves = with_totals_before(sorted_rows(leaves, "group", "key", "hash"))
    # one row for each group
    groups = stored(leaves.groupBy("group").agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("size")), "groups")
    placed = leaves.join(groups, leaves["group"].eqNullSafe(groups["group"])).select(
        "tree", (F.col("row") - F.col("tree")).alias("place"), "size", "hash", "edited", F.col("key").cast("string").alias("key")
    )
    sizes = groups.agg(F.max("size"), F.count(F.lit(1))).first()
    tiers = _tiers(placed, sizes[0] or 0)
    # the groups' tops are the leaves of the last tree
    tops = with_totals_before(sorted_rows(tiers[-1].select("tree", F.col("hash").alias("subroot")), "tree"))
    tops = stored(tops.select(F.lit(0).cast("long").alias("tree"), F.col("row").alias("place"), F.lit(sizes[1]).alias("size"), F.col("subroot").alias("hash"), F.col("tree").alias("of")), "tops")
    last = _tiers(tops.drop("of"), sizes[1])
    none = F.array().cast("array<string>")
    above = last[-1].select("tree", "place", none.alias("lefts"), none.alias("rights"), F.lit("").alias("subroot"), F.col("hash").alias("root"))
    for tier in reversed(last[:-1]):
        above = _paths(tier, above)
    above = above.drop("tree", "subroot").join(tops.select("place", F.col("of").alias("tree"), F.col("hash").alias("subroot")), "place")
    above = above.withColumn("place", F.lit(0).cast("long"))
    for tier in reversed(tiers[1:-1]):
        above = _paths(tier, above)

    def judge(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        hashes = block["hash"].tolist()
        levels = _levels(hashes, int(block["size"].iloc[0]))
        higher = list(zip(top["lefts"].iloc[0], top["rights"].iloc[0]))
        proofs, copies, folded = [], [], []
        for at, (before, now) in enumerate(zip(hashes, block["edited"])):
            sides = [*_sides(levels, at), *higher]
            version = [now, *_copied(now, sides)]
            proofs.append(_hash("".join([left + right for left, right in sides])))
            copies.append(version if now != before else [])
            folded.append(version[-1])
        same = {c: top[c].iloc[0] for c in ("subroot", "root")}
        return pd.DataFrame({"key": block["key"], "leaf": hashes, **same, "proof_sha256": proofs, "copies": copies, "folded_root": folded})

    by_top = stored(above, "paths").groupBy("tree", F.col("place").alias("block"))
    found = placed.groupBy("tree", _block()).cogroup(by_top).applyInPandas(
        judge, "key string, leaf string, subroot string, root string, proof_sha256 string, copies array<string>, folded_root string"
    )
    return found.withColumn("key", F.col("key").cast(documents.schema[key].dataType)).withColumnRenamed("key", key)


def verification_report(documents: DataFrame, edited: Column) -> DataFrame:
    """Every document's place in the manifest, and whether its present text is the one in it."""
    found = versions(documents, edited)
    return found.drop("copies").withColumn("verified", F.col("folded_root") == F.col("root"))
