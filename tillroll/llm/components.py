"""Connected components of a large graph, in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of the
    links ``a``, ``b`` (any direction, repeats and self-links allowed).

    Every round links each node's neighbours, and the node itself, to the smallest of them.
    That keeps what is connected together and shortens its paths by half or more, until every
    component is a star around its smallest node. Minima combine before the shuffle, so a node
    with very many links is no burden, and each round is written to shared storage.
    """
    current = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # each neighbour b of a moves to a's smallest; so does a itself
        moved = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
        following = stored(moved.where("a != b").distinct(), "links")
        stars = following.join(following.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty()
        current = following
        if stars and following.groupBy("a").count().where("count > 1").isEmpty():
            break
    centres = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres.select("node", F.col("node").alias("component")))
