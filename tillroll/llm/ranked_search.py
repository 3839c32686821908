"""Ranked lexical search: the documents that suit each item of a set of queries best.

The index is divided by term among a few owners, the rarest terms first. Items travel in bundles
from owner to owner, with what each document has scored so far. Every owner adds what its own
terms contribute, in whole numbers, so the order of additions doesn't matter, and passes the
bundle on. After the last owner the best documents are chosen.

Documents are in blocks, and a bundle visits every block by itself, so no task holds more than
one block's scores. On the way a document is left out once its block has enough others that it
can't overtake any more, whatever the terms to come contribute. That is never a guess: results
equal those of scoring every document in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.ordering import placed, with_totals_before
from tillroll.llm.stored import stored

#: Documents of a block, as a power of two.
BLOCK_BITS = 12

#: Terms of a bundle of items; an item counts as ``ITEM_TERMS`` more, so that a bundle has at most
#: a few hundred. Larger sets of items are searched for bundle by bundle.
BUNDLE_TERMS = 200_000
ITEM_TERMS = 400

#: No term contributes more than its weight times this.
MOST = 1_000_000

_INDEX = "n long, terms array<int>, counts array<int>"
_POSTINGS = "owner int, place long, tie long, terms array<int>, parts array<long>"
_SCORES = "block long, item int, places array<long>, ties array<long>, scores array<long>"

#: Letters and digits stay, with A-Z in lower case; bytes of other characters too.
_TERM_BYTES = bytes(
    c + 32 if chr(c).isupper() and c < 128 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def _item_terms(items: DataFrame) -> DataFrame:
    """Every item's ``id`` and its terms, with how often each stands in the item's ``text``."""

    @F.pandas_udf("array<struct<term: binary, times: int>>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"term": t, "times": n} for t, n in Counter(terms_of(x)).items()] for x in texts], dtype="object")

    return placed(items.select("id", counted(F.col("text")).alias("found")))


def _indexed(documents: DataFrame, key: str, text: str, terms: list[bytes]) -> DataFrame:
    """Of every document its number of terms, and how often each of ``terms`` stands in it."""
    shipped = documents.sparkSession.sparkContext.broadcast(terms)

    @F.pandas_udf(_INDEX)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers = {t: i for i, t in enumerate(shipped.value)}
        for texts in batches:
            rows = []
            for text in texts:
                words = terms_of(text)
                counts = Counter(map(numbers.get, words))
                counts.pop(None, None)
                rows.append((len(words), np.fromiter(counts.keys(), np.int32), np.fromiter(counts.values(), np.int32)))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return placed(documents.select(F.col(key).cast("long").alias("key"), found(F.col(text)).alias("found")).select("key", "found.*"))


def weight(n_documents: int, n_with_term: int) -> int:
    """What a term tells, in thousandths: the more, the fewer documents have it."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n_with_term + 1)))


def _owners(frequencies: np.ndarray, owners: int) -> np.ndarray:
    """Each term's owner: rare terms come first, and owners have about as many postings each."""
    order = np.argsort(frequencies, kind="stable")
    upto = np.cumsum(frequencies[order])
    owner = np.zeros(len(frequencies), np.int32)
    owner[order] = np.minimum((upto - frequencies[order]) * owners // max(1, upto[-1]), owners - 1)
    return owner


def _postings(index: DataFrame, n_documents: int, n_terms: int, weights: np.ndarray, owner: np.ndarray) -> DataFrame:
    """For each document and owner the terms it has, and what each contributes to a score."""
    shipped = index.sparkSession.sparkContext.broadcast((weights, owner))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, owner = shipped.value
        for rows in batches:
            rows = rows[rows["terms"].map(len) > 0]
            if not len(rows):
                continue
            sizes = rows["terms"].map(len).to_numpy()
            terms, counts = np.concatenate(rows["terms"].to_list()), np.concatenate(rows["counts"].to_list()).astype(np.int64)
            length = 100 - 25 + 25 * rows["n"].to_numpy() * n_documents // n_terms
            parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, sizes)))
            # a piece is what one document has of one owner's terms
            piece = np.repeat(np.arange(len(rows)), sizes) * (int(owner.max()) + 1) + owner[terms]
            order = np.argsort(piece, kind="stable")
            pieces, starts = np.unique(piece[order], return_index=True)
            document, owned = np.divmod(pieces, int(owner.max()) + 1)
            yield pd.DataFrame(
                {
                    "owner": owned.astype(np.int32),
                    "place": rows["place"].to_numpy()[document],
                    "tie": rows["tie"].to_numpy()[document],
                    "terms": np.split(terms[order], starts[1:]),
                    "parts": np.split(parts[order], starts[1:]),
                }
            )

    tie = F.coalesce("key", F.lit(-(1 << 63)).cast("long")).alias("tie")
    return index.select("place", tie, "n", "terms", "counts").mapInPandas(split, _POSTINGS)


class Bundle:
    """Items that are searched for together: for each term the items that have it, and how often."""

    def __init__(self, n_items: int, items: np.ndarray, terms: np.ndarray, times: np.ndarray, n_terms: int):
        order = np.argsort(terms, kind="stable")
        self.n_items, self.items, self.times = n_items, items[order], times[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def left(self, weights: np.ndarray, later: np.ndarray) -> np.ndarray:
        """The most that the terms ``later`` can still add to each item's scores."""
        terms = np.repeat(np.arange(len(weights)), np.diff(self.starts))
        most = np.where(later[terms], self.times * weights[terms] * MOST, 0)
        left = np.zeros(self.n_items, np.int64)
        np.add.at(left, self.items, most)
        return left

    def add(self, scores: np.ndarray, documents: np.ndarray, terms: np.ndarray, parts: np.ndarray) -> None:
        """Add the contributions ``parts`` of ``terms`` in ``documents`` to the scores by item and document."""
        order = np.argsort(terms, kind="stable")
        found, starts = np.unique(terms[order], return_index=True)
        for term, some in zip(found.tolist(), np.split(order, starts[1:])):
            mine = slice(self.starts[term], self.starts[term + 1])
            scores[self.items[mine][:, None], documents[some]] += self.times[mine][:, None] * parts[some]


def _advance(scores: DataFrame, postings: DataFrame, bundle, left: np.ndarray, best: int) -> DataFrame:
    """One owner's stage: the scores with its terms added, for documents that can still be among the best."""

    def stage(keys: tuple, before: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        items = bundle.value
        all_places = np.concatenate([postings["place"].to_numpy(np.int64), *before["places"]])
        all_ties = np.concatenate([postings["tie"].to_numpy(np.int64), *before["ties"]])
        places, first = np.unique(all_places, return_index=True)
        ties = all_ties[first]
        total = np.zeros((items.n_items, len(places)), np.int64)
        for item, at, score in zip(before["item"], before["places"], before["scores"]):
            total[item, np.searchsorted(places, at)] = score
        if len(postings):
            documents = np.repeat(np.searchsorted(places, postings["place"].to_numpy()), postings["terms"].map(len))
            items.add(total, documents, np.concatenate(postings["terms"].to_list()), np.concatenate(postings["parts"].to_list()))
        rows = []
        for item, score in enumerate(total):
            enough = np.partition(score, -best)[-best] if len(score) > best else 0
            kept = np.flatnonzero((score > 0) & (score + left[item] >= enough))
            if not left[item]:  # nothing follows, so ties can be decided
                kept = kept[np.lexsort((places[kept], ties[kept], -score[kept]))[:best]]
            if len(kept):
                rows.append((keys[0], item, places[kept], ties[kept], score[kept]))
        return pd.DataFrame(rows, columns=["block", "item", "places", "ties", "scores"])

    by_block = postings.groupBy(F.shiftright("place", BLOCK_BITS).alias("block"))
    return scores.groupBy("block").cogroup(by_block).applyInPandas(stage, _SCORES)


def _search_bundle(documents: DataFrame, items: DataFrame, key: str, text: str, best: int, owners: int) -> DataFrame:
    """``number`` (of the item), ``rank``, ``document`` and ``score`` for one bundle of items."""
    spark = documents.sparkSession
    # one bundle of items at most, which has a bounded number of terms
    wanted = items.select("number", F.inline("found")).toPandas()
    numbers, item_of = np.unique(wanted["number"].to_numpy(), return_inverse=True)
    terms, term_of = np.unique(wanted["term"].map(bytes).to_numpy(object), return_inverse=True)

    index = _indexed(documents, key, text, terms.tolist())
    n_documents, n_terms = index.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    counted = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toPandas()
    frequencies = np.zeros(len(terms), np.int64)
    frequencies[counted["term"].to_numpy(np.int64)] = counted["n"]
    weights = np.array([weight(n_documents, n) for n in frequencies.tolist()], np.int64)

    owner = _owners(frequencies, owners)
    postings = stored(_postings(index, n_documents, n_terms, weights, owner), "postings", partition_by="owner")
    bundle = Bundle(len(numbers), item_of, term_of, wanted["times"].to_numpy(np.int64), len(terms))
    shipped = spark.sparkContext.broadcast(bundle)
    scores = spark.createDataFrame([], _SCORES)
    for stage in range(owners):
        left = bundle.left(weights, (owner > stage) & (frequencies > 0))
        scores = _advance(scores, postings.where(F.col("owner") == stage), shipped, left, best)
    found = scores.select("item", F.explode(F.arrays_zip("places", "ties", "scores")).alias("hit")).select("item", "hit.*")
    order = Window.partitionBy("item").orderBy(F.desc("scores"), "ties", "places")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    number = F.element_at(F.lit(numbers.tolist()), F.col("item") + 1)
    document = F.when(F.col("ties") > -(1 << 63), F.col("ties"))
    return ranked.select(number.alias("number"), "rank", document.alias("document"), F.col("scores").alias("score"))


def search(
    documents: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    best: int = 20,
    owners: int = 4,
) -> DataFrame:
    """The ``best`` documents for each item: ``item``, ``rank`` from 1, ``key`` and ``score``.

    Documents need a whole number as their key. Equal scores are in the order of keys, NULL first.
    Texts that are NULL or have no terms match nothing. Repeated rows count each: repeated items
    have results of their own, repeated documents a rank of their own.
    """
    found = _item_terms(items.select(F.col(item).alias("id"), F.col(item_text).alias("text")))
    numbered = with_totals_before(found, before=F.size("found") + ITEM_TERMS)
    numbered = stored(numbered.where(F.size("found") > 0).select("id", "found", F.col("place").alias("number"), F.floor(F.col("before") / BUNDLE_TERMS).alias("bundle")), "items")
    results = None
    for bundle in numbered.select("bundle").distinct().collect():
        ranked = _search_bundle(documents, numbered.where(F.col("bundle") == bundle[0]), key, text, best, owners)
        results = ranked if results is None else results.union(ranked)
    if results is None:
        results = documents.sparkSession.createDataFrame([], "number long, rank int, document long, score long")
    return results.join(numbered.select("number", "id"), "number").select(
        F.col("id").alias(item), "rank", F.col("document").alias(key), "score"
    )
