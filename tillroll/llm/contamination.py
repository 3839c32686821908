"""Benchmark passages in training documents, found through a positional inverted index.

The index holds postings of training tokens: term, document, position, and the words on both
sides. Only terms that some passage needs are stored. A passage of ``window`` words can occur
only where its rarest term does, so every window of every benchmark item names that term, and
frequent words are hardly ever looked up. It also names the next rarest, by which an edited
passage is found when the rarest was changed. At each posting of such a term the item's words,
moved to the posting's position, are intersected with the document's: an unbroken run of
``window`` words is an exact match; the same words near each other are a proximity match.

Everything is DataFrame functions. Documents are scanned twice (term frequencies, postings) and
their words never shuffled; what moves is a few postings and one row per document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.stored import stored

WINDOW = 10

#: Share of an item's words around a term that a proximity match must have around it.
NEAR_SHARE = 0.8

#: Terms and their item contexts sent to all executors at once; more are looked up in turns.
BROADCAST_BYTES = 64 * 1024 * 1024

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case.

    ``lower`` changes more letters than A-Z, but none more in a text of ASCII characters only.
    """
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, _BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def distinct_items(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Benchmark texts that have words, as word lists with the ids of their items."""
    return (
        benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("item_words"))
        .where(F.size("item_words") > 0)
        .groupBy("item_words")
        .agg(F.collect_set("item").alias("items"))
    )


def term_frequencies(documents: DataFrame, items: DataFrame, text: str) -> DataFrame:
    """How often each benchmark term stands in the documents; absent terms are left out."""
    terms = items.select(F.explode("item_words").alias("term")).distinct()
    return documents.select(F.explode(words_of(F.col(text))).alias("term")).join(terms, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def rarest_terms(items: DataFrame, frequencies: DataFrame, window: int = WINDOW, share: float = NEAR_SHARE) -> DataFrame:
    """For every window of every item the positions of its two rarest terms that documents have,
    with the words around them.

    Positions are left out where neither match can occur: documents lack a word of each of their
    windows, and more than 1 - ``share`` of the words around. Rows: ``term``, ``before`` (nearest
    word first), ``after``, ``need`` (words an exact match must have) and ``items``.
    """
    numbered = items.withColumn("number", F.xxhash64("item_words"))
    placed = numbered.select("number", F.size("item_words").alias("size"), F.posexplode("item_words").alias("at", "term"))
    ranked = placed.join(frequencies, "term", "left").withColumn("rank", F.when(F.col("n") > 0, F.struct("n", "at")))
    ahead = Window.partitionBy("number").orderBy("at").rowsBetween(0, window - 1)
    anchors = (
        ranked.withColumns({"ranks": F.array_sort(F.collect_list("rank").over(ahead)), "words": F.count(F.lit(1)).over(ahead)})
        .where((F.col("at") == 0) | (F.col("at") + window <= F.col("size")))
        .select("number", (F.size("ranks") == F.col("words")).alias("whole"), F.explode(F.slice("ranks", 1, 2)).alias("rank"))
        .groupBy("number", F.col("rank.at").alias("at"))
        .agg(F.max("whole").alias("whole"))
    )
    absent = ranked.groupBy("number").agg(F.collect_set(F.when(F.col("rank").isNull(), F.col("term"))).alias("absent"))
    reach = window - 1
    words, at = F.col("item_words"), F.col("at")
    around = anchors.join(numbered, "number").join(absent, "number").select(
        F.element_at(words, at + 1).alias("term"),
        F.reverse(F.slice(words, F.greatest(at - reach + 1, F.lit(1)), F.least(at, F.lit(reach)))).alias("before"),
        F.slice(words, at + 2, F.lit(reach)).alias("after"),
        F.least(F.size(words), F.lit(window)).alias("need"),
        "items",
        "whole",
        "absent",
    )
    theirs = F.array_distinct(F.concat("before", "after"))
    possible = F.col("whole") | (F.size(F.array_except(theirs, F.col("absent"))) >= share * F.size(theirs))
    return around.where(possible).drop("whole", "absent")


def positional_index(documents: DataFrame, terms: DataFrame, key: str, text: str, window: int = WINDOW) -> DataFrame:
    """Postings of ``terms`` in the documents, and one row without a term for each document.

    Rows: ``document`` (its key and the hash of its text), ``n_words``, ``at``, ``term``,
    ``before`` (nearest word first) and ``after``, up to ``window`` - 1 words each.
    """
    reach = window - 1
    words, at = F.col("words"), F.col("at")
    split = documents.select(
        F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("document"), words_of(F.col(text)).alias("words")
    )
    # position -1 stands for the document itself, so that one scan serves both
    placed = split.select("document", "words", F.posexplode(F.concat(F.array(F.lit("")), words)).alias("at", "word"))
    placed = placed.withColumn("at", at - 1)
    known = F.broadcast(terms.select(F.col("term").alias("word")).distinct().union(terms.sparkSession.sql("SELECT '' AS word")))
    return placed.join(known, "word").select(
        "document",
        F.when(at < 0, F.size(words)).alias("n_words"),
        at.alias("at"),
        F.when(at >= 0, F.col("word")).alias("term"),
        F.when(at >= 0, F.slice(words, F.greatest(at - reach + 1, F.lit(1)), F.least(at, F.lit(reach)))).alias("before"),
        F.when(at >= 0, F.slice(words, at + 2, F.lit(reach))).alias("after"),
    )


def _run(ours: Column, theirs: Column) -> Column:
    """How many leading words two lists share."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_other = F.array_position(same, False)
    return F.when(first_other > 0, first_other.cast("int") - 1).otherwise(F.size(same))


def exact_matches(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """Rows of ``document``, ``start``, ``end`` (word positions, inclusive) and ``items``."""
    met = index.where(F.col("term").isNotNull()).join(anchors.toDF("term", "item_before", "item_after", "need", "items"), "term")
    run = met.select(
        "document",
        "at",
        "need",
        "items",
        _run(F.reverse("before"), F.col("item_before")).alias("left"),
        _run(F.col("after"), F.col("item_after")).alias("right"),
    )
    return run.where(F.col("left") + F.col("right") + 1 >= F.col("need")).select(
        "document", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"), "items"
    )


def near_matches(index: DataFrame, anchors: DataFrame, window: int = WINDOW, share: float = NEAR_SHARE) -> DataFrame:
    """Rows of ``document``, ``at`` and ``items``: a rare term of an item stands there among at
    least ``share`` of the words that surround it in the item, in any order. Words count up to a
    window away. Items shorter than a window say too little to be told by some of their words."""
    met = index.where(F.col("term").isNotNull()).join(anchors.toDF("term", "item_before", "item_after", "need", "items"), "term")
    met = met.where(F.col("need") >= window)
    theirs = F.array_distinct(F.concat("item_before", "item_after"))
    ours = F.concat(F.slice(F.reverse("before"), F.lit(1), F.col("need") - 1), F.slice("after", F.lit(1), F.col("need") - 1))
    common = F.size(F.array_intersect(theirs, ours))
    return met.where(common >= share * F.size(theirs)).select("document", "at", "items")


def _covered(spans: Column) -> Column:
    """Positions inside any of the spans (structs of start and end)."""
    start = F.struct(F.lit(-1).alias("end"), F.lit(0).alias("n"))

    def add(done: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"] - 1, done["end"]), F.lit(0))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), (done["n"] + fresh).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["n"])


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """One row per document: ``document``, ``copies``, ``n_words``, ``n_hit`` (words inside an
    occurrence of any benchmark window), ``items`` (ids whose windows occur, sorted) and
    ``near_items`` (ids with a proximity match: words reordered or a few changed, or none).

    An item of fewer words than ``window`` is one window; items and documents without words (or
    with a NULL text) match nothing. ``document`` is the key with the hash of the text; equal
    rows are one result with their number in ``copies``.
    """
    items = stored(distinct_items(benchmark, item, item_text), "items")
    frequencies = stored(term_frequencies(documents, items, text), "terms")
    anchors = stored(rarest_terms(items, frequencies, window), "anchors")
    size = anchors.agg(F.sum(F.octet_length(F.concat_ws(" ", "term", "before", "after")) + 100)).first()[0] or 0
    turns = max(1, math.ceil(size / broadcast_bytes))
    matches = None
    for turn in range(turns):
        part = anchors.where(F.pmod(F.xxhash64("term"), F.lit(turns)) == turn) if turns > 1 else anchors
        index = stored(positional_index(documents, part, key, text, window), "index")
        hits = exact_matches(index, F.broadcast(part)).withColumn("n_words", F.lit(None).cast("int"))
        found = hits if turn else hits.unionByName(index.where(F.col("term").isNull()).select("document", "n_words"), allowMissingColumns=True)
        near = near_matches(index, F.broadcast(part), window).select("document", F.col("items").alias("near_items"))
        found = found.unionByName(near, allowMissingColumns=True)
        matches = found if matches is None else matches.unionByName(found)
    per_document = matches.groupBy("document").agg(
        F.count("n_words").alias("copies"),
        F.coalesce(F.max("n_words"), F.lit(0)).cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("near_items")))).alias("near_items"),
    )
    return per_document.select("document", "copies", "n_words", _covered(F.col("spans")).cast("long").alias("n_hit"), "items", "near_items")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark matches of every document, one row per row of ``documents``."""
    found = find_contamination(documents, benchmark)
    return found.select(
        F.col("document.key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")
