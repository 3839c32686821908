"""Exact token counts of texts and of all their prefixes.

For every prefix, dynamic programming keeps the last piece of its encoding and its number of
tokens: the last piece of a prefix is the one whose start ends a shorter prefix with a
compatible last piece (see ``merges``). One pass over a text thus answers how many tokens it
has, how many any prefix has and where to cut it for a budget, without encoding again.

No piece of the vocabulary has a space after another character or letters beside other
characters, so the words of a text encode independently. Their prefix counts are kept: a repeated
word costs one lookup, whether its tokens are wanted or the place to cut it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.merges import Compatible
from tillroll.llm.worker import keep_one

_SPACE = "▁"

#: Words whose prefix counts a worker keeps, and answers about pairs of pieces, the latest used;
#: results don't depend on them.
KEPT_WORDS = 300_000
KEPT_PAIRS = 400_000


def word_pattern(pieces) -> re.Pattern:
    """A word: spaces, then letters only or other characters only."""
    # signs such as a raised 2 count as word characters in patterns, but aren't letters
    signs = "".join({c for p in pieces for c in p if re.match(r"[^\W\d_]", c) and not c.isalpha()})
    return re.compile(f"{_SPACE}*[^\\W\\d_{signs}]+|{_SPACE}*(?:[^\\w{_SPACE}\n]|[\\d_{signs}])+|{_SPACE}+|\n")


class PrefixCounter:
    """Counts tokens as the sentencepiece library does for a BPE model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(model.get_piece_size())
        ranks = {
            model.id_to_piece(i): -model.get_score(i)
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        self.words = word_pattern(ranks)
        if not all(self.words.fullmatch(p) for p in ranks):
            raise ValueError("a piece of this model spans words")
        self.compatible = Compatible(ranks, tuple, KEPT_PAIRS)
        self.pieces = self.compatible.whole
        self.longest = max(map(len, self.pieces))
        self.prefix_counts = lru_cache(KEPT_WORDS)(self._prefix_counts)

    def _prefix_counts(self, word: str) -> tuple[int, ...]:
        """Tokens of each prefix of one word; element i is the count of i characters."""
        counts, last = [0], [None]
        pieces, follows, longest = self.pieces, self.compatible.follows, self.longest
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                piece = word[start:end]
                if piece in pieces and (last[start] is None or follows(last[start], piece)):
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # a character outside the vocabulary stands as its UTF-8 bytes
                counts.append(counts[end - 1] + len(word[end - 1].encode()))
                last.append(None)
        return tuple(counts)

    def split(self, text: str) -> list[str]:
        return self.words.findall(_SPACE + text.replace(" ", _SPACE)) if text else []

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        return sum(map(itemgetter(-1), map(self.prefix_counts, self.split(text))))

    def fit(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of ``text`` that has at most ``budget`` tokens."""
        done, total = -1, 0  # the leading space isn't part of the text
        for word in self.split(text):
            counts = self.prefix_counts(word)
            if total + counts[-1] > budget:
                return max(0, done + max(i for i, n in enumerate(counts) if total + n <= budget))
            total += counts[-1]
            done += len(word)
        return max(0, done)


def _counter(name: str, model: bytes) -> PrefixCounter:
    """The worker's counter for a model."""
    return keep_one(f"counter {name}", lambda: PrefixCounter(model))


def _shipped(spark: SparkSession, model_file: str):
    """The model's name and a broadcast of its content; the file need only be on the driver."""
    content = Path(model_file).read_bytes()
    return hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)


def token_count(spark: SparkSession, model_file: str, text: Column) -> Column:
    """Tokens of ``text`` under the sentencepiece model, without added tokens; NULL has 0."""
    name, model = _shipped(spark, model_file)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(name, model.value)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def fitting_prefix(spark: SparkSession, model_file: str, text: Column, budget: int) -> Column:
    """``text`` cut to its longest prefix of at most ``budget`` tokens; NULL stays NULL."""
    name, model = _shipped(spark, model_file)

    @F.pandas_udf("string")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(name, model.value)
        for texts in batches:
            yield pd.Series([t and t[: counter.fit(t, budget)] for t in texts], dtype="object")

    return cut(text)


def token_report(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    One row per row of ``documents``, repeated rows included; a NULL text counts as empty.
    """
    tokens = token_count(documents.sparkSession, model_file, F.col("text"))
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
