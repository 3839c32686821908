"""Language of texts from word pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word can be cut
into pieces in many ways; a forward algorithm sums the probabilities of all of them, so no
single segmentation has to be right. The probabilities are learned by expectation
maximisation from labelled texts: each round counts the pieces as the current model expects
them over all segmentations.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.llm.worker import in_portions, keep_one

UNKNOWN = "und"

#: Characters of a word that are gone through before sums are scaled up again (for precision).
WORD_CHARS = 32
#: Probability of a character that no piece covers, and the count every piece starts with.
FLOOR = 1e-7
SMOOTHING = 0.01
#: Words whose scores a worker keeps before it starts over.
KEPT_WORDS = 200_000

_START = "▁"
_LETTERS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(model_file: str) -> list[str]:
    """Pieces of letters in a sentencepiece model, with or without the sign of a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if _LETTERS.fullmatch(p.removeprefix(_START) or "a")})


def words_of(text: str) -> list[str]:
    return _LETTERS.findall(text.lower())


def _hashes(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For every length from 1: the hash of the characters that end at each column."""
    current = np.zeros_like(codes)
    for _ in range(codes.shape[1]):
        moved = np.zeros_like(codes)
        moved[:, 1:] = current[:, :-1]
        current = moved * _BASE + codes
        yield current


@dataclass
class Pieces:
    """Finds the pieces that end at each character of many words at once."""

    vocabulary: list[str]

    def __post_init__(self):
        self.longest = max(map(len, self.vocabulary), default=1)
        by_length = [[p for p in self.vocabulary if len(p) == n] for n in range(1, self.longest + 1)]
        number = {p: i for i, p in enumerate(self.vocabulary)}
        self.tables = []
        for n, pieces in enumerate(by_length):
            keys = list(_hashes(self.codes(pieces or ["x" * (n + 1)])))[n][:, n]
            order = np.argsort(keys)
            self.tables.append((keys[order], np.array([number[p] for p in pieces] or [-1])[order]))

    @staticmethod
    def codes(words: list[str]) -> np.ndarray:
        table = np.array(words, dtype=np.str_)
        return table.view(np.uint32).reshape(len(words), -1).astype(np.uint64)

    def find(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length the piece that ends at each column, or -1."""
        found = []
        for hashes, (keys, numbers) in zip(_hashes(codes), self.tables):
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            found.append(np.where(keys[at] == hashes, numbers[at], -1))
        for n in range(1, len(found)):
            found[n][:, :n] = -1  # would begin before the word
        return found


def parts(word: str) -> list[str]:
    """The word with the sign of its start, in parts short enough to learn from."""
    word = _START + word
    return [word[i : i + WORD_CHARS] for i in range(0, len(word), WORD_CHARS)]


def forward(found: list[np.ndarray], probabilities: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Sums over all segmentations of each prefix: (words, characters + 1, languages).

    ``probabilities`` has a row for each piece and a last row of zeros, which -1 picks. ``before``
    are the sums of the first prefixes, if they are known.
    """
    n, m = found[0].shape
    before = np.ones((n, 1, probabilities.shape[1])) if before is None else before
    sums = np.zeros((n, m + 1, probabilities.shape[1]))
    sums[:, : before.shape[1]] = before
    for end in range(before.shape[1], m + 1):
        sums[:, end] = sums[:, end - 1] * np.maximum(probabilities[found[0][:, end - 1]], FLOOR)
        for k in range(2, min(end, len(found)) + 1):
            piece = found[k - 1][:, end - 1]
            at = np.flatnonzero(piece >= 0)
            if len(at):
                sums[at, end] += sums[at, end - k] * probabilities[piece[at]]
    return sums


def backward(found: list[np.ndarray], probabilities: np.ndarray) -> np.ndarray:
    """Sums over all segmentations of what follows each position."""
    n, m = found[0].shape
    sums = np.zeros((n, m + 1, probabilities.shape[1]))
    sums[:, m] = 1
    for at in range(m - 1, -1, -1):
        for k in range(1, min(m - at, len(found)) + 1):
            p = probabilities[found[k - 1][:, at + k - 1]]
            sums[:, at] += sums[:, at + k] * (np.maximum(p, FLOOR) if k == 1 else p)
    return sums


@dataclass
class LanguageModel:
    languages: list[str]
    vocabulary: list[str]
    probabilities: np.ndarray  # (pieces, languages)

    def __post_init__(self):
        self.pieces = Pieces(self.vocabulary)
        self.table = np.vstack([self.probabilities, np.zeros((1, len(self.languages)))])
        self.known: dict[str, int] = {}
        self.scores = np.zeros((KEPT_WORDS, len(self.languages)))

    def __reduce__(self):
        return LanguageModel, (self.languages, self.vocabulary, self.probabilities)

    def _alike_scores(self, words: list[str]) -> np.ndarray:
        """Log probability in each language of words of one length."""
        codes, reach = Pieces.codes(words), self.pieces.longest
        before, logs = None, 0.0
        for at in range(0, codes.shape[1], WORD_CHARS):
            # pieces may begin in the part before, whose last sums are known
            found = self.pieces.find(codes[:, max(0, at - reach + 1) : at + WORD_CHARS])
            sums = forward(found, self.table, before)[:, -reach:]
            scale = sums.max(axis=1, keepdims=True)
            before, logs = sums / scale, logs + np.log(scale[:, 0])
        return logs + np.log(before[:, -1])

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes):  # words of one length need no padding
            at = np.flatnonzero(sizes == size)
            scores[at] = self._alike_scores([_START + words[i] for i in at])
        return scores

    def text_scores(self, texts: list[str]) -> Iterator[np.ndarray | None]:
        """Summed log probabilities of each text; None without letters."""
        for some in in_portions(texts):
            split = [words_of(t) for t in some]
            distinct = dict.fromkeys(w for words in split for w in words)
            fresh = [w for w in distinct if w not in self.known]
            if len(self.known) + len(fresh) > len(self.scores):
                self.known.clear()
                fresh = list(distinct)
                if len(fresh) > len(self.scores):
                    self.scores = np.zeros((len(fresh), len(self.languages)))
            if fresh:
                begin = len(self.known)
                self.scores[begin : begin + len(fresh)] = self.word_scores(fresh)
                self.known.update(zip(fresh, range(begin, begin + len(fresh))))
            for words in split:
                at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
                yield self.scores[at].sum(axis=0) if words else None

    def identify(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        for scores in self.text_scores(texts):
            if scores is None or not self.languages:
                yield UNKNOWN, 0.0
            else:
                best = int(np.argmax(scores))
                yield self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def expected_counts(words: DataFrame, languages: list[str], vocabulary: list[str], probabilities: np.ndarray | None) -> np.ndarray:
    """How often each piece is expected in each language's words (``lang``, ``word``, ``n``).

    Without ``probabilities`` every segmentation step counts alike.
    """
    number = {name: i for i, name in enumerate(languages)}
    start = np.full((len(vocabulary), len(languages)), 1e-3) if probabilities is None else probabilities
    model = words.sparkSession.sparkContext.broadcast((vocabulary, np.vstack([start, np.zeros((1, len(languages)))])))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, table = model.value
        pieces, totals = Pieces(names), np.zeros((len(names), len(languages)))
        alike = defaultdict(list)  # words of one language and length need no padding
        for batch in batches:
            for lang, word, n in zip(batch["lang"], batch["word"], batch["n"]):
                for part in parts(word):
                    alike[number[lang], len(part)].append((part, n))
        for (lang, size), words_alike in alike.items():
            for at in range(0, len(words_alike), 50_000):
                some = words_alike[at : at + 50_000]
                found = pieces.find(Pieces.codes([part for part, _ in some]))
                own = table[:, lang : lang + 1]
                ahead = forward(found, own)[:, :, 0]
                behind = backward(found, own)[:, :, 0]
                weight = np.array([n for _, n in some]) / ahead[:, -1]
                for k in range(1, len(found) + 1):
                    for end in range(k, size + 1):
                        piece = found[k - 1][:, end - 1]
                        share = weight * ahead[:, end - k] * own[piece, 0] * behind[:, end]
                        np.add.at(totals[:, lang], piece[piece >= 0], share[piece >= 0])
        piece, lang = np.nonzero(totals)
        yield pd.DataFrame({"piece": piece, "lang": lang, "n": totals[piece, lang]})

    sums = words.mapInPandas(count, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
    totals = np.full((len(vocabulary), len(languages)), SMOOTHING)
    totals[sums["piece"], sums["lang"]] += sums["n"]
    return totals


def learn_languages(
    labelled: DataFrame, vocabulary: list[str], key: str = "doc_id", texts_per_language: int = 1500, rounds: int = 3
) -> LanguageModel:
    """A model of the languages in the column ``lang`` of ``labelled``, from its ``text``.

    It is fitted on about ``texts_per_language`` texts of each language, chosen by a hash of
    their key; copies count once. Rows without a language or text are left out. What reaches
    the driver is one number for each piece and language.
    """
    labelled = labelled.select(F.col(key).alias("key"), "lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], vocabulary, np.zeros((len(vocabulary), 0)))
    shares = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, texts_per_language / sizes[name]))])
    chosen = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000
    sample = labelled.where(chosen).select("lang", "text").distinct()
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit("\\p{L}+"), F.lit(0))).alias("word"))
    words = stored(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "language-words")
    probabilities = None
    for _ in range(rounds):
        counts = expected_counts(words, languages, vocabulary, probabilities)
        probabilities = counts / counts.sum(axis=0)
    return LanguageModel(languages, vocabulary, probabilities)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text"):
    """A column of structs: ``lang_pred`` and ``score``, the language's share of the probability.

    ``und`` with score 0 where the text is NULL or has no letter, or the model no language.
    """
    sent, name = documents.sparkSession.sparkContext.broadcast(model), f"languages {uuid.uuid4()}"

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = keep_one(name, lambda: sent.value)
        for texts in batches:
            yield pd.DataFrame(list(model.identify([t or "" for t in texts])), columns=["lang_pred", "score"])

    return predicted(F.col(text))


def is_held_out(key):
    """The quarter of the documents that tests predictions and is never learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(documents: DataFrame, model_file: str) -> DataFrame:
    """Language of every document, by a model of the documents that aren't held out."""
    model = learn_languages(documents.where(~is_held_out(F.col("doc_id"))), read_vocabulary(model_file))
    found = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), identify(documents, model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
