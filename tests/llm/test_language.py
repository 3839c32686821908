"""Segmentation sums against every segmentation, and accuracy on held-out texts."""

import math
import os
from itertools import combinations

import numpy as np
import pytest

from tillroll.llm import language
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("at_once", [32, 3])
def test_word_score_sums_all_segmentations(monkeypatch, at_once):
    monkeypatch.setattr(language, "WORD_CHARS", at_once)
    vocabulary = ["▁", "▁a", "a", "ab", "b", "ba", "é", "▁ab", "baba"]
    p = {v: (i + 1) / 40 for i, v in enumerate(vocabulary)}
    model = language.LanguageModel(["x"], vocabulary, np.array([[p[v]] for v in vocabulary]))
    for word in ["ab", "abab", "z", "béa", "aaaa", "ababababa"]:
        marked, total = "▁" + word, 0.0
        for n in range(len(marked)):
            for cuts in combinations(range(1, len(marked)), n):
                pieces = [marked[i:j] for i, j in zip((0, *cuts), (*cuts, len(marked)))]
                total += math.prod(p.get(x, language.FLOOR if len(x) == 1 else 0) for x in pieces)
        assert model.word_scores([word])[0, 0] == pytest.approx(math.log(total))
    assert np.isfinite(model.word_scores(["é" * 500])).all()


def test_held_out_accuracy(spark, sf001, model_file):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.language_report(docs, model_file).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    rows = found.collect()
    assert len(rows) > 200 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_odd_texts_and_tables(spark, model_file):
    texts = ["the cat and the dog"] * 8 + ["le chat et la souris"] * 8 + [None, "", "123 !?", "x" * 50_000, "Łódź 한국"]
    langs = ["en"] * 8 + ["fr"] * 8 + [None, "en", None, None, None]
    docs = documents(spark, texts, langs=langs)
    rows = {r["doc_id"]: r for r in language.language_report(docs, model_file).collect()}
    assert [rows[i]["lang_pred"] for i in (0, 8, 16, 17, 18)] == ["en", "fr", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    unlabelled = documents(spark, ["some text"], langs=[None])
    assert language.language_report(unlabelled, model_file).collect()[0]["lang_pred"] == "und"
    assert language.language_report(docs.limit(0), model_file).count() == 0


def test_learns_from_all_of_1200_texts(spark):
    letters = [chr(0x4E00 + i) for i in range(1200)]
    model = language.learn_languages(documents(spark, letters), ["▁", *letters])
    assert model.probabilities[1:].min() > 0.5 * model.probabilities[1:].max()


def test_the_whole_vocabulary_counts(model_file):
    pieces = language.read_vocabulary(model_file)
    assert "▁international" in pieces and language.Pieces(pieces).longest == max(map(len, pieces)) > 12
