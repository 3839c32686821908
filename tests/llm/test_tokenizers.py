"""Token counts and byte-level BPE against the public libraries."""

import hashlib
import os
import random

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, token_counts
from tests.llm.rows import documents, noisy_texts

PIECES = ["the", " ", "  ", "ing", "\n", "\t", "é", "😀", "한", "▁", "²", "12", ".", "--", "'ll", "<s>", "</s>", "<0x0A>", "\r\n", "日本", "x", " ", "A"]
TEXTS = [None, "", " ", "\n\n", "a" * 20_000, "word " * 20_000, *noisy_texts(PIECES, 500)]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def pieces(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def test_counts_match_the_library(spark, model_file, pieces):
    rows = token_counts.token_report(documents(spark, TEXTS), model_file).collect()
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        n = len(pieces.encode(text))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 4096)


def test_every_prefix_count(model_file, pieces):
    with open(model_file, "rb") as f:
        counter = token_counts.PrefixCounter(f.read())
    for text in ["unbelievable", "      x", "Übermenschlichkeit", " ........."]:
        counts = counter.prefix_counts("▁" + text.replace(" ", "▁"))
        assert list(counts[2:]) == [len(pieces.encode(text[:n])) for n in range(1, len(text) + 1)]


def test_longest_fitting_prefix(spark, model_file, pieces):
    texts = [t for t in TEXTS if t is None or len(t) < 100]
    out = documents(spark, texts).select("doc_id", token_counts.fitting_prefix(spark, model_file, F.col("text"), 5).alias("cut"))
    for r in out.collect():
        text = texts[r["doc_id"]]
        best = None if text is None else max((text[:n] for n in range(len(text) + 1) if len(pieces.encode(text[:n])) <= 5), key=len)
        assert r["cut"] == best


def _sha(content):
    return hashlib.sha256(content).hexdigest()


def test_ids_match_the_library_and_decode(spark, rank_file):
    with open(rank_file, "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, TEXTS)
    ids = docs.select("doc_id", "text", byte_bpe.encode(spark, rank_file, F.col("text")).alias("ids"))
    for r in ids.select("*", byte_bpe.decode(spark, rank_file, F.col("ids")).alias("back")).collect():
        assert r["ids"] == library.encode_ordinary(r["text"] or "") and r["back"] == (r["text"] or "")
    for r in byte_bpe.round_trip(docs, rank_file).collect():
        expected = library.encode_ordinary(TEXTS[r["doc_id"]] or "")
        listed = ",".join(map(str, expected)).encode()
        assert tuple(r)[1:] == (len(expected), _sha(listed), _sha((TEXTS[r["doc_id"]] or "").encode()))


def test_stream_decodes_split_characters(rank_file):
    tokens = {i: bytes([i]) for i in range(256)}
    decoder = byte_bpe.StreamingDecoder(tokens)
    parts = [decoder.feed([b]) for b in "aé한😀b".encode()]
    assert parts == ["a", "", "é", "", "", "한", "", "", "", "😀", "b"]
    assert decoder.feed([0xE4, 0xBD]) == "" and decoder.finish() == "�"


def test_restarts_change_nothing(rank_file, monkeypatch):
    with open(rank_file, "rb") as f:
        content = f.read()
    texts = [t for t in TEXTS if t]
    coder = byte_bpe.ByteBpe(content)
    kept = [coder.encode(t) for t in texts]
    monkeypatch.setattr(byte_bpe, "KEPT_STATES", 50)
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 20)
    coder = byte_bpe.ByteBpe(content)
    assert [coder.encode(t) for t in texts] == kept


def test_empty_and_clashing_tables(spark, model_file, rank_file):
    clash = documents(spark, ["a b", "a b"]).selectExpr("1L doc_id", "text", "'x' n_tokens", "'y' coded")
    assert [r["n_tokens"] for r in token_counts.token_report(clash, model_file).collect()] == [2, 2]
    assert [r["n_tokens"] for r in byte_bpe.round_trip(clash, rank_file).collect()] == [2, 2]
    assert token_counts.token_report(clash.limit(0), model_file).count() == 0


def test_one_very_long_word_keeps_few_states(rank_file, monkeypatch):
    with open(rank_file, "rb") as f:
        coder = byte_bpe.ByteBpe(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    monkeypatch.setattr(byte_bpe, "KEPT_STATES", 1000)
    draw = random.Random(3)
    word = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(60_000))
    assert coder.encode(word) == library.encode_ordinary(word)
    assert len(coder.transducer.states) <= 1000 + byte_bpe.STEPS_AHEAD + 2
