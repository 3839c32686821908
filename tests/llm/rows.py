"""Small documents that tests build."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, langs=None):
    """A documents table; ids count from 0."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else f"site{i}", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def noisy_texts(pieces, n=300, seed=5):
    """Random texts made of ``pieces``, so that patterns meet every neighbour."""
    draw = random.Random(seed)
    return ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 14))) for _ in range(n)]
