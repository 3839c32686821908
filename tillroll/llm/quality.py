"""Quality rules that learn from each source what its texts normally look like.

Fixed rules reject texts that are too short or repeat themselves. The others become a vector of
transformed statistics, and each language and source gets a robust centre and spread of those:
the minimum covariance determinant, the estimate from the three quarters of the texts that
lie closest together. The search for it has several starts, and the one that ends with the lowest
determinant wins. What lies far outside by Mahalanobis distance is rejected. A few odd texts can't
shift the estimate that judges them.

Statistics are computed once and stored. Every step of the estimate is an aggregate that
combines before its shuffle, so one source may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 8

#: Transformed statistics, and the smallest spread each is given. Most texts have no symbols or
#: repeats at all; without a least spread, the first symbol would make a text an outlier.
FEATURES = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.1),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.col("n_words")), 0.1),
    "repeated_lines": (lambda: F.log1p("n_dup_lines"), 0.5),
    "repeated_words": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.15),
}

#: The part of a group that its estimate comes from, and the factor by which the covariance of
#: that part of a normal distribution in four dimensions falls short.
CORE = 0.75
CORE_FACTOR = 1.485

#: Starts of the search for a group's core, and about how many texts each but the first is made
#: from. A search ends when no determinant falls by more than the tolerance.
STARTS = 4
START_TEXTS = 12
TOLERANCE = 1e-3


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows.

    Windows are compared by 64-bit hashes of their words.
    """
    data = text.encode()
    words = data.split()  # splits at ASCII white space only, for bytes
    n = len(words)
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if n > WINDOW:
        hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        windows = np.zeros(n - WINDOW + 1, np.uint64)
        for i in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(windows)]
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        if same.any():
            twice = np.zeros(len(windows), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            edges = np.zeros(n + 1, np.int64)
            edges[: len(windows)] += twice
            edges[WINDOW:] -= twice
            repeated = int((np.cumsum(edges)[:n] > 0).sum())
    return n, chars, symbols, len(lines) - len(set(lines)), repeated


def statistics(text: Column) -> Column:
    """``text_statistics`` as a struct; all 0 for NULL."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_statistics(t) if t else (0, 0, 0, 0, 0) for t in texts], columns=names, dtype="int64")

    return found(text)


def base_failed() -> Column:
    """Too short, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def inverted(matrix: Column, size: int) -> Column:
    """The ``inverse`` of a square matrix, both as one array, and the matrix's ``determinant``."""

    @F.pandas_udf("inverse array<double>, determinant double")
    def found(matrices: pd.Series) -> pd.DataFrame:
        square = [np.reshape(m, (size, size)) for m in matrices]
        return pd.DataFrame({"inverse": [np.linalg.inv(m).ravel() for m in square], "determinant": [np.linalg.det(m) for m in square]})

    return found(matrix)


def squared_distance(features: list[str]) -> Column:
    """Mahalanobis distance of the row's features from ``centre`` under ``inverse``, squared."""
    size = len(features)
    apart = [F.col(f) - F.col("centre")[i] for i, f in enumerate(features)]
    terms = [apart[i] * apart[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)]
    return sum(terms[1:], terms[0])


def _estimate(core: DataFrame, groups: list[str], prior_rows: int) -> DataFrame:
    """Centre, inverse covariance and its determinant for each group and start, from these rows."""
    features = list(FEATURES)
    size = len(features)
    least = [spread**2 for _, spread in FEATURES.values()]
    diagonal = [F.lit(least[i] if i == j else 0.0) for i in range(size) for j in range(size)]
    sums = core.groupBy(*groups, "start", "prior").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(f) for f in features]).alias("mean"),
        F.array(*[F.covar_pop(a, b) for a in features for b in features]).alias("spread"),
    )
    weight = F.col("n") / (F.col("n") + prior_rows)
    centre = F.zip_with("mean", "prior", lambda m, p: m * weight + p * (1 - weight))
    covariance = F.zip_with("spread", F.array(*diagonal), lambda s, d: s * CORE_FACTOR * weight + d)
    found = sums.select(*groups, "start", "prior", centre.alias("centre"), inverted(covariance, size).alias("found"))
    return stored(found.select(*groups, "start", "prior", "centre", "found.*"), "estimate")


def _closer(rows: DataFrame, estimate: DataFrame, groups: list[str], prior_rows: int) -> DataFrame:
    """The estimate from the ``CORE`` of each group that lies closest under the one before."""
    placed = rows.join(estimate, groups).withColumn("distance", squared_distance(list(FEATURES)))
    # stored, so that its size is known and a hot group needs no shuffle of its rows
    edge = stored(placed.groupBy(*groups, "start").agg(F.percentile_approx("distance", CORE, 10_000).alias("edge")), "edge")
    return _estimate(placed.join(edge, [*groups, "start"]).where("distance <= edge"), groups, prior_rows)


def robust_estimates(rows: DataFrame, groups: list[str], prior_rows: int = 50) -> DataFrame:
    """For each group ``centre``, ``inverse`` (of the covariance) and ``determinant``, the least found.

    The first start is the medians of all rows, the others are a few rows of the group each, chosen
    by their hash. Every step keeps the ``CORE`` of each group that lies closest under the estimate
    before and estimates anew from it, which never raises the determinant. After two steps only the
    best start of each group goes on, until nothing changes. Small groups lean on the medians of
    all rows: they count as ``prior_rows`` more rows.
    """
    features = list(FEATURES)
    size = len(features)
    middle = F.array(*[F.coalesce(F.percentile_approx(f, 0.5, 10_000), F.lit(0.0)) for f in features])
    sizes = stored(rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("size")).crossJoin(F.broadcast(rows.agg(middle.alias("prior")))), "groups")

    least = [spread**2 for _, spread in FEATURES.values()]
    apart = F.array(*[F.lit(1 / least[i] if i == j else 0.0) for i in range(size) for j in range(size)])
    middles = sizes.select(*groups, F.lit(0).alias("start"), "prior", F.col("prior").alias("centre"), apart.alias("inverse"), F.lit(float("inf")).alias("determinant"))
    starts = rows.join(sizes, groups).withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(STARTS - 1))))
    chosen = F.pmod(F.xxhash64("start", *features), F.lit(1_000_000)) * F.col("size") < START_TEXTS * 1_000_000
    estimate = middles.unionByName(_estimate(starts.where(chosen), groups, prior_rows))
    for _ in range(2):
        estimate = _closer(rows, estimate, groups, prior_rows)
    names = [c for c in estimate.columns if c not in groups]
    best = estimate.groupBy(*groups).agg(F.min_by(F.struct(*names), F.struct("determinant", "start")).alias("best"))
    estimate = stored(best.select(*groups, "best.*"), "estimate")
    while True:
        following = _closer(rows, estimate, groups, prior_rows)
        before = estimate.select(*groups, F.col("determinant").alias("before"))
        fallen = following.join(before, groups).where(F.col("determinant") < (1 - TOLERANCE) * F.col("before"))
        if fallen.isEmpty():
            return estimate.drop("prior", "start")
        estimate = following


def judge_quality(
    documents: DataFrame, key: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source"), limit: float = 30.0
) -> DataFrame:
    """One row per document: ``key``, its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``kept`` is false for texts that fail the fixed rules (a NULL text has no words) and for
    those whose squared distance from their group exceeds ``limit``, which about one in 200,000
    texts of a normal distribution does. Rows without a language or
    source form groups of their own. Repeated rows stay, each with its own result.
    """
    names = [f"group_{i}" for i in range(len(groups))]
    grouped = [F.coalesce(F.col(g).cast("string"), F.lit("")).alias(n) for g, n in zip(groups, names)]
    found = documents.select(F.col(key).alias("key"), *grouped, statistics(F.col(text)).alias("found")).select("key", *names, "found.*")
    rows = stored(found.withColumn("base_failed", base_failed()), "statistics")
    vectors = rows.withColumns({name: F.when(~F.col("base_failed"), make()) for name, (make, _) in FEATURES.items()})
    estimates = robust_estimates(vectors.where(~F.col("base_failed")), names).drop("determinant")
    judged = vectors.join(estimates, names, "left").withColumn("distance", squared_distance(list(FEATURES)))
    return judged.select(
        F.col("key").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"),
        "distance",
    )


def quality_report(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_quality(documents)
