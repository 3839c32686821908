"""Secrets in texts, judged by who else has them.

Pattern matches say what looks like a credential, not whether it is one. Every candidate
value is hashed and counted over the whole corpus by distinct repositories and owners. A
value that several owners use in texts of their own is an example (documentation, a licence
hash, a test key), however alike the lines around it are; a value that stays with one owner looks
live, also when others hold copies of that owner's whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import SpanKind, count_kind, find_spans, listed, replaced
from tillroll.llm.stored import stored

#: An assignment's name and signs before the value; letters of the name in either case.
_ASSIGNED = "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"

PATTERNS = (
    SpanKind(
        "assign",
        _ASSIGNED + "[A-Za-z0-9+/_.=-]+",
        needs=(":", "="),
        value=lambda m: F.regexp_extract(m, "^" + _ASSIGNED + "([A-Za-z0-9+/_.=-]+)$", 1),
        keep=lambda v: F.length(v) >= 12,
    ),
    SpanKind("access", "AKIA[A-Z0-9]+", needs=("AKIA",), keep=lambda v: F.length(v) >= 18),
    SpanKind("hex", "(?<![0-9a-f])[0-9a-f]{16,}+"),
)

#: Formats that providers publish for their keys. They count only while they look live.
ISSUED = (
    SpanKind(
        "issued",
        "(?<![A-Za-z0-9_])(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,}|AIza[A-Za-z0-9_-]{35})",
        needs=("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "xox", "sk_live_", "AIza"),
    ),
)


def find_secrets(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    keep_rows: bool = False,
) -> DataFrame:
    """One row per document: ``key``, ``spans`` (all that count, in order), ``n_live`` and
    ``n_examples`` (candidates by verdict); with ``keep_rows`` also ``row``, the whole input
    row, and ``live``, the spans that look live.

    A candidate is an example when at least ``example_owners`` owners hold its value, each in a
    repository and a text of its own; repositories of unknown owner count as owners. A text that
    several hold, but for case and white space, counts for the first of them, so doubtful values
    look live. Spans of ``PATTERNS`` always count, those of ``ISSUED`` only when live. A NULL or
    empty text has no spans. Repeated rows stay, each with its own result.

    The texts are scanned once: candidates are stored with a row number, and the corpus-wide
    counts combine before each shuffle, so a value in a third of all documents is no burden.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row") if keep_rows else F.lit(None).cast("string").alias("row"),
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
    )
    found = find_spans(rows, "text", (*PATTERNS, *ISSUED), "spans")
    content = F.xxhash64(F.lower(F.regexp_replace(F.trim("text"), "\\s+", " ")))
    found = found.withColumn("content", F.when(F.size("spans") > 0, content)).drop("text")
    found = stored(found.withColumn("number", F.monotonically_increasing_id()), "secrets")
    candidates = found.where(F.size("spans") > 0).select(
        "number",
        "content",
        F.coalesce("owner", F.concat(F.lit("repository "), "repository")).alias("owner"),
        F.coalesce("repository", "owner").alias("repository"),
        F.explode("spans.value").alias("value"),
    )
    candidates = candidates.withColumn("hash", F.sha2("value", 256))
    examples = (
        candidates.where(F.col("owner").isNotNull())
        .groupBy("hash", "content")
        .agg(F.min(F.struct("owner", "repository")).alias("holder"))
        .groupBy("hash", "holder.owner")
        .agg(F.min("holder.repository").alias("repository"))
        .groupBy("hash", "repository")
        .agg(F.lit(1).alias("seen"))
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("owners"))
        .where(F.col("owners") >= example_owners)
        .select("hash")
    )
    copied = stored(candidates.join(examples, "hash", "left_semi").groupBy("number").agg(F.collect_set("value").alias("copied")), "copied_secrets")
    # rows without candidates, which are most, take no part in the join
    none = F.array().cast("array<string>")
    some = found.where(F.size("spans") > 0).join(copied, "number", "left").withColumn("copied", F.coalesce("copied", none))
    judged = some.unionByName(found.where(F.size("spans") == 0).withColumn("copied", none))
    live = F.filter("spans", lambda s: ~F.array_contains(F.col("copied"), s["value"]))
    issued = [k.name for k in ISSUED]
    judged = judged.withColumn("live", live).withColumn(
        "counted", F.filter("spans", lambda s: ~s["kind"].isin(issued) | ~F.array_contains(F.col("copied"), s["value"]))
    )
    return judged.select(
        *(["row", "live"] if keep_rows else []),
        F.col("key").alias(key),
        F.col("counted").alias("spans"),
        F.size("live").cast("long").alias("n_live"),
        (F.size("spans") - F.size("live")).cast("long").alias("n_examples"),
    )


def masked(text: Column, live: Column) -> Column:
    """The text with every live-looking secret replaced by its kind in brackets."""
    return replaced(text, live, lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts and places of secrets per document, as digests that are easy to compare."""
    found = find_secrets(documents)
    base = F.filter("spans", lambda s: s["kind"].isin([k.name for k in PATTERNS]))
    return found.select(
        "doc_id",
        count_kind(F.col("spans"), "assign").alias("n_assign"),
        count_kind(F.col("spans"), "access").alias("n_access"),
        count_kind(F.col("spans"), "hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        "n_live",
        "n_examples",
    )
