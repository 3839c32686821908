"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Removing those
is not enough when a word beside them (a name, a nickname, an account number) stands for the
same person elsewhere. The corpus tells which words do: for a word and a protected value, the
share of the word's texts in which it stands beside that value estimates P(value | word), and
``log2(P(value | word) / P(value))`` is what the word discloses, in bits. Few texts say little,
so the lower confidence bound of that share is what counts. Words over the thresholds are
generalised or removed wherever they occur.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import (
    INSIDE_WORD,
    SPANS,
    WORD,
    SpanKind,
    count_kind,
    find_spans,
    in_order,
    let,
    listed,
    no_spans,
    pages,
    placed,
    replaced,
    words_beside,
)
from tillroll.llm.stored import stored


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    def small(part: Column) -> Column:
        value = F.ltrim(part, F.lit("0"))
        return (F.length(value) <= 3) & (F.coalesce(value.try_cast("int"), F.lit(0)) <= 255)

    return F.forall(F.split(match, "\\."), small)


# Starts are held to the start of a run, or to the end of the match before (\G), which finds
# the same matches without trying every later start of a long run.
PATTERNS = (
    SpanKind(
        "email",
        "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
        needs=("@",),
    ),
    SpanKind("ip", "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}", needs=(".",), keep=_is_ip),
    SpanKind(
        "card",
        "(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        keep=lambda v: F.call_function("luhn_check", _digits(v)),
    ),
    SpanKind(
        "phone",
        "\\+[0-9][ ().0-9-]+[0-9]",
        needs=("+",),
        keep=lambda v: F.length(_digits(v)).between(9, 15),
    ),
)

def _lower_bound(hits: Column, trials: Column, z: float) -> Column:
    """Lower end of the Wilson interval of a share, ``z`` standard errors below its centre."""
    share = hits / trials
    margin = z * F.sqrt(share * (1 - share) / trials + z * z / (4 * trials * trials))
    return (share + z * z / (2 * trials) - margin) / (1 + z * z / trials)


def _count_texts(words: DataFrame) -> DataFrame:
    """In how many distinct texts each word stands."""
    return words.groupBy("word", "text_hash").agg(F.lit(1).alias("seen")).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))


def disclosing_words(
    found: DataFrame, reach: int = 60, confidence: float = 0.9, generalise_at: float = 0.5, min_bits: float = 4.0
) -> DataFrame:
    """Rows of ``text_hash``, ``word`` and ``share``: words that disclose a protected value, in
    each text that holds them.

    ``found`` has ``text`` and ``spans``. A passage is the words beside a value; equal passages
    count once, so copies of a document add no evidence. ``share`` is the least P(value | word)
    that the word's texts and passages support with ``confidence``. A word needs a share of at
    least ``generalise_at`` and ``min_bits`` of information about the value. By the defaults a
    word seen only beside one value discloses it from two texts on.
    """
    z = NormalDist().inv_cdf(confidence)

    def beside_spans(paged: Column) -> Column:
        return F.transform(
            "spans", lambda s: F.struct(F.xxhash64(s["value"]).alias("value"), F.array_distinct(words_beside(paged, s, reach)).alias("words"))
        )

    # the empty word stands in every passage and so counts those of each value
    beside = (
        found.where(F.size("spans") > 0)
        .select(F.explode(let(pages(F.col("text")), beside_spans)).alias("near"))
        .select("near.value", F.xxhash64("near.words").alias("passage"), F.explode(F.array_append("near.words", F.lit(""))).alias("word"))
        .groupBy("value", "passage", "word")
        .agg(F.lit(1).alias("seen"))
    )
    # pairs that would not reach the share even if the word stood nowhere else are left out
    passages = F.col("passages")
    counted = stored(
        beside.groupBy("word", "value")
        .agg(F.count(F.lit(1)).alias("passages"))
        .where((F.col("word") == "") | (_lower_bound(passages, passages, z) >= generalise_at)),
        "disclosure",
    )
    together = counted.where("word != ''")
    none = together.select(F.lit(0).cast("long").alias("text_hash"), "word", F.lit(0.0).alias("share")).limit(0)
    if together.isEmpty():
        return none
    words = found.select(
        F.xxhash64("text").alias("text_hash"),
        F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"),
    )
    # a word in too many texts of a sixteenth is in too many of all: common words, which are in
    # most texts, leave before the exact count moves a row for each word and text
    most = together.groupBy("word").agg(F.max("passages").alias("most"))
    sixteenth = _count_texts(words.where(F.pmod("text_hash", F.lit(16)) == 0).join(most.select("word"), "word", "left_semi"))
    rare = stored(
        most.join(sixteenth, "word", "left").where(F.coalesce("texts", F.lit(0)) * generalise_at <= F.col("most")).select("word"), "disclosure"
    )
    texts = _count_texts(words.join(rare, "word", "left_semi"))
    total = found.agg(F.count_distinct(F.xxhash64("text")).alias("total"))
    by_value = counted.where("word = ''").select("value", F.col("passages").alias("value_passages"))
    share = _lower_bound(F.least("passages", "texts"), F.col("texts"), z)
    bits = F.log2(share / (F.col("value_passages") / F.col("total")))
    telling = stored(
        together.join(texts, "word")
        .join(by_value, "value")
        .crossJoin(F.broadcast(total))
        .where((share >= generalise_at) & (bits >= min_bits))
        .groupBy("word")
        .agg(F.max(share).alias("share")),
        "disclosure",
    )
    return none if telling.isEmpty() else stored(words.join(telling, "word").distinct().select("text_hash", "word", "share"), "disclosure")


def _word_spans(rows: DataFrame, words: str, kind: str, rank: int, into: str) -> DataFrame:
    """The places of whole words of the array column ``words``, in either case."""
    quoted = F.array_join(F.transform(words, lambda w: F.concat(F.lit("\\Q"), w, F.lit("\\E"))), "|")
    pattern = F.concat(F.lit(f"(?iu)(?<!{INSIDE_WORD})(?:"), quoted, F.lit(f")(?!{INSIDE_WORD})"))
    some = F.size(words) > 0
    rows = rows.withColumn("_pattern", F.when(some, pattern))
    rows = rows.withColumns(
        {"_matches": F.regexp_extract_all(F.col("text"), F.col("_pattern"), F.lit(0)), "_gaps": F.split(F.col("text"), F.col("_pattern"), -1)}
    )
    spans = placed(F.col("_matches"), F.col("_gaps"), kind, rank, lambda m: m)
    return rows.withColumn(into, F.coalesce(spans, no_spans())).drop("_pattern", "_matches", "_gaps")


def _label(span: Column) -> Column:
    named = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
    return F.when(span["kind"] == "reveal", "").when(span["kind"] == "hint", "[TERM]").otherwise(named)


def find_personal_data(
    documents: DataFrame, key: str = "doc_id", text: str = "text", remove_at: float = 0.9, **disclosure
) -> DataFrame:
    """One row per document: ``key``, ``spans`` in order, and ``sanitised``, the text without them.

    Spans of ``PATTERNS`` become their kind in brackets. Words that disclose a protected value
    (see ``disclosing_words``, which takes the other settings) add spans of two kinds: ``hint``,
    generalised to ``[TERM]``, and from a share of ``remove_at`` ``reveal``, removed. Words
    inside a pattern's span add none. A NULL text has no spans and stays NULL; repeated rows
    stay, each with its own result.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = find_spans(rows, "text", PATTERNS, "spans")
    telling = disclosing_words(found, **disclosure)
    by_text = telling.groupBy("text_hash").agg(
        F.array_compact(F.collect_list(F.when(F.col("share") < remove_at, F.col("word")))).alias("hints"),
        F.array_compact(F.collect_list(F.when(F.col("share") >= remove_at, F.col("word")))).alias("reveals"),
    )
    both = found.withColumn("text_hash", F.xxhash64("text")).join(by_text, "text_hash", "left")
    both = _word_spans(both, "hints", "hint", len(PATTERNS), "_hints")
    both = _word_spans(both, "reveals", "reveal", len(PATTERNS) + 1, "_reveals")
    outside = F.filter(
        F.concat("_hints", "_reveals"),
        lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])),
    )
    spans = F.when(F.size("_hints") + F.size("_reveals") > 0, in_order(F.concat("spans", outside))).otherwise(F.col("spans"))
    both = both.withColumn("all_spans", spans.cast(SPANS))
    return both.select(
        F.col("key").alias(key),
        F.col("all_spans").alias("spans"),
        replaced(F.col("text"), F.col("all_spans"), _label).alias("sanitised"),
    )


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts and places of personal data per document, as digests that are easy to compare."""
    found = find_personal_data(documents)
    kinds = [k.name for k in PATTERNS]
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in kinds],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
