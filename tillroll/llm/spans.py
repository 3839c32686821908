"""Spans of regular-expression matches in texts, with DataFrame functions only.

Spark's functions return what a pattern matches but not where. ``split`` returns the text
between the same matches, so a running sum over both gives every match's place, in code
points. A span is a struct of ``start``, ``rank`` (the order of kinds at one start), ``end``
(exclusive), ``kind`` and ``value``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"
SPANS = f"array<{SPAN}>"

#: A word that tells something: three or more letters, digits and joiners, one a letter.
WORD = "[\\p{L}\\p{N}_'-]{3,}+"
INSIDE_WORD = "[\\p{L}\\p{N}_'-]"


@dataclass(frozen=True)
class SpanKind:
    """A kind of span: the Java pattern of its matches, and which of them count.

    ``needs``: strings of which a text must hold one, else the pattern isn't tried.
    ``value``: what a match says, for example the secret in an assignment (default: all).
    ``keep``: whether a match counts, given its value.
    """

    name: str
    pattern: str
    needs: Sequence[str] = ()
    value: Callable[[Column], Column] = lambda match: match
    keep: Callable[[Column], Column] | None = None


#: Elements that are gone through at once, and characters of a text's pages. Both keep work in
#: proportion to a text's length and its number of spans.
BLOCK = 256
PAGE = 4096


def no_spans() -> Column:
    return F.array().cast(SPANS)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """All running results over an array of integers: element i combines the first i values.

    Goes through blocks and then through the blocks' results, as appending to one long array would
    copy it for every element. ``combine`` must be associative.
    """
    none = F.array().cast("array<int>")

    def through(some: Column) -> Column:
        def add(done: Column, value: Column) -> Column:
            return F.array_append(done, F.coalesce(combine(F.try_element_at(done, F.lit(-1)), value), value))

        return F.aggregate(some, none, add)

    def joined(blocks: Column) -> Column:
        before = through(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return let(before, lambda t: F.flatten(F.transform(blocks, lambda b, i: F.transform(b, lambda v: F.when(i > 0, combine(F.get(t, i - 1), v)).otherwise(v)))))

    def blocks(all_values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_values), F.lit(BLOCK))
        return F.transform(firsts, lambda first: through(F.slice(all_values, first, F.lit(BLOCK))))

    return F.when(F.size(values) > 0, let(values, lambda v: let(blocks(v), joined))).otherwise(none)


def placed(matches: Column, gaps: Column, kind: str, rank: int, value: Callable[[Column], Column]) -> Column:
    """Spans of ``matches``, given the texts between them."""
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, match: F.length(gap) + F.length(match))

    def span(end: Column, match: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), value(match).alias("value")
        )

    return F.zip_with(running(steps, lambda before, step: before + step), matches, span)


def pages(text: Column) -> Column:
    """The text in pieces of ``PAGE`` characters, for ``part_of``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))


def part_of(paged: Column, begin: Column, end: Column) -> Column:
    """Characters ``begin`` up to ``end`` of a text, without going through what stands before."""
    first = F.floor(begin / PAGE).cast("int")
    some = F.slice(paged, first + 1, F.floor((end - 1) / PAGE).cast("int") - first + 1)
    return F.when(end > begin, F.substring(F.array_join(some, ""), begin - first * PAGE + 1, end - begin)).otherwise("")


def _kept(spans: Column, keep: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda s: F.coalesce(keep(s["value"]), F.lit(False)))


def in_order(spans: Column) -> Column:
    """Spans by start, then by the order of kinds."""
    return F.array_sort(spans)


def find_spans(rows: DataFrame, text: str, kinds: Sequence[SpanKind], into: str) -> DataFrame:
    """``rows`` with the array column ``into``: the text's spans of all kinds, in order.

    A NULL or empty text has none. Matches of one kind don't overlap; those of two may.
    """
    keep = rows.columns
    matches, gaps = {}, {}
    for k in kinds:
        tried = F.lit(True)
        if k.needs:
            tried = F.lit(False)
            for s in k.needs:
                tried = tried | F.contains(F.col(text), F.lit(s))
        matches[f"_matches_{k.name}"] = F.when(tried, F.regexp_extract_all(F.col(text), F.lit(k.pattern), F.lit(0)))
    found = rows.withColumns(matches)
    for k in kinds:
        some = F.size(F.col(f"_matches_{k.name}")) > 0
        gaps[f"_gaps_{k.name}"] = F.when(some, F.split(F.col(text), k.pattern, -1))
    found = found.withColumns(gaps)
    parts = []
    for rank, k in enumerate(kinds):
        spans = placed(F.col(f"_matches_{k.name}"), F.col(f"_gaps_{k.name}"), k.name, rank, k.value)
        if k.keep is not None:
            spans = _kept(spans, k.keep)
        parts.append(F.when(F.col(f"_gaps_{k.name}").isNull(), no_spans()).otherwise(spans))
    return found.select(*keep, in_order(F.concat(*parts)).alias(into))


def words_beside(paged: Column, span: Column, reach: int) -> Column:
    """Lower-case words within ``reach`` characters before and after the span, on any line of the
    text that ``pages`` has cut."""
    begin = F.greatest(span["start"] - reach, F.lit(0))
    before = part_of(paged, begin, span["start"])
    after = part_of(paged, span["end"], span["end"] + reach)
    # a word cut by the window's edge is dropped
    before = F.when(begin > 0, F.regexp_replace(before, f"^{INSIDE_WORD}+", "")).otherwise(before)
    after = F.when(F.length(after) >= reach, F.regexp_replace(after, f"{INSIDE_WORD}{{1,{reach}}}$", "")).otherwise(after)
    near = F.concat(before, F.lit(" "), after)
    return F.filter(F.regexp_extract_all(F.lower(near), F.lit(WORD), F.lit(0)), lambda w: F.rlike(w, F.lit("\\p{L}")))


def listed(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by ``label(span)``; spans are in order.

    Of overlapping spans the first gives the label, and the replaced part reaches to the end
    of the last.
    """

    def rebuilt(paged: Column) -> Column:
        def pieces(reach: Column) -> Column:
            # a span that begins after all before it have ended begins a new part
            first = F.filter(F.sequence(F.lit(0), F.size(spans) - 1), lambda i: (i == 0) | (F.get(spans, i)["start"] >= F.get(reach, i - 1)))

            def piece(i: Column) -> Column:
                before = F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
                return F.concat(part_of(paged, before, F.get(spans, i)["start"]), label(F.get(spans, i)))

            rest = part_of(paged, F.element_at(reach, -1), F.length(text))
            return F.concat(F.array_join(F.transform(first, piece), ""), rest)

        return let(running(F.transform(spans, lambda s: s["end"]), F.greatest), pieces)

    return F.when(F.size(spans) > 0, let(pages(text), rebuilt)).otherwise(text)
