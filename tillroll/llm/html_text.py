"""Main text of web pages, by two passes of block rules.

A page is cut into blocks at the tags that break lines. The first pass decides the clear ones:
what stands in menus, footers, forms and other furniture is out, and so are blocks of links; a
long block with the stop words of running text is in. A class or id that names furniture is only
a hint: an element around most of the running text is no furniture. A form is one only by name too,
as some servers put the whole page into one. Short blocks say too little by themselves: in the
second pass each takes the label of the nearest decided neighbour in its part of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that never hold text of the page.
UNSEEN = "head script style noscript template svg math iframe object canvas select button textarea title".split()
#: Elements around the text of the page.
FURNITURE = "nav header footer aside menu dialog".split()
#: Words in a class, id or role that name furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header login menu "
    "modal nav navbar navigation newsletter notice notices pagination popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Elements that hold the main text.
MAIN = ("article", "main")
#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose end tag is often left out: the next of their kind ends them.
UNCLOSED = frozenset("p li tr td th dd dt".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: The most frequent words of four languages. Pages that hardly have any are in another one, and
#: their blocks are judged by length and links only.
STOP_WORDS = frozenset(
    "a an and are as at be been but by for from had has have he her his i if in is it its more not of on or our she so than that the their "
    "there they this to was we were what when which who will with would you your "
    "au aux avec ce ces cette dans de des du elle en est et être eux il ils je la le les leur lui mais ne nous on ou où par pas plus pour "
    "qu que qui sa se ses son sont sur un une vous "
    "als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr im ist mit nach "
    "nicht noch nur oder sich sie sind so über um und uns vom von vor war wie wir wird zu zum zur "
    "al como con cuando del el ella ellos era es esta este ha han hay las lo los me mi muy más ni no nos o para pero por porque sin sobre "
    "son su sus también te tiene todo una uno y ya".split()
)

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)>|<[!?][^>]*>", re.S
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Rules:
    """Thresholds of the first pass."""

    long_text: int = 70  # characters from which a block can decide by itself
    stop_words: float = 0.2  # share of stop words in running text
    links: float = 0.5  # share of characters in links from which a block is a list of links
    known_language: float = 0.1  # share of stop words below which a page is in no language they are of


@dataclass
class Block:
    text: str
    links: int  # characters inside links
    furniture: bool
    main: int  # number of the article or main element it stands in; 0 outside
    named: int  # number of the innermost element that only a name makes furniture; 0 outside

    @cached_property
    def words(self) -> tuple[int, int]:
        """How many stop words and how many words the block has."""
        words = _WORD.findall(self.text.lower())
        return sum(map(STOP_WORDS.__contains__, words)), len(words)


#: A wrapper has this many times the text that stands beside it in short blocks.
WRAPPED = 4

#: What makes an element furniture: nothing, a part of a name, a whole name, or its tag.
NOTHING, PART, NAME, TAG = range(4)


def _label(name: str, attributes: str) -> int:
    if name in FURNITURE:
        return TAG
    if name == "form":
        return NAME
    if "=" not in attributes or name in ("html", "body", *MAIN):
        return NOTHING
    names = " ".join("".join(value) for value in _NAMES.findall(attributes)).lower()
    if not FURNITURE_NAMES.isdisjoint(names.split()):
        return NAME
    return NOTHING if FURNITURE_NAMES.isdisjoint(re.split(r"[\s_-]+", names)) else PART


@dataclass
class Named:
    """An element that only its name makes furniture."""

    inside: int  # number of the next such element around it
    label: int
    has_main: bool = False  # whether an article or main element begins in it
    own: int = 0  # characters of running text outside further named elements
    plain: int = 0  # characters of any text but links there
    all: int = 0  # characters of all running text
    furniture: bool = False


class _Page:
    """Reads a page's tokens into blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int, int]] = []  # name, whether furniture, numbers of main and named element
        self.named = [Named(0, NOTHING)]  # the first is the page
        self.parts: list[str] = []
        self.mains = self.linked = 0
        self.in_link = False

    def add(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            self.parts.append(text)
            if self.in_link:
                self.linked += len(text.strip())

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            _, furniture, main, named = self.open[-1] if self.open else ("", False, 0, 0)
            self.blocks.append(Block(text, self.linked, furniture, main, named))
        self.parts, self.linked = [], 0

    def start(self, name: str, label: int) -> None:
        """A tag that begins a block, or any tag of page furniture."""
        self.end_block()
        if self.open and (self.open[-1][0] == "p" and name in BLOCKS or self.open[-1][0] == name and name in UNCLOSED):
            self.open.pop()
        if name not in VOID:
            _, furniture, main, named = self.open[-1] if self.open else ("", False, 0, 0)
            if label == TAG or label == NAME and main:
                furniture = True
            elif label:
                self.named.append(Named(named, label))
                named = len(self.named) - 1
            if name in MAIN and not main:
                self.mains += 1
                main = self.mains
                self.named[named].has_main = True
            self.open.append((name, furniture, main, named))

    def end(self, name: str) -> None:
        self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == name:
                del self.open[i:]
                break


def _judge_names(found: list[Block], named: list[Named], rules: Rules) -> None:
    """Mark the blocks of named elements as furniture, except where the name must be wrong.

    Of the named elements that stand in one place, that with the most running text can be a
    wrapper of the page's text. It is one if no running text stands beside it, and hardly any short
    text; if it holds a main element or only a part of its name says furniture, less than its own
    is enough.
    """
    for block in found:
        if not block.furniture and is_running(block, rules):
            named[block.named].own += len(block.text)
        if not block.furniture:
            named[block.named].plain += len(block.text) - block.links
    most = [0] * len(named)
    for element in reversed(named[1:]):
        element.all += element.own
        around = named[element.inside]
        around.all += element.all
        around.has_main |= element.has_main
        most[element.inside] = max(most[element.inside], element.all)
    for element in named[1:]:
        around = named[element.inside]
        if most[element.inside] or around.own:
            beside = around.own if element.label == PART or element.has_main else around.own and element.all
            short = 0 if element.has_main else (around.plain - around.own) * WRAPPED
            wrapper = element.all == most[element.inside] and element.all > max(beside, short)
        else:
            wrapper = element.has_main
        element.furniture = around.furniture or not wrapper
    for block in found:
        block.furniture |= named[block.named].furniture


def blocks(page: str, rules: Rules = Rules()) -> list[Block]:
    """The page's blocks in order, without empty ones."""
    read, at, inline, unended = _Page(), 0, set(), set()
    last = page.rfind(">") + 1  # no tag ends later
    while found := _TOKENS.search(page, at, last):
        read.add(page[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if name in UNSEEN:
            if not found["end"] and name not in unended:
                ending = re.compile(f"</{name}\\s*>", re.I).search(page, at)
                at = ending.end() if ending else len(page) if name in ("script", "style") else at
                if not ending:
                    unended.add(name)
        elif name == "a":
            read.in_link = not found["end"]
        elif name == "br":
            read.parts.append(" ")
        elif found["end"]:
            if name in BLOCKS or name in inline:
                read.end(name)
        elif name:
            label = _label(name, found["attributes"])
            if label and name not in BLOCKS and name not in VOID:
                inline.add(name)
            if name in BLOCKS or name in inline:
                read.start(name, label)
        elif found[0].startswith("<!--") and not found[0].endswith("-->"):
            at = len(page)
    read.add(page[at:].partition("<!--")[0])
    read.end_block()
    if len(read.named) > 1:
        _judge_names(read.blocks, read.named, for_language(read.blocks, rules))
    return read.blocks


def for_language(found: list[Block], rules: Rules) -> Rules:
    """The rules for a page's language: without stop words if none of theirs are in its long blocks."""
    counts = [b.words for b in found if len(b.text) >= rules.long_text and b.links <= rules.links * len(b.text)]
    known = sum(s for s, _ in counts) >= rules.known_language * sum(n for _, n in counts)
    return rules if known else replace(rules, stop_words=0.0)


def is_running(block: Block, rules: Rules) -> bool:
    """Whether the block is long, has the stop words of running text and is no list of links."""
    if len(block.text) < rules.long_text or not block.main and block.links > rules.links * len(block.text):
        return False
    stop_words, words = block.words
    return words > 0 and stop_words >= rules.stop_words * words


def first_pass(block: Block, has_main: bool, rules: Rules) -> bool | None:
    """True for main text, False for the rest, None where the block doesn't say."""
    if block.furniture or has_main and not block.main:
        return False
    if not block.main and block.links > rules.links * len(block.text):
        return False
    return True if is_running(block, rules) else None


def second_pass(found: list[Block], labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one; of two at equal distance,
    main text wins. Inside a main element only its own text counts as a neighbour; where that has
    no decided block, all of it is main text. Elsewhere a block without neighbours isn't."""

    def nearest(order) -> dict[int, int | None]:
        last, near = {}, {}
        for i in order:
            block = found[i]
            near[i] = last.get(block.main)
            if labels[i] is not None and not (block.main and block.furniture):
                last[block.main] = i
        return near

    before, after = nearest(range(len(found))), nearest(reversed(range(len(found))))
    out = []
    for i, label in enumerate(labels):
        if label is None:
            decided = [(abs(i - n), not labels[n]) for n in (before[i], after[i]) if n is not None]
            label = not min(decided)[1] if decided else bool(found[i].main)
        out.append(label)
    return out


def main_text(page: str, rules: Rules = Rules()) -> str:
    """The page's main text: its blocks joined by line ends, white space inside them one space."""
    found = blocks(page, rules)
    rules = for_language(found, rules)
    has_main = any(b.main and not b.furniture for b in found)
    labels = [first_pass(b, has_main, rules) for b in found]
    short = sum(len(b.text) for b, label in zip(found, labels) if label is None)
    if True not in labels and not has_main and short >= 2 * rules.long_text:
        labels = [label is None for label in labels]  # a page of short blocks only
    labels = second_pass(found, labels)
    return "\n".join(b.text for b, label in zip(found, labels) if label)


def extract_text(page: Column, rules: Rules = Rules()) -> Column:
    """Main text of HTML pages; empty for NULL and for pages without any."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p, rules) if p else "" for p in pages], dtype="object")

    return texts(page)


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    found = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
