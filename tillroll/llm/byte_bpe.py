"""Byte-level BPE encoding by a finite-state transducer, and its streaming decoder.

The merges are compiled into a transducer that reads a text byte by byte and writes tokens. A
state holds every way the bytes read so far can go on: the last complete token and the beginning
of the next one. Tokens are settled once all ways have them, a few tokens back, and are written
at the end of a word, or earlier if it is long. States are made when a text first leads to them
(lazy determinisation).

Decoding is the inverse: a state machine over tokens that keeps the bytes of an unfinished
UTF-8 character between tokens, so a stream of ids gives text as soon as it is complete.
"""

from __future__ import annotations

import base64
import gc
import hashlib
from array import array
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.merges import Compatible
from tillroll.llm.worker import in_portions, keep_one

#: Where texts are split before merging: the public rank files' own pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: States, words and answers about pairs of tokens that a worker keeps at most; results don't depend
#: on them.
KEPT_PAIRS = 30_000
KEPT_STATES = 250_000
KEPT_WORDS = 80_000

#: Characters of the texts whose words are encoded together.
CHARS_AT_ONCE = 1_000_000

#: Bytes from which a word is read by itself, and how many are read before tokens are written.
LONG_WORD = 64
STEPS_AHEAD = 4096


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def _bytes_of(token: bytes) -> list[bytes]:
    return [token[i : i + 1] for i in range(len(token))]


class Steps:
    """Where each state goes for each byte, for many of them at once.

    An open hash table in two flat arrays, at most two thirds full.
    """

    def __init__(self, bits: int = 12):
        self.keys = np.full(1 << bits, -1, np.int64)
        self.states = np.zeros(1 << bits, np.int32)
        self.bits, self.used = bits, 0

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def add(self, keys: np.ndarray, states: np.ndarray) -> None:
        """Store new steps."""
        if 3 * (self.used + len(keys)) > 2 * len(self.keys):
            old = self.keys >= 0
            keys, states = np.concatenate([self.keys[old], keys]), np.concatenate([self.states[old], states])
            self.__init__((2 * len(keys)).bit_length())
        self.used += len(keys)
        places = self._place(keys)
        while len(keys):  # of several keys for one place the last stays, the others go on
            free = self.keys[places] == -1
            self.keys[places[free]], self.states[places[free]] = keys[free], states[free]
            on = self.keys[places] != keys
            keys, states, places = keys[on], states[on], (places[on] + 1) % len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The states behind ``keys`` (state and byte), -1 where there is none yet."""
        found = np.full(len(keys), -1, np.int32)
        places, asked = self._place(keys), np.arange(len(keys))
        while len(asked):
            there = self.keys[places]
            hit = there == keys
            found[asked[hit]] = self.states[places[hit]]
            on = ~hit & (there != -1)
            asked, keys, places = asked[on], keys[on], (places[on] + 1) % len(self.keys)
        return found


class Transducer:
    """Encodes the words of split texts.

    A way is the last complete token and the beginning of the next one; a state is the set of
    ways that are still open. Every beginning of a word has one encoding, so a state also tells
    the last token of the bytes read so far, and going back gives the tokens before it. Ways and
    beginnings are numbers, which keeps states small.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {i: t for t, i in ranks.items()}
        self.same = {i: i for i in self.tokens}  # one object for each id, which later lookups find faster
        self.compatible = Compatible(ranks, _bytes_of, KEPT_PAIRS)
        self.nothing = max(self.tokens) + 1  # the token before the first
        self.sizes = np.array([len(self.tokens.get(i, b"")) for i in range(self.nothing + 1)], np.int32)
        # beginnings of tokens: the next one for each byte, its length and the token it completes
        self.following: dict[int, int] = {}
        self.lengths, self.completes, self.goes_on = [0], [None], {0}
        for token in self.compatible.whole:
            node = 0
            for n, byte in enumerate(token, 1):
                self.goes_on.add(node)
                node = self.following.setdefault(node << 8 | byte, len(self.lengths))
                if node == len(self.lengths):
                    self.lengths.append(n)
                    self.completes.append(None)
            self.completes[node] = ranks[token]
        self.restart()

    def restart(self, ways: bytes = b"") -> int:
        """Forget all states but the first and the one with these ways; returns the latter."""
        self.states: list[bytes] = []  # the ways of each, 8 bytes a way
        self.lasts = array("i")
        self.numbers: dict[bytes, int] = {}
        self.steps = Steps()
        first = self._number(array("q", [self.nothing * len(self.lengths)]).tobytes())
        return self._number(ways) if ways else first

    def _number(self, ways: bytes) -> int:
        number = self.numbers.setdefault(ways, len(self.states))
        if number == len(self.states):
            self.states.append(ways)
            self.lasts.append(self._ways(number)[-1] // len(self.lengths))
        return number

    def _ways(self, state: int) -> memoryview:
        return memoryview(self.states[state]).cast("q")

    def step(self, state: int, byte: int) -> int:
        """The state after one more byte; made now if it is new."""
        ways, last, size = array("q"), None, len(self.lengths)
        for way in self._ways(state):
            before, node = divmod(way, size)
            node = self.following.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.goes_on:
                ways.append(before * size + node)
            token = self.completes[node]
            if last is None and token is not None:
                if before == self.nothing or self.compatible.follows(self.tokens[before], self.tokens[token]):
                    last = token
        ways.append(last * size)
        return self._number(ways.tobytes())

    def encode_words(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of the tokens of each word. All words are read at once, a byte of each at a time."""
        if len(self.states) > KEPT_STATES:
            self.restart()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        text = np.frombuffer(b"".join([words[i] for i in order.tolist()]), np.uint8)
        starts = np.cumsum(sizes) - sizes
        lasts = np.zeros(len(text), np.int32)  # the last token at every place
        states = np.zeros(len(words), np.int64)
        for at in range(int(sizes[0]) if len(words) else 0):
            longer = np.searchsorted(-sizes, -at)  # words are in order of length
            places = starts[:longer] + at
            keys = states[:longer] << 8 | text[places]
            found = self.steps.find(keys)
            if (found < 0).any():
                fresh = np.unique(keys[found < 0])
                self.steps.add(fresh, np.array([self.step(key >> 8, key & 255) for key in fresh.tolist()], np.int32))
                found = self.steps.find(keys)
            states = found.astype(np.int64)
            lasts[places] = np.array(self.lasts, np.int32)[found]
        ends, written = starts + sizes, np.zeros(len(text) + 1, np.int64)
        while (on := ends > starts).any():
            ends, starts = ends[on], starts[on]
            written[ends] = 1
            ends = ends - self.sizes[lasts[ends - 1]]
        ids = list(map(self.same.__getitem__, lasts[written[1:] > 0].tolist()))
        encoded: list[tuple[int, ...]] = [()] * len(words)
        begin = 0
        for number, end in zip(order.tolist(), np.cumsum(written)[np.cumsum(sizes)].tolist()):
            encoded[number] = tuple(ids[begin:end])
            begin = end
        return encoded

    def _settled(self, state: int, lasts: list[int]) -> int:
        """The last place that the tokens of all open ways go through."""
        ends = {len(lasts) - self.lengths[way % len(self.lengths)] for way in self._ways(state)}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(self.tokens[lasts[end - 1]]))
        return ends.pop()

    def _back(self, lasts: list[int], end: int) -> list[int]:
        """The tokens up to ``end``, given the last token at every place."""
        ids = []
        while end:
            ids.append(lasts[end - 1])
            end -= len(self.tokens[ids[-1]])
        ids.reverse()
        return ids

    def encode_long(self, word: bytes) -> tuple[int, ...]:
        """Ids of a long word's tokens, which are written as soon as they are settled."""
        ids, lasts, steps, state = [], [], {}, 0
        for at in range(0, len(word), STEPS_AHEAD):
            if at:
                settled = self._settled(state, lasts)
                ids += self._back(lasts, settled)
                del lasts[:settled]
            if len(self.states) > KEPT_STATES:
                state, steps = self.restart(self.states[state]), {}
            for byte in word[at : at + STEPS_AHEAD]:
                key = state << 8 | byte
                state = steps.get(key) or steps.setdefault(key, self.step(state, byte))
                lasts.append(self.lasts[state])
        return (*ids, *self._back(lasts, len(lasts)))


class StreamingDecoder:
    """Turns token ids into text as they come; ``feed`` returns what is complete so far."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.steps: dict[bytes, dict[int, tuple[str, bytes]]] = defaultdict(dict)
        self.rest = b""

    def _step(self, rest: bytes, token: int) -> tuple[str, bytes]:
        data = rest + self.tokens[token]
        end = len(data)
        for back in range(1, min(4, end) + 1):  # a character's first byte tells its length
            lead = data[end - back]
            if lead >= 0xC0:
                length = 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                end -= back if length > back else 0
                break
            if lead < 0x80:
                break
        step = self.steps[rest][token] = (data[:end].decode("utf-8", "replace"), data[end:])
        return step

    def feed(self, ids: Iterable[int]) -> str:
        rest, out = self.rest, []
        steps = self.steps[rest]
        for token in ids:
            text, left = steps.get(token) or self._step(rest, token)
            out.append(text)
            if left != rest:
                rest, steps = left, self.steps[left]
        self.rest = rest
        return "".join(out)

    def finish(self) -> str:
        """What an unfinished character at the end stands for; the decoder is then as new."""
        rest, self.rest = self.rest, b""
        return rest.decode("utf-8", "replace")


class ByteBpe:
    """Encodes and decodes whole texts for one rank file."""

    def __init__(self, content: bytes):
        import regex

        self.ranks = read_ranks(content)
        self.transducer = Transducer(self.ranks)
        self.words = regex.compile(SPLIT).findall
        # words that are tokens stay whole, and stay known; of the others the oldest go
        self.known = {t.decode(): (i,) for t, i in self.ranks.items() if t.decode("utf-8", "ignore").encode() == t}
        self.others: deque[str] = deque()
        self.decoder = StreamingDecoder(self.transducer.tokens)

    def _learn(self, words: set[str]) -> None:
        """Encode the new ones of these words."""
        fresh = list(words - self.known.keys())
        self.others.extend(fresh)
        for _ in range(len(self.others) - len(fresh) - KEPT_WORDS):
            old = self.others.popleft()
            if old in words:
                self.others.append(old)
            else:
                del self.known[old]
        data = [w.encode() for w in fresh]
        long = [i for i, d in enumerate(data) if len(d) > LONG_WORD]
        apart = {fresh[i]: self.transducer.encode_long(data[i]) for i in long}
        for i in long:
            data[i] = b""
        self.known.update(zip(fresh, self.transducer.encode_words(data)))
        self.known.update(apart)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Token ids of each text, some texts at a time."""
        for some in in_portions(texts, CHARS_AT_ONCE):
            split = [self.words(t) if t else [] for t in some]
            self._learn(set().union(*split))
            for words in split:
                yield list(chain.from_iterable(map(self.known.__getitem__, words)))

    def encode(self, text: str) -> list[int]:
        return next(self.encode_all([text]))

    def decode(self, ids: Iterable[int]) -> str:
        return self.decoder.feed(ids) + self.decoder.finish()


def _coder(name: str, content: bytes) -> ByteBpe:
    """The worker's coder for a rank file."""
    # what it keeps of words are tuples of numbers, through which garbage collection goes in vain
    gc.set_threshold(200_000)
    return keep_one(f"coder {name}", lambda: ByteBpe(content))


def _shipped(spark: SparkSession, rank_file: str):
    content = Path(rank_file).read_bytes()
    return hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)


def _slices(batch: pa.Array, size: int = 500) -> Iterator[list]:
    """A batch's values, a few at a time: as Python objects they take far more room."""
    for at in range(0, len(batch), size):
        yield batch.slice(at, size).to_pylist()


def encode(spark: SparkSession, rank_file: str, text: Column) -> Column:
    """Token ids of ``text``; NULL and empty texts have none. Nothing in a text is special."""
    name, content = _shipped(spark, rank_file)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(name, content.value)
        for texts in batches:
            for some in _slices(texts):
                found = [np.array(x, np.int32) for x in coder.encode_all(some)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, np.concatenate(found))

    return ids(text)


def decode(spark: SparkSession, rank_file: str, ids: Column) -> Column:
    """The text of token ids; NULL stays NULL."""
    name, content = _shipped(spark, rank_file)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(name, content.value)
        for lists in batches:
            for some in _slices(lists):
                yield pa.array([None if x is None else coder.decode(x) for x in some], pa.string())

    return text(ids)


def round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of its decoded bytes.

    One row per row of ``documents``, repeated rows included; a NULL text counts as empty. The
    ids are hashed as decimals joined by commas. They don't leave the worker, so the result
    stays small however long the texts are.
    """
    name, content = _shipped(documents.sparkSession, rank_file)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(name, content.value)
        decimals = {i: str(i) for i in coder.ranks.values()}.__getitem__
        for texts in batches:
            for some in _slices(texts):
                rows = []
                for ids in coder.encode_all(some):
                    listed = ",".join(map(decimals, ids)).encode()
                    decoded = coder.decode(ids).encode()
                    rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                yield pa.StructArray.from_arrays([pa.array(c) for c in zip(*rows)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests(F.col("text")).alias("coded")).select("doc_id", "coded.*")
