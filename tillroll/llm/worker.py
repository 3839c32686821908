"""How a Python worker goes through texts, and what it keeps between tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

_kept: dict[str, object] = {}


def keep_one(name: str, make: Callable[[], object]):
    """The worker's object of that name, made on first use.

    Vocabularies with their caches are large and a job uses one at a time, so the worker keeps
    only the last one asked for.
    """
    if name not in _kept:
        if _kept:
            _kept.clear()
            _return_memory()
        _kept[name] = make()
    return _kept[name]


def _return_memory() -> None:
    """Give freed memory back to the system, where its C library can do that."""
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def in_portions(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """Lists of texts that have about ``chars`` characters together."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if size >= chars:
            yield some
            some, size = [], 0
    if some:
        yield some
