"""Byte-pair merges: the pieces of one short string, and which pieces may stand side by side.

Merging always joins the neighbours whose union has the lowest rank, the leftmost first. Two
facts make it fast on long inputs. Pieces a and b are *compatible* when merging their union
gives back exactly a and b, and a split of a string is its encoding exactly when all its
neighbours are compatible. So an encoder needs only to know which pairs are, which very short strings tell.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

_NEVER = float("inf")


def merge(symbols: Sequence, ranks: dict, down_to: int = 1) -> list:
    """Merge ``symbols`` (characters, or single bytes) by ``ranks``, until no two neighbours
    merge or ``down_to`` pieces are left. Quadratic, for short input."""
    parts = list(symbols)
    pairs = [ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
    while len(pairs) >= down_to and (best := min(pairs)) is not _NEVER:
        at = pairs.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], _NEVER)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], _NEVER)
    return parts


class Compatible:
    """Tells whether piece b may follow piece a; the latest ``kept`` answers are kept.

    The last merges of a and b are undone in turn, the later one first. If at any point the
    pieces then side by side would have merged before that, b can't follow a.
    """

    def __init__(self, ranks: dict, symbols, kept: int):
        self.ranks = ranks
        self.halves = {}
        for piece in ranks:
            parts = merge(symbols(piece), ranks, down_to=2)
            if len(parts) == 2:
                self.halves[piece] = parts
        #: Pieces that merging can make; the others of a vocabulary are never used.
        self.whole = {p for p in ranks if p in self.halves or len(symbols(p)) == 1}
        self.follows = lru_cache(kept)(self._follows)

    def _follows(self, a, b) -> bool:
        ranks, halves = self.ranks, self.halves
        before = _NEVER
        while ranks.get(a + b, _NEVER) >= before:
            a_rank = ranks[a] if a in halves else -_NEVER
            b_rank = ranks[b] if b in halves else -_NEVER
            if a_rank == b_rank == -_NEVER:
                return True
            if a_rank > b_rank:
                before, a = a_rank, halves[a][1]
            else:  # of equal ranks the left one merges first
                before, b = b_rank + 0.5, halves[b][0]
        return False
