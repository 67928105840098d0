"""Suffix sorting by difference covers, one bucket of suffixes at a time.

A difference cover of a period holds for any two positions a small common shift that
takes both to sampled positions. Only the sampled suffixes are ranked beforehand, by
doubling. The rest is sorted a bucket at a time by its first ``PERIOD`` bytes; suffixes
that still tie are told apart by the ranks at their common shift. Memory beyond the text
and the sample's ranks is that of one bucket.
"""

from collections.abc import Iterator

import numpy as np

from dockstat.llm.text_blocks import runs

PERIOD = 32
BUCKET = 1 << 18


def difference_cover(period: int) -> list[int]:
    """Residues of which every difference modulo ``period`` occurs, found greedily."""
    cover, open_ = [0], set(range(1, period))
    while open_:
        gains = {x: {(x - y) % period for y in cover} | {(y - x) % period for y in cover} for x in range(period)}
        best = max(gains, key=lambda x: len(gains[x] & open_))
        cover.append(best)
        open_ -= gains[best]
    return sorted(cover)


_COVER = np.array(difference_cover(PERIOD))
_IN_COVER = np.isin(np.arange(PERIOD), _COVER)
#: By the residues of two positions: the smallest shift that takes both into the sample.
_SHIFT = np.array(
    [[next(d for d in range(PERIOD) if _IN_COVER[(a + d) % PERIOD] and _IN_COVER[(b + d) % PERIOD]) for b in range(PERIOD)] for a in range(PERIOD)]
)


class Suffixes:
    """The suffixes of ``text``, compared by their first ``depth`` bytes at least."""

    def __init__(self, text: np.ndarray, depth: int):
        self._size = len(text)
        room = np.concatenate([text, np.zeros(depth + 3 * PERIOD, np.uint8)])
        self._words = np.ndarray((len(room) - 7,), ">u8", room, strides=(1,))
        self._ranks = self._ranked_sample(depth)

    def _lead(self, at: np.ndarray) -> list[np.ndarray]:
        """The first ``PERIOD`` bytes as numbers, last ones first as ``lexsort`` takes them."""
        return [self._words[at + 8 * i].astype(np.uint64) for i in reversed(range(PERIOD // 8))]

    def _ranked_sample(self, depth: int) -> np.ndarray:
        at = np.flatnonzero(np.resize(_IN_COVER, self._size))
        ranks = np.zeros(self._size + 2 * depth + 3 * PERIOD, np.int32)
        keys, width = self._lead(at), PERIOD
        while len(at):
            order = np.lexsort(keys)
            new = np.zeros(len(at), np.int32)
            new[runs(*(key[order] for key in keys))] = 1
            ranks[at[order]] = np.cumsum(new)
            if width >= depth or new.all():
                break
            keys, width = [ranks[at + width], ranks[at]], 2 * width
        return ranks

    def ordered(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """The given suffixes in order, a bucket at a time. Equal beginnings never part."""
        if not len(starts):
            return
        lead = self._words[starts].astype(np.uint64)
        order = np.argsort(lead, kind="stable")
        heads = runs(lead[order])
        edges = np.unique(np.append(heads[np.searchsorted(heads, np.arange(0, len(starts), BUCKET), "right") - 1], len(starts)))
        for low, high in zip(edges, edges[1:]):
            yield self._sorted(starts[order[low:high]])

    def _sorted(self, at: np.ndarray) -> np.ndarray:
        keys = self._lead(at)
        order = np.lexsort(keys)
        at = at[order]
        heads = runs(*(key[order] for key in keys))
        slots, group = np.arange(len(at)), np.repeat(heads, np.diff(heads, append=len(at)))
        while True:
            heads = runs(group)
            sizes = np.diff(heads, append=len(group))
            tied = np.repeat(sizes > 1, sizes)
            slots, group = slots[tied], group[tied]
            if not len(slots):
                return at
            heads, sizes = runs(group), sizes[sizes > 1]
            mine, pivot = at[slots], np.repeat(at[slots[heads + sizes // 2]], sizes)
            shift = _SHIFT[mine % PERIOD, pivot % PERIOD]
            side = np.sign(self._ranks[mine + shift] - self._ranks[pivot + shift])
            order = np.lexsort((side, group))
            at[slots] = mine[order]
            side = side[order]
            heads = runs(group, side)
            group = np.repeat(slots[heads], np.diff(heads, append=len(group)))
            slots, group = slots[side != 0], group[side != 0]

    def share(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """True where two suffixes have their first ``length`` bytes in common."""
        same = np.arange(len(left))
        for offset in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
            same = same[self._words[left[same] + offset] == self._words[right[same] + offset]]
        out = np.zeros(len(left), dtype=bool)
        out[same] = True
        return out


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` (8 or more) bytes also begin at another of them."""
    suffixes, found = Suffixes(text, length), []
    for order in suffixes.ordered(starts):
        same = suffixes.share(order[:-1], order[1:], length)
        found.append(order[np.append(same, False) | np.insert(same, 0, False)])
    return np.sort(np.concatenate(found)) if found else starts
