"""Texts as NumPy arrays: blocks of documents, rolling hashes, window anchors.

Python tasks get their documents in Arrow batches. ``blocks`` cuts these into blocks of
bounded size whose bytes lie in one array, so that one NumPy call works on thousands of
documents. A document longer than a block is a block of its own, or several: callers that
look at windows only can have it cut into pieces that overlap by a window less one item, so
that each window lies in just one piece and memory does not grow with the longest text.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_LONG_WORD = 100
_STEP = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Block(NamedTuple):
    ids: np.ndarray  # a document's id, int64
    data: np.ndarray  # all texts, one after the other, as UTF-8
    ends: np.ndarray  # offsets, one more than there are documents
    before: int = 0  # in a piece of a document: the bytes or words that lie before it


class Words(NamedTuple):
    starts: np.ndarray  # byte offsets into the block
    ends: np.ndarray
    docs: np.ndarray  # for each document the number of its first word, and the total


Pieces = Callable[[np.ndarray, int], Iterator[tuple[int, int, int]]]


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES, pieces: Pieces | None = None) -> Iterator[Block]:
    """Blocks of about ``size`` bytes from batches of (id, text); a null text is empty.
    ``pieces`` cuts texts of more than two blocks, see ``byte_pieces`` and ``word_pieces``."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        texts = batch.column(1).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(ids):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            block = Block(ids[at:to], data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            if pieces and len(block.data) > 2 * size:
                for start, end, before in pieces(block.data, size):
                    yield Block(block.ids, block.data[start:end], np.array([0, end - start]), before)
            else:
                yield block
            at = to


def byte_pieces(length: int) -> Pieces:
    """Cut texts so that every string of ``length`` bytes lies in one piece."""

    def cut(data, size):
        for start in range(0, max(1, len(data) - length + 1), size):
            yield start, min(len(data), start + size + length - 1), start

    return cut


def word_pieces(length: int) -> Pieces:
    """Cut texts between words so that every window of ``length`` words lies in one piece."""

    def cut(data, size):
        start = before = 0
        end = size
        while True:
            while end < len(data) and not (gap := _SPACE[data[end : end + size]]).any():
                end += size
            end = min(len(data), end + int(gap.argmax())) if end < len(data) else len(data)
            words = words_of(Block(np.zeros(1, np.int64), data[start:end], np.array([0, end - start]))).starts
            if end == len(data):
                yield start, end, before
                return
            if len(words) >= length:
                yield start, end, before
                before += len(words) - length + 1
                start += int(words[len(words) - length + 1]) if length > 1 else end - start
            end += size

    return cut


def words_of(block: Block) -> Words:
    """Maximal runs of bytes other than ASCII white space; none crosses two documents."""
    inner = ~_SPACE[block.data]
    first = inner.copy()
    first[1:] &= ~inner[:-1]
    last = inner.copy()
    last[:-1] &= ~inner[1:]
    cuts = block.ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inner))]
    first[cuts] = inner[cuts]
    last[cuts - 1] = inner[cuts - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, block.ends))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0xD6E8FEB86659FD93
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        x = np.full(size, factor, dtype=np.uint64)
        x[0] = 1
        both.append(np.multiply.accumulate(x))
    return both[0], both[1]


class RollingHash:
    """64-bit hashes of any slices of a sequence, each in constant time.

    Slices of thousands of values can be built that have equal hashes but differ, so long ones
    are told apart by :func:`digests`."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(1 << max(20, int(len(values)).bit_length()))
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every slice of ``length`` values, by its start."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._down[:count])


def byte_hash(block: Block) -> RollingHash:
    return RollingHash(_BYTE_VALUES[block.data])


def digests(parts: Iterable[bytes], size: int = 8) -> np.ndarray:
    """A digest of each part, as ``size / 8`` numbers of 64 bits in a row."""
    joined = b"".join(hashlib.blake2b(part, digest_size=size).digest() for part in parts)
    return np.frombuffer(joined, np.uint64).reshape(-1, size // 8)


def word_hashes(block: Block, words: Words) -> np.ndarray:
    hashes = np.zeros(len(words.starts), np.uint64)
    long = words.ends - words.starts > _LONG_WORD
    short = np.flatnonzero(~long)
    starts, ends = words.starts[short], words.ends[short]
    step = 4 * BLOCK_BYTES
    for part in np.split(np.arange(len(short)), np.searchsorted(starts, np.arange(step, len(block.data), step))):
        if len(part):
            low, high = starts[part[0]], ends[part[-1]]
            rolling = RollingHash(_BYTE_VALUES[block.data[low:high]])
            hashes[short[part]] = rolling.of(starts[part] - low, ends[part] - low)
    if len(short) < len(hashes):
        hashes[long] = digests(block.data[a:b].tobytes() for a, b in zip(words.starts[long], words.ends[long]))[:, 0]
    return hashes


def window_starts(firsts: np.ndarray, length: int) -> np.ndarray:
    """True where a window of ``length`` items starts that stays in its document.
    ``firsts`` has each document's first item, and the total."""
    total = int(firsts[-1])
    inside = np.ones(max(0, total - length + 1), dtype=bool)
    for back in _tails(firsts, length):
        inside[back[back < len(inside)]] = False
    return inside


def _tails(firsts: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Positions too near to a document's end for a window to start there."""
    sizes = np.diff(firsts)
    count = np.minimum(sizes, length - 1)
    ends = np.repeat(firsts[1:], count)
    within = np.arange(len(ends)) - np.repeat(np.cumsum(count) - count, count)
    yield ends - 1 - within


def anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` neighbouring hashes the position of the smallest one, the
    leftmost if several are. Equal runs have their anchors at equal places, so a passage
    that occurs twice has an anchor that occurs twice."""
    low = np.uint64((1 << 24) - 1)
    if len(hashes) > int(low):
        return _anchors_of_long(hashes, span)
    best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= span:
        best = np.minimum(best[: len(best) - width], best[width:])
        width *= 2
    if width < span:
        best = np.minimum(best[: len(best) - (span - width)], best[span - width :])
    return (best & low).astype(np.int64)


def _anchors_of_long(hashes: np.ndarray, span: int) -> np.ndarray:
    step = 1 << 23
    parts = [anchors(hashes[at : at + step + span - 1], span) + at for at in range(0, len(hashes) - span + 1, step)]
    return np.concatenate(parts)


def runs(*keys: np.ndarray, step: np.ndarray | None = None) -> np.ndarray:
    """Starts of the runs in which all keys are equal and ``step`` grows by one."""
    size = len(keys[0]) if keys else len(step)
    if not size:
        return np.zeros(0, np.int64)
    new = np.zeros(size, dtype=bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    if step is not None:
        new[1:] |= step[1:] != step[:-1] + 1
    return np.flatnonzero(new)
