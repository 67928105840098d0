"""Count-min sketches of 64-bit keys over a whole table.

Each task counts its own keys; the partial sketches are shuffled by segment and added
up, and only "seen at least twice" and "seen often" come back, as bitmaps. Their size follows
the text, up to a fixed bound. A key that occurs twice is always reported. One that occurs
once is reported if others share both its cells, which becomes frequent once a corpus
outgrows the bound: callers then check more keys exactly, but lose none.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MOST_CELL_BITS = 29
#: Keys seen as often as this count as frequent; a task's own count stops there.
FREQUENT = 1000
_SEGMENT_BITS = 20
_COUNT_BITS = 12
_ROWS = 2
#: Callers draw about one key from this many bytes of text, and want several cells for each.
_BYTES_PER_CELL = 16


def cell_bits_for(text_bytes: int) -> int:
    """The size of a sketch, as a power of two, that suits so much text."""
    return min(MOST_CELL_BITS, max(_SEGMENT_BITS, (text_bytes // _BYTES_PER_CELL).bit_length()))


class RepeatedKeys:
    """The merged sketch: which keys may occur more than once, and which may be frequent."""

    def __init__(self, maps: np.ndarray, cell_bits: int):
        self._maps, self._bits = maps, cell_bits

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        return self._marked(self._maps[:_ROWS], keys)

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        """One row of the sketch is enough here: callers only deal such keys differently."""
        return self._marked(self._maps[_ROWS:], keys)

    def _marked(self, maps: np.ndarray, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for bits, cells in zip(maps, _cells(keys, self._bits)):
            found &= (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        return found


def _cells(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """Each key's cell in every row of the sketch."""
    return [(keys * np.uint64(factor) >> np.uint64(64 - bits)).astype(np.int64) for factor in (1, 0x9E3779B97F4A7C15)]


def repeated_keys(rows: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], cell_bits: int) -> RepeatedKeys:
    """Sketch the keys that ``keys_of`` draws from all rows."""
    segment_bits = min(_SEGMENT_BITS, cell_bits)

    def partial(batches):
        seen = [_Tally() for _ in range(_ROWS)]
        for keys in keys_of(batches):
            for tally, cells in zip(seen, _cells(keys, cell_bits)):
                tally.add(cells)
        for row, tally in enumerate(seen):
            cells, counts = tally.result()
            packed = (cells & ((1 << segment_bits) - 1)) << _COUNT_BITS | counts
            segments = cells >> segment_bits
            cuts = np.flatnonzero(np.diff(segments, prepend=-1))
            parts = np.split(packed.astype(np.uint32), cuts[1:]) if len(cells) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(segments[cuts] * _ROWS + row, pa.int64()), pa.array([x.tobytes() for x in parts], pa.binary())],
                ["segment", "cells"],
            )

    def merge(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << segment_bits, dtype=np.uint16)
        for part in table.column("cells"):
            packed = np.frombuffer(part.as_buffer(), np.uint32)
            cells = packed >> _COUNT_BITS
            counts[cells] = np.minimum(counts[cells] + (packed & ((1 << _COUNT_BITS) - 1)), FREQUENT)
        maps = [np.packbits(counts >= least, bitorder="little").tobytes() for least in (2, FREQUENT)]
        return pa.table({"segment": table.column("segment")[:1], "repeated": pa.array(maps[:1], pa.binary()), "frequent": pa.array(maps[1:], pa.binary())})

    merged = (
        rows.mapInArrow(partial, "segment long, cells binary")
        .groupBy("segment")
        .applyInArrow(merge, "segment long, repeated binary, frequent binary")
        .selectExpr("segment", "repeated", f"if(segment % {_ROWS} = 0, frequent, null) AS frequent")
    )
    maps = np.zeros((_ROWS + 1, max(1, (1 << cell_bits) // 8)), dtype=np.uint8)
    for segment, repeated, frequent in merged.collect():
        at = (segment // _ROWS) * (1 << segment_bits) // 8
        maps[segment % _ROWS, at : at + len(repeated)] = np.frombuffer(repeated, np.uint8)
        if frequent:
            maps[_ROWS, at : at + len(frequent)] = np.frombuffer(frequent, np.uint8)
    return RepeatedKeys(maps, cell_bits)


class _Tally:
    """How often one task saw each cell, up to ``FREQUENT`` times."""

    _PENDING = 1 << 21

    def __init__(self):
        self._cells = self._counts = np.zeros(0, np.int64)
        self._new, self._size = [], 0

    def add(self, cells: np.ndarray) -> None:
        self._new.append(cells)
        self._size += len(cells)
        if self._size > self._PENDING:
            self._fold()

    def _fold(self) -> None:
        new, counts = np.unique(np.concatenate([*self._new, np.zeros(0, np.int64)]), return_counts=True)
        cells, place = np.unique(np.concatenate([self._cells, new]), return_inverse=True)
        total = np.bincount(place, np.concatenate([self._counts, counts]), len(cells)).astype(np.int64)
        self._cells, self._counts = cells, np.minimum(total, FREQUENT)
        self._new, self._size = [], 0

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """The cells in order, and their counts."""
        self._fold()
        return self._cells, self._counts
