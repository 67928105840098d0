"""SentencePiece encoding and decoding on a lattice of pieces.

Texts fall into chunks, a word with the blanks before it, which no piece crosses. Each
distinct chunk of a task is encoded once: all its substrings up to the longest piece are
looked up in the piece table, which gives the edges of its lattice, and a fold over the
lattice picks the path. The model is a byte-pair one, whose path is not the one with the
best total: the best edge over two neighbouring symbols is taken until none is left.
Characters without a piece become byte pieces.

Decoding joins the pieces and gives back the same text. Defined results: null and empty
texts have no pieces and decode to an empty text; repeated rows get equal results; other
columns are ignored.
"""

import heapq
import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from dockstat.llm import text_blocks

_BLANK = "▁"
_CHUNK = re.compile(f"{_BLANK}*[^{_BLANK}]+|{_BLANK}+")
_REMEMBERED = 1 << 19
_LONG = 200
_DECODED_ROWS = 256
_NONE = np.iinfo(np.int32).max


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The piece table, looked up by hash."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.texts = [model.id_to_piece(i) for i in range(len(model))]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(len(model)) if model.is_byte(i)}
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(re.search(f"[^{_BLANK}]{_BLANK}", self.texts[i]) for i in plain):
            raise ValueError("a piece of this model crosses words")
        plain.sort(key=lambda i: -model.get_score(i))
        codes = np.array([ord(c) for i in plain for c in self.texts[i]], np.uint64)
        ends = np.cumsum([0, *(len(self.texts[i]) for i in plain)])
        hashes = text_blocks.RollingHash(text_blocks.mix(codes + np.uint64(1))).of(ends[:-1], ends[1:])
        order = np.argsort(hashes)
        self._hashes, self._ranks = hashes[order], order.astype(np.int32)
        self._marked = np.zeros(1 << 20, dtype=bool)  # most substrings are no pieces, which this tells at once
        self._marked[hashes >> np.uint64(44)] = True
        self.rank_of = {self.texts[i]: rank for rank, i in enumerate(plain)}
        self.by_rank = np.array(plain, np.int32)
        self.by_byte = np.array([self.bytes.get(byte, model.unk_id()) for byte in range(256)], np.int32)
        self.longest = int(np.diff(ends).max())

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each substring among the pieces, best first; ``_NONE`` if it is none."""
        out = np.full(hashes.shape, _NONE, np.int32)
        likely = self._marked[hashes >> np.uint64(44)]
        asked = hashes[likely]
        at = np.minimum(np.searchsorted(self._hashes, asked), len(self._hashes) - 1)
        out[likely] = np.where(self._hashes[at] == asked, self._ranks[at], _NONE)
        return out


class Encoded(NamedTuple):
    """Piece ids of many chunks, one after the other."""

    ids: np.ndarray
    starts: np.ndarray  # by chunk
    sizes: np.ndarray

    def followed_by(self, other: "Encoded") -> "Encoded":
        starts = np.append(self.starts, other.starts + len(self.ids))
        return Encoded(np.append(self.ids, other.ids), starts, np.append(self.sizes, other.sizes))

    def of(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the chunks with these numbers, joined, and where each chunk's ids end."""
        sizes = self.sizes[chunks]
        ends = np.cumsum(np.append(0, sizes))
        return self.ids[np.arange(ends[-1]) + np.repeat(self.starts[chunks] - ends[:-1], sizes)], ends


_NOTHING = Encoded(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))


def encode_chunks(chunks: list[str], pieces: Pieces) -> Encoded:
    """The piece ids of each chunk; chunks of one length are folded side by side."""
    if not chunks:
        return _NOTHING
    lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
    order = np.argsort(lengths, kind="stable")
    codes = np.frombuffer("".join([chunks[i] for i in order.tolist()]).encode("utf-32-le"), np.uint32)
    folded, at = [], 0
    for length, members in zip(*np.unique(lengths, return_counts=True)):
        part = codes[at : at + members * length].reshape(members, length)
        at += members * length
        if length > _LONG:
            folded += [_fold_long(row.tobytes().decode("utf-32-le"), pieces) for row in part]
        else:
            folded += [_fold(rows, pieces) for rows in np.array_split(part, -(-part.size // (1 << 18)))]
    ids, sizes = map(np.concatenate, zip(*folded))
    place = np.argsort(order)
    return Encoded(ids, (np.cumsum(sizes) - sizes)[place], sizes[place])


def _fold(codes: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of chunks of one length, joined, and each chunk's number of them."""
    count, length = codes.shape
    rolling = text_blocks.RollingHash(text_blocks.mix(codes.ravel().astype(np.uint64) + np.uint64(1)))
    widest = min(length, pieces.longest)
    edges = np.full((count, length + 1, widest + 1), _NONE, np.int32)
    rows = np.arange(count)[:, None] * length
    for width in range(1, widest + 1):
        starts = rows + np.arange(length - width + 1)
        edges[:, : length - width + 1, width] = pieces.ranks(rolling.of(starts, starts + width))
    ends = np.tile(np.append(np.arange(1, length + 1), length), (count, 1))  # where the symbol at each place ends
    alive = np.ones((count, length), dtype=bool)
    live = np.arange(count)
    while len(live):
        over_two = np.take_along_axis(ends[live], ends[live][:, :length], axis=1)
        width = over_two - np.arange(length)
        usable = alive[live] & (ends[live][:, :length] < length) & (width <= widest)
        rank = np.where(usable, np.take_along_axis(edges[live, :length], np.minimum(width, widest)[:, :, None], axis=2)[:, :, 0], _NONE)
        best = rank.argmin(axis=1)
        found = rank[np.arange(len(live)), best] < _NONE
        live, best, over_two = live[found], best[found], over_two[found]
        alive[live, ends[live, best]] = False
        ends[live, best] = over_two[np.arange(len(live)), best]
    row, start = np.nonzero(alive)
    rank = edges[row, start, np.minimum(ends[row, start] - start, widest)]
    ids = pieces.by_rank[np.minimum(rank, len(pieces.by_rank) - 1)]
    unknown = rank == _NONE
    if unknown.any():
        symbols = codes[row[unknown], start[unknown]]
        times = np.ones(len(ids), np.int64)
        times[unknown] = 1 + sum((symbols >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))  # bytes in UTF-8
        ids, row, unknown = (np.repeat(x, times) for x in (ids, row, unknown))
        ids[unknown] = pieces.by_byte[np.frombuffer(symbols.tobytes().decode("utf-32-le").encode(), np.uint8)]
    return ids, np.bincount(row, minlength=count)


def _fold_long(chunk: str, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """As ``_fold``, for one chunk: the best edge comes from a heap, so the time hardly grows
    faster than the length."""
    size, rank_of = len(chunk), pieces.rank_of
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the symbol at each place; 0 once it is part of another
    heap = [(rank_of[chunk[i : i + 2]], i, i + 2) for i in range(size - 1) if chunk[i : i + 2] in rank_of]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
        for low, high in ((before[start], end), (start, ends[end] if end < size else 0)):
            if low >= 0 and chunk[low:high] in rank_of:
                heapq.heappush(heap, (rank_of[chunk[low:high]], low, high))
    ids = []
    for symbol in (chunk[at:end] for at, end in enumerate(ends) if end):
        ids += [pieces.by_rank[rank_of[symbol]]] if symbol in rank_of else pieces.by_byte[list(symbol.encode())].tolist()
    return np.array(ids, np.int32), np.array([len(ids)])


def encode(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``pieces``, the ids of the text's pieces."""
    shared = documents.sparkSession.sparkContext.broadcast(Pieces(model_file or default_model()))
    return documents.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, shared.value), "doc_id long, pieces array<int>")


def _encoded(batches, pieces):
    numbers: dict[str, int] = {}
    known = _NOTHING
    for block in text_blocks.blocks(batches):
        data = block.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(block.ends, block.ends[1:])]
        chunks = [_CHUNK.findall(_BLANK + text.replace(" ", _BLANK)) if text else [] for text in texts]
        if len(numbers) > _REMEMBERED:
            numbers, known = {}, _NOTHING
        new = list(set(chain.from_iterable(chunks)).difference(numbers))
        numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
        known = known.followed_by(encode_chunks(new, pieces))
        ids, ends = known.of(np.fromiter(map(numbers.__getitem__, chain.from_iterable(chunks)), np.int64))
        ends = ends[np.cumsum([0, *map(len, chunks)])]
        yield pa.RecordBatch.from_arrays([pa.array(block.ids), pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids))], ["doc_id", "pieces"])


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``n_pieces`` and the ``pieces`` themselves from lists of piece ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(model_file or default_model()))
    return encoded.select("doc_id", "pieces").mapInArrow(lambda batches: _decoded(batches, shared.value), "doc_id long, text string, n_pieces long, pieces array<int>")


def _decoded(batches, pieces):
    raw = [text.replace(_BLANK, " ").encode() for text in pieces.texts]
    for byte, i in pieces.bytes.items():
        raw[i] = bytes([byte])
    table = np.frombuffer(b"".join(raw), np.uint8)
    sizes = np.array([len(x) for x in raw])
    begins = np.cumsum(sizes) - sizes
    for batch in batches:
        for part in (batch.slice(at, _DECODED_ROWS) for at in range(0, len(batch), _DECODED_ROWS)):
            ids = part.column(1).flatten().to_numpy()
            counts = pc.fill_null(pc.list_value_length(part.column(1)), 0).to_numpy()
            ends = np.cumsum(np.append(0, sizes[ids]))
            data = table[np.arange(ends[-1]) + np.repeat(begins[ids] - ends[:-1], sizes[ids])].tobytes()
            cuts = ends[np.cumsum(np.append(0, counts))].tolist()
            texts = [data[a + 1 : b] for a, b in zip(cuts, cuts[1:])]  # without the blank that encoding puts first
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts.astype(np.int64)), part.column(1)],
                ["doc_id", "text", "n_pieces", "pieces"],
            )
