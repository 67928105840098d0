"""Remove every byte covered by a long string that also starts somewhere else.

Texts are UTF-8 bytes; strings have ``length`` bytes, lie in one document and count as
repeated if they start at any second place, in the same document or another.

1. Each string has an anchor, its 32 bytes with the smallest hash. A count-min sketch over
   all documents finds the anchors that may occur twice; strings with others are unique.
2. Neighbouring strings with one anchor form a stretch of text. Stretches meet by their
   anchor. Equal ones are repeated as a whole and need one copy only, which each task
   already sees to for its own documents.
3. The distinct stretches of an anchor are put into a suffix array, built by difference
   cover a bucket at a time; strings that neighbour an equal one in it are repeated.

Stretches with a frequent anchor, such as part of a common line, would all meet in one place.
They are cut into shorter ones that meet by the much longer part which all their strings
share. Long texts are looked at in overlapping pieces.

Defined results: a null text is empty; texts shorter than ``length`` stay whole; repeated
rows count as repeated text; other columns are ignored.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockstat.llm import sketches, suffix_arrays, text_blocks, window_spans

STRING_BYTES = 400
_ANCHOR_BYTES = 32
_PENDING = 24 << 20
_PACKED = "bucket int, texts binary, stretches binary, known binary"
_STRETCH = np.dtype([("anchor", np.uint64), ("hash", np.uint64, 2), ("doc", np.int64), ("first", np.int64), ("size", np.int64), ("copies", np.int64)])


def remove_repeated_bytes(documents: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans``."""
    texts = documents.select("doc_id", "text")
    size = window_spans.text_bytes(texts)
    repeated = sketches.repeated_keys(texts, lambda batches: _anchor_keys(batches, length), sketches.cell_bits_for(size))
    seen = texts.sparkSession.sparkContext.broadcast(repeated)
    count = window_spans.buckets(texts, size)
    packed = texts.mapInArrow(lambda batches: _stretches(batches, seen.value, length, count), _PACKED)
    spans = packed.groupBy("bucket").applyInArrow(lambda table: _repeated_strings(table, length), window_spans.SPANS)
    return window_spans.attach_spans(texts, spans).mapInArrow(
        lambda batches: map(lambda batch: _cut(batch, length), batches),
        "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long",
    )


class _Runs(NamedTuple):
    """Runs of neighbouring strings with one anchor."""

    firsts: np.ndarray  # where the first string starts
    lasts: np.ndarray
    anchors: np.ndarray  # where the anchor starts
    keys: np.ndarray  # what the run meets others by

    def only(self, chosen: np.ndarray) -> "_Runs":
        return _Runs(*(x[chosen] for x in self))


def _strings(block: text_blocks.Block, length: int) -> tuple[_Runs, text_blocks.RollingHash]:
    rolling = text_blocks.byte_hash(block)
    starts = np.flatnonzero(text_blocks.window_starts(block.ends, length))
    if not len(starts):
        return _Runs(starts, starts, starts, starts.astype(np.uint64)), rolling
    size = min(_ANCHOR_BYTES, length)
    grams = rolling.windows(size)
    places = text_blocks.anchors(grams, length - size + 1)[starts]
    heads = text_blocks.runs(places)
    return _Runs(starts[heads], starts[np.append(heads[1:], len(starts)) - 1], places[heads], grams[places[heads]]), rolling


def _anchor_keys(batches, length):
    for block in text_blocks.blocks(batches, pieces=text_blocks.byte_pieces(length)):
        yield _strings(block, length)[0].keys


def _shorter(runs: _Runs, rolling: text_blocks.RollingHash, length: int) -> _Runs:
    """Cut runs by how far before the anchor their strings start, in steps of a quarter of
    ``length``. The strings of a part share all but a quarter of their bytes, and equal
    strings come into parts that share the same ones."""
    step = -(-length // 4)
    low, high = (runs.anchors - runs.lasts) // step, (runs.anchors - runs.firsts) // step
    counts = high - low + 1
    firsts, lasts, anchors, _ = runs.only(np.repeat(np.arange(len(counts)), counts))
    part = np.arange(len(firsts)) - np.repeat(np.cumsum(counts) - counts - low, counts)
    shared = anchors - part * step
    keys = rolling.of(shared, shared + length - step + 1)
    return _Runs(np.maximum(firsts, shared - step + 1), np.minimum(lasts, shared), anchors, keys)


def _stretches(batches, repeated, length, count):
    pending, texts, size = [], [], 0
    for block in text_blocks.blocks(batches, pieces=text_blocks.byte_pieces(length)):
        found, rolling = _strings(block, length)
        found = found.only(repeated.repeated(found.keys))
        often = repeated.frequent(found.keys)
        parts = found.only(~often), _shorter(found.only(often), rolling, length)
        firsts, lasts, _, keys = map(np.concatenate, zip(*parts))
        docs = np.searchsorted(block.ends, firsts, "right") - 1
        rows = np.empty(len(firsts), _STRETCH)
        rows["anchor"] = keys
        rows["doc"], rows["first"], rows["size"], rows["copies"] = block.ids[docs], firsts - block.ends[docs] + block.before, lasts - firsts + 1, 1
        pending.append(rows)
        texts.extend(block.data[a:b].tobytes() for a, b in zip(firsts.tolist(), (lasts + length).tolist()))
        rows["hash"] = text_blocks.digests(texts[len(texts) - len(rows) :], 16)
        size += int((lasts - firsts).sum()) + length * len(rows)
        if size > _PENDING:
            yield _packed(pending, texts, count)
            pending, texts, size = [], [], 0
    if size:
        yield _packed(pending, texts, count)


def _merge_copies(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each distinct stretch, with its number of copies; and the sorted order's
    rows that have copies."""
    one, two = rows["hash"].T
    order = np.lexsort((two, one, rows["anchor"]))
    heads = text_blocks.runs(rows["anchor"][order], one[order], two[order], rows["size"][order])
    copies = np.add.reduceat(rows["copies"][order], heads) if len(rows) else heads
    many = np.repeat(copies > 1, np.diff(heads, append=len(order)))
    rows["copies"][order[heads]] = copies
    return order[heads], order[many]


def _spans_of(rows: np.ndarray) -> np.ndarray:
    return np.stack([rows["doc"], rows["first"], rows["first"] + rows["size"] - 1]).astype(np.int64)


def _packed(pending, texts, count) -> pa.RecordBatch:
    rows = np.concatenate(pending)
    ones, many = _merge_copies(rows)
    buckets = (rows["anchor"] % np.uint64(count)).astype(np.int32)
    out = []
    for bucket in np.unique(buckets[ones]):
        part = ones[buckets[ones] == bucket]
        known = _spans_of(rows[many[buckets[many] == bucket]])
        out.append((bucket, b"".join([texts[i] for i in part.tolist()]), rows[part].tobytes(), known.tobytes()))
    columns = list(zip(*out))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
        ["bucket", "texts", "stretches", "known"],
    )


def _repeated_strings(table: pa.Table, length: int) -> pa.Table:
    rows = np.concatenate([np.frombuffer(x.as_buffer(), _STRETCH) for x in table.column("stretches")])
    known = np.concatenate([np.frombuffer(x.as_buffer(), np.int64).reshape(3, -1) for x in table.column("known")], axis=1)
    text = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table.column("texts")])
    at = np.cumsum(rows["size"] + length - 1) - (rows["size"] + length - 1)
    single = rows["copies"] == 1
    ones, many = _merge_copies(rows)
    spans = [known, _spans_of(rows[many[single[many]]])]

    heads = text_blocks.runs(rows["anchor"][ones])
    several = np.repeat(np.diff(heads, append=len(ones)) > 1, np.diff(heads, append=len(ones)))
    ones = np.sort(ones[several])
    if len(ones):
        sizes = rows["size"][ones] + length - 1
        begins = np.cumsum(sizes) - sizes
        joined = np.concatenate([text[a : a + n] for a, n in zip(at[ones].tolist(), sizes.tolist())])
        owner = np.repeat(np.arange(len(ones)), rows["size"][ones])
        starts = begins[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(rows["size"][ones]) - rows["size"][ones], rows["size"][ones])
        found = suffix_arrays.repeated_starts(joined, starts, length)
        owner = np.searchsorted(begins, found, "right") - 1
        found, owner = found[rows["copies"][ones][owner] == 1], owner[rows["copies"][ones][owner] == 1]
        heads = text_blocks.runs(owner, step=found)
        tails = np.append(heads[1:], len(found))[: len(heads)] - 1
        shift = rows["first"][ones][owner] - begins[owner]
        spans.append(np.stack([rows["doc"][ones][owner[heads]], (found + shift)[heads], (found + shift)[tails]]))
    return window_spans.spans_table(*np.concatenate(spans, axis=1))


def _cut(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    kept, sizes, removed, counts = [], [], [], []
    for text, firsts, lasts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
        data, at, parts = (text or "").encode(), 0, []
        spans = window_spans.merged(firsts or [], lasts or [], length)
        for start, end in spans:
            parts.append(data[at:start])
            at = end
        kept.append(b"".join([*parts, data[at:]]))
        sizes.append(len(data))
        removed.append(len(data) - len(kept[-1]))
        counts.append(len(spans))
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts))],
        ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
    )
