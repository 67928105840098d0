"""Remove passages that another document had first.

A window is ``length`` consecutive words. Words are removed if a window covers them whose
words also occur, in that order, in a document with a smaller id. Windows are judged on
the texts as they came in.

1. A count-min sketch over all documents estimates how often each window occurs. What is
   counted is the window's anchor, its ten neighbouring words with the smallest hash:
   equal windows have equal anchors, so the estimate is never too low, and neighbouring
   windows mostly share one, so that few keys are shuffled.
2. Windows estimated to occur once are settled. The others are grouped exactly, by a hash
   of all their words, of 128 bits. Each task first settles what it can among its own documents and
   sends on only the copy with the smallest id, so a passage that half of the documents
   share costs a row for each task, not for each document. Windows with one anchor meet in
   one group, so that their spans stay together; those with a frequent anchor meet by a
   longer one, of half a window, so that a common phrase does not bring all of them together.

Long texts are looked at in overlapping pieces.

Defined results: a null text is empty and has no words; documents shorter than a window
stay whole; rows that share a ``doc_id`` count as one document; other columns are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockstat.llm import sketches, text_blocks, window_spans

WINDOW_WORDS = 50
_ANCHOR_WORDS = 10
_PENDING = 1 << 21
_PACKED = "bucket int, hashes binary, docs binary, places binary, known binary"


def remove_repeated_passages(documents: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``text`` (the words kept, joined by a space), ``n_words``, ``n_removed``."""
    texts = documents.select("doc_id", "text")
    size = window_spans.text_bytes(texts)
    repeated = sketches.repeated_keys(texts, lambda batches: _anchor_keys(batches, length), sketches.cell_bits_for(size))
    seen = texts.sparkSession.sparkContext.broadcast(repeated)
    count = window_spans.buckets(texts, size)
    packed = texts.mapInArrow(lambda batches: _candidates(batches, seen.value, length, count), _PACKED)
    spans = packed.groupBy("bucket").applyInArrow(_later_copies, window_spans.SPANS)
    return window_spans.attach_spans(texts, spans).mapInArrow(
        lambda batches: map(lambda batch: _cut(batch, length), batches),
        "doc_id long, text string, n_words long, n_removed long",
    )


def _windows(block: text_blocks.Block, length: int):
    """Starts of a block's windows, each one's anchor and its key, the words and their hashes."""
    words = text_blocks.words_of(block)
    hashes = text_blocks.word_hashes(block, words)
    rolling = text_blocks.RollingHash(hashes)
    starts = np.flatnonzero(text_blocks.window_starts(words.docs, length))
    if not len(starts):
        return starts, starts, starts.astype(np.uint64), words, hashes
    size = min(_ANCHOR_WORDS, length)
    grams = rolling.windows(size)
    places = text_blocks.anchors(grams, length - size + 1)[starts]
    return starts, places, grams[places], words, hashes


def _anchor_keys(batches, length):
    for block in text_blocks.blocks(batches, pieces=text_blocks.word_pieces(length)):
        _, places, keys, _, _ = _windows(block, length)
        yield keys[text_blocks.runs(places)]


def _candidates(batches, repeated, length, count):
    pending, size = [], 0
    for block in text_blocks.blocks(batches, pieces=text_blocks.word_pieces(length)):
        starts, places, keys, words, hashes = _windows(block, length)
        heads = text_blocks.runs(places)
        found = np.repeat(repeated.repeated(keys[heads]), np.diff(heads, append=len(keys)))
        starts, keys = starts[found], keys[found]
        docs = np.searchsorted(words.docs, starts, "right") - 1
        rolling = [text_blocks.RollingHash(x) for x in (hashes, text_blocks.mix(hashes + np.uint64(1)))]
        often = repeated.frequent(keys)
        if often.any():
            half = -(-length // 2)
            longer = rolling[0].windows(half)
            keys[often] = longer[text_blocks.anchors(longer, length - half + 1)[starts[often]]]
        pending.append(
            (
                (keys % np.uint64(count)).astype(np.int32),
                np.stack([x.of(starts, starts + length) for x in rolling], axis=1),
                block.ids[docs],
                (starts - words.docs[docs] + block.before).astype(np.int32),
            )
        )
        size += len(starts)
        if size > _PENDING:
            yield _packed(pending)
            pending, size = [], 0
    if size:
        yield _packed(pending)


def _is_later(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """True where the same hash, of two numbers, also occurs with a smaller document id."""
    order = np.lexsort(hashes.T)
    heads = text_blocks.runs(*hashes[order].T)
    first = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(heads, append=len(order)))
    later = np.empty(len(docs), dtype=bool)
    later[order] = docs[order] > first
    return later


def _packed(pending) -> pa.RecordBatch:
    """One row for each bucket: the windows still open, and spans known to be later copies."""
    buckets, hashes, docs, places = map(np.concatenate, zip(*pending))
    later = _is_later(hashes, docs)
    order = np.argsort(buckets, kind="stable")
    cuts = text_blocks.runs(buckets[order])
    rows = []
    for part in np.split(order, cuts[1:]):
        still, known = part[~later[part]], part[later[part]]
        heads = text_blocks.runs(docs[known], step=places[known])
        tails = np.append(heads[1:], len(known)) - 1
        spans = np.stack([docs[known][heads], places[known][heads], places[known][tails]]) if len(known) else np.zeros((3, 0))
        rows.append((buckets[part[0]], hashes[still], docs[still], places[still], spans.astype(np.int64)))
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in columns[1:])],
        ["bucket", "hashes", "docs", "places", "known"],
    )


def _later_copies(table: pa.Table) -> pa.Table:
    def column(name, kind):
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])

    hashes, docs, places = column("hashes", np.uint64).reshape(-1, 2), column("docs", np.int64), column("places", np.int32)
    known = np.concatenate([np.frombuffer(x.as_buffer(), np.int64).reshape(3, -1) for x in table.column("known")], axis=1)
    if len(hashes):
        later = _is_later(hashes, docs)
        docs, places = docs[later], places[later]
    heads = text_blocks.runs(docs, step=places)
    tails = np.append(heads[1:], len(docs))[: len(heads)] - 1
    found = np.stack([docs[heads], places[heads], places[tails]])
    return window_spans.spans_table(*np.concatenate([known, found], axis=1))


def _cut(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts, totals, removed = [], [], []
    for text, firsts, lasts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
        words = (text or "").encode().split()
        totals.append(len(words))
        for start, end in reversed(window_spans.merged(firsts or [], lasts or [], length)):
            del words[start:end]
        removed.append(totals[-1] - len(words))
        texts.append(b" ".join(words).decode())
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
        ["doc_id", "text", "n_words", "n_removed"],
    )
