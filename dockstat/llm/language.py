"""Language of each word and document by a linear-chain conditional random field.

A word's features are the byte n-grams that end in it (with the blank before and after, so
affixes count as such) and the word itself; their weights and the transitions between the
languages of neighbouring words are learned together. Forward-backward gives each word's
distribution, also where a text switches languages; a document has the language with the
largest mean.

The model is fitted on at most ``PER_LANGUAGE`` different labelled texts for each language, of long
ones on a random stretch, spliced into sequences of which half switch languages. Prediction reads whole texts and nothing else.

Defined results: ``und`` with score 0 where a text is null, empty or has no letter, or where
nothing was labelled. Repeated rows get equal results; other columns are ignored.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstat.llm import text_blocks

UNKNOWN = "und"
PER_LANGUAGE = 200
_LONGEST_SAMPLE = 20_000
_SEQUENCE = 32
_CHUNK = 64
_TABLE_BITS = 17
_ORDERS = (2, 3, 4)
_LETTER = re.compile(r"[^\W\d_]")
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[9, 10, 11, 12, 13]] = 32


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # by feature and language
    transitions: np.ndarray  # log weights from one language to the next


def _features(block: text_blocks.Block, words: text_blocks.Words):
    """Feature numbers: one array for each n-gram order by byte, and one by word."""
    data = _PLAIN[block.data]
    upper = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[upper] += 32
    code, grams = data.astype(np.uint64), []
    joined = code.copy()
    for order in range(2, max(_ORDERS) + 1):
        joined[order - 1 :] |= code[: len(code) - order + 1] << np.uint64(8 * (order - 1))
        if order in _ORDERS:
            index = (text_blocks.mix(joined + np.uint64(order << 40)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
            for back in range(order - 1):
                at = block.ends[:-1] + back
                index[at[at < block.ends[1:]]] = 0
            grams.append(index)
    lower = text_blocks.Block(block.ids, data, block.ends)
    return grams, (text_blocks.word_hashes(lower, words) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _owners(block: text_blocks.Block, words: text_blocks.Words) -> np.ndarray:
    """The word that each byte belongs to, as does the first blank after it; -1 for other blanks."""
    owner = np.full(len(block.data) + 1, -1)
    sizes = words.ends - words.starts
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owner[np.repeat(words.starts, sizes) + within] = np.repeat(np.arange(len(sizes)), sizes)
    last = words.ends[~np.isin(words.ends, block.ends)]
    after = last[owner[last] < 0]
    owner[after] = owner[after - 1]
    return owner[:-1]


def _emissions(block, words, weights) -> np.ndarray:
    """Each word's score for each language."""
    grams, lexicon = _features(block, words)
    owner = _owners(block, words)
    scores = sum(weights[index] for index in grams)
    scores[owner < 0] = 0
    return np.add.reduceat(scores, words.starts, axis=0) + weights[lexicon] if len(words.starts) else np.zeros((0, weights.shape[1]))


def marginals(scores: np.ndarray, transitions: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each word's distribution, by forward-backward over documents that start at ``firsts``.

    Documents are cut into chunks. The chunks' transfer matrices carry the messages along a
    document, then all chunks run side by side; the result is that of one pass."""
    size, count = np.diff(firsts), scores.shape[1]
    chunks = -(-size // _CHUNK)
    begin = np.cumsum(chunks) - chunks
    doc = np.repeat(np.arange(len(size)), chunks)
    order = np.arange(len(doc)) - begin[doc]
    length = np.minimum(_CHUNK, size[doc] - order * _CHUNK)
    at = firsts[doc] + order * _CHUNK
    step, emit = np.exp(transitions), np.exp(scores - scores.max(axis=1, keepdims=True))

    def norm(x):
        return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)

    carry = np.repeat(np.eye(count)[None], len(doc), axis=0)
    for t in range(_CHUNK):
        live = np.flatnonzero(length > t)
        carry[live] = norm((carry[live] @ step) * emit[at[live] + t][:, None])
    ahead, behind = np.ones((len(doc), count)), np.ones((len(doc), count))
    for turn in range(1, int(chunks.max(initial=0))):
        live = np.flatnonzero(order == turn)
        ahead[live] = norm((ahead[live - 1][:, None] @ carry[live - 1])[:, 0])
        live = np.flatnonzero(chunks[doc] - 1 - order == turn)
        behind[live] = norm((carry[live + 1] @ behind[live + 1][:, :, None])[:, :, 0])
    out = np.empty_like(scores, dtype=np.float64)
    for t in range(_CHUNK):
        live = np.flatnonzero(length > t)
        ahead[live] = norm((ahead[live] @ step) * emit[at[live] + t])
        out[at[live] + t] = ahead[live]
    for t in reversed(range(_CHUNK)):
        live = np.flatnonzero(length > t)
        out[at[live] + t] *= behind[live]
        behind[live] = norm((behind[live] * emit[at[live] + t]) @ step.T)
    return norm(out)


def fit(labelled: DataFrame, rounds: int = 12) -> Model:
    """Learn from ``text`` and ``lang``; rows without either, or without letters, are left out."""
    usable = labelled.where((F.length("text") > 0) & F.col("lang").isNotNull()).select("lang", "text", F.xxhash64("text").alias("hash"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = usable.select("lang", "hash").distinct().withColumn("turn", turn).where(F.col("turn") <= PER_LANGUAGE)
    first = F.pmod("hash", F.greatest(F.lit(1), F.length("text") - _LONGEST_SAMPLE + 1)).cast("int") + 1
    stretches = usable.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "turn", F.substr("text", first, F.lit(_LONGEST_SAMPLE)).alias("text"))
    sample = stretches.groupBy("lang", "turn").agg(F.min("text").alias("text")).orderBy("lang", "turn").collect()
    return train([(row.text, row.lang) for row in sample], rounds)


def train(sample: list[tuple[str, str]], rounds: int = 12) -> Model:
    """Learn from pairs of a text and its language."""
    languages = sorted({lang for _, lang in sample})
    texts = [(text.split(), languages.index(lang)) for text, lang in sample if _LETTER.search(text)]
    if not texts:
        return Model([], np.zeros((1 << _TABLE_BITS, 0), np.float32), np.zeros((0, 0)))
    draw, sequences, labels = np.random.default_rng(5), [], []
    for turn in range(5 * len(texts)):
        (one, own), (two, other) = texts[turn % len(texts)], texts[draw.integers(len(texts))]
        cut = int(draw.integers(1, _SEQUENCE)) if turn % 2 else _SEQUENCE
        a, b = (int(draw.integers(max(1, len(x) - _SEQUENCE))) for x in (one, two))
        parts = one[a : a + cut], two[b : b + _SEQUENCE - cut]
        sequences.append(" ".join(parts[0] + parts[1]))
        labels += [own] * len(parts[0]) + [other] * len(parts[1])
    batch = pa.record_batch([pa.array(range(len(sequences))), pa.array(sequences)], ["id", "text"])
    (block,) = text_blocks.blocks([batch], 1 << 40)
    words = text_blocks.words_of(block)
    truth = np.eye(len(languages))[labels[: len(words.starts)]]
    return _descend(block, words, truth, languages, rounds)


def _descend(block, words, truth, languages, rounds) -> Model:
    """Maximum likelihood by gradient steps scaled to each weight's history."""
    count = len(languages)
    weights, transitions = np.zeros((1 << _TABLE_BITS, count), np.float32), np.eye(count)
    past, past_steps = np.full(weights.shape, 1e-8), np.full(transitions.shape, 1e-8)
    grams, lexicon = _features(block, words)
    owner = _owners(block, words)
    inner = owner >= 0
    follows = np.setdiff1d(np.arange(1, len(truth)), words.docs)
    for _ in range(rounds):
        found = marginals(_emissions(block, words, weights), transitions, words.docs)
        missing = (found - truth) / len(truth)
        slope = np.stack(
            [
                sum(np.bincount(g[inner], missing[owner[inner], k], len(weights)) for g in grams) + np.bincount(lexicon, missing[:, k], len(weights))
                for k in range(count)
            ],
            axis=1,
        )
        pairs = found[follows - 1][:, :, None] * np.exp(transitions) * found[follows][:, None]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        steps = (pairs.sum(axis=0) - truth[follows - 1].T @ truth[follows]) / len(truth)
        past += slope**2
        past_steps += steps**2
        weights -= (0.1 * slope / np.sqrt(past)).astype(np.float32)
        transitions = transitions - 0.3 * steps / np.sqrt(past_steps)
    return Model(languages, weights, transitions)


def predict_language(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, the mean probability of that language, and ``certainty``,
    the mean over the words of each one's likeliest language, whichever it is."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _predicted(batches, shared.value), "doc_id long, lang_pred string, score double, certainty double"
    )


def _predicted(batches, model):
    for block in text_blocks.blocks(batches):
        data = block.data.tobytes()
        known = np.array([bool(_LETTER.search(data[a:b].decode())) for a, b in zip(block.ends, block.ends[1:])]) & bool(model.languages)
        best, score, certainty = np.zeros(len(known), np.int64), np.zeros(len(known)), np.zeros(len(known))
        words = text_blocks.words_of(block)
        full = np.flatnonzero(known & (np.diff(words.docs) > 0))
        if len(full):
            found = marginals(_emissions(block, words, model.weights), model.transitions, words.docs)
            means = np.add.reduceat(found, words.docs[:-1][full], axis=0) / np.diff(words.docs)[full][:, None]
            best[full], score[full] = means.argmax(axis=1), np.clip(means.max(axis=1), 0, 1)
            certainty[full] = np.add.reduceat(found.max(axis=1), words.docs[:-1][full]) / np.diff(words.docs)[full]
        names = [model.languages[k] if is_known else UNKNOWN for k, is_known in zip(best, known)]
        columns = [pa.array(block.ids), pa.array(names, pa.string()), pa.array(score), pa.array(certainty)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "certainty"])
