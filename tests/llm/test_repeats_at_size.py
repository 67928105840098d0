"""Removal of repeated text: very long documents, and lines that very many documents share."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dockstat.llm import repeated_bytes, repeated_passages, sketches, text_blocks


def _prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(count))


def _gone(tokens, length, repeated):
    """Places covered by a window of ``tokens`` that is a repeated one."""
    return {at + k for at in range(len(tokens) - length + 1) if repeated(tokens[at : at + length]) for k in range(length)}


def _check_passages(spark, texts):
    words = {i: text.split() for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(" ".join(words[i][at : at + 50]), i)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    for row in repeated_passages.remove_repeated_passages(table).collect():
        own = words[row.doc_id]
        gone = _gone(own, 50, lambda window: first[" ".join(window)] < row.doc_id)
        assert row.text == " ".join(word for at, word in enumerate(own) if at not in gone)
    return first


@pytest.fixture(scope="module")
def common_line():
    """Many documents share a line too short to be a repeat by itself; some share more."""
    line = _prose(1, 45)
    texts = {i: f"{_prose(100 + i, 40)} {line} {_prose(5000 + i % 900, 40)}" for i in range(1500)}
    assert len(texts) > sketches.FREQUENT and len(line) < 400
    return texts


def test_passages_around_a_common_line(spark, common_line):
    _check_passages(spark, common_line)


def test_strings_around_a_common_line(spark, common_line):
    data = {i: text.encode() for i, text in common_line.items()}
    seen = Counter(hash(x[at : at + 400]) for x in data.values() for at in range(len(x) - 399))
    table = spark.createDataFrame(list(common_line.items()), "doc_id long, text string").repartition(3)
    removed = 0
    for row in repeated_bytes.remove_repeated_bytes(table).collect():
        own = data[row.doc_id]
        gone = _gone(own, 400, lambda string: seen[hash(string)] > 1)
        assert bytes(row.kept) == bytes(byte for at, byte in enumerate(own) if at not in gone)
        removed += len(gone)
    assert removed


def test_long_texts_are_judged_across_pieces(spark):
    long = _prose(7, 900_000)
    assert len(long) > 3 * text_blocks.BLOCK_BYTES
    edge = long.index(" ", text_blocks.BLOCK_BYTES - 3000) + 1
    passage = long[edge : long.index(" ", edge + 6000)]
    table = spark.createDataFrame([(1, long), (2, f"{_prose(8, 60)} X {passage} X {_prose(9, 60)}")], "doc_id long, text string")
    got = {row.doc_id: row for row in repeated_passages.remove_repeated_passages(table).collect()}
    assert (got[1].text, got[1].n_words) == (long, 900_000)
    assert got[2].text == f"{_prose(8, 60)} X X {_prose(9, 60)}"
    got = {row.doc_id: bytes(row.kept).decode() for row in repeated_bytes.remove_repeated_bytes(table).collect()}
    assert got[1] == long[: edge - 1] + long[edge + len(passage) + 1 :]
    assert got[2] == f"{_prose(8, 60)} XX {_prose(9, 60)}"


@pytest.mark.parametrize("text", [_prose(3, 900), "x" * 3000, "a b " * 40 + "y" * 2000 + " c d" * 300, " " * 2500 + "end"])
def test_pieces_hold_every_window_once(text):
    batch = pa.record_batch({"doc_id": pa.array([5]), "text": pa.array([text])})
    data, words = text.encode(), text.encode().split()
    strings = [
        (block.before + at, block.data[at : at + 40].tobytes())
        for block in text_blocks.blocks([batch], 256, text_blocks.byte_pieces(40))
        for at in range(len(block.data) - 39)
    ]
    assert strings == [(at, data[at : at + 40]) for at in range(len(data) - 39)]
    windows = []
    for block in text_blocks.blocks([batch], 256, text_blocks.word_pieces(7)):
        own = block.data.tobytes().split()
        windows += [(block.before + at, own[at : at + 7]) for at in range(len(own) - 6)]
    assert windows == [(at, words[at : at + 7]) for at in range(len(words) - 6)]


def test_sketches_report_every_repeated_and_every_frequent_key(spark):
    rows = spark.range(0, 40_000, 1, 5).selectExpr("if(id % 20 = 0, 7, if(id % 20 = 1, id % 4000, id)) AS key", "'' AS text")

    def keys(batches):
        return (text_blocks.mix(batch.column(0).to_numpy().astype(np.uint64)) for batch in batches)

    counts = Counter(row.key for row in rows.collect())
    seen = sketches.repeated_keys(rows, keys, sketches.cell_bits_for(16 << 20))
    every = np.array(list(counts), np.uint64)
    times = np.array(list(counts.values()))
    repeated, frequent = seen.repeated(text_blocks.mix(every)), seen.frequent(text_blocks.mix(every))
    assert repeated[times > 1].all() and repeated[times == 1].mean() < 0.02
    assert frequent[times >= sketches.FREQUENT].all() and frequent.sum() < 50
