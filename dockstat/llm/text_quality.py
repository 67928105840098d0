"""Quality of texts by how well good and bad examples help to compress them.

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text is
cut into blocks, each compressed once with either; a text like the good ones gets smaller with
their dictionary. The difference, as a share of the text's own size, is turned into the
probability of the good label by a rising curve through the shares found in labelled texts that
no dictionary was built from, with each label weighted by its share of all labelled rows.

The model is learned from at most ``PER_LABEL`` different texts of each label, from long ones
on a stretch. Scores cover whole texts.

Defined results: null and empty texts score what the curve gives for no difference. If a label
has no usable text, all scores are the share of label 1, or 0.5 without any label. Labels other
than 0 and 1 and null ids are ignored, as are other columns; repeated rows get equal scores.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PER_LABEL = 1000
_LONGEST_SAMPLE = 4_000
_DICTIONARY_BYTES = 1 << 16
_BLOCK_BYTES = 1 << 10
_LEVEL = 3


class Model(NamedTuple):
    dictionaries: tuple[bytes, ...]  # of bad and good texts; none if all scores are equal
    places: np.ndarray  # ascending differences
    chances: np.ndarray  # the probability at each; between them it runs straight


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``text`` of the documents and the ``quality`` that ``labels`` give them by ``doc_id``."""
    labels = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    shares = dict(labels.groupBy("quality").count().collect())
    # Twice as many rows as needed are drawn by their hash, so that few have to be put in order.
    drawn = [min(1.0, 2 * PER_LABEL / max(1, shares.get(label, 0))) * 2**63 for label in (0, 1)]
    draw = F.xxhash64("doc_id")
    some = labels.where(F.abs(draw.cast("double")) <= F.when(F.col("quality") == 0, drawn[0]).otherwise(drawn[1]))
    turn = F.row_number().over(Window.partitionBy("quality").orderBy(draw, "doc_id"))
    chosen = some.select("doc_id", "quality").distinct().withColumn("turn", turn).where(F.col("turn") <= PER_LABEL)
    usable = documents.where(F.length("text") > 0).select("doc_id", "text")
    first = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - _LONGEST_SAMPLE + 1)).cast("int") + 1
    texts = usable.join(F.broadcast(chosen), "doc_id").select("quality", F.substr("text", first, F.lit(_LONGEST_SAMPLE)).alias("text"))
    sample = texts.distinct().orderBy("quality", F.xxhash64("text"), "text").collect()
    return train([(row.text, row.quality) for row in sample], shares.get(0, 0), shares.get(1, 0))


def train(sample: list[tuple[str, int]], bad: int, good: int) -> Model:
    """Learn from pairs of a text and its label, of which the whole corpus has ``bad`` and ``good``."""
    texts = [[text.encode() for text, label in sample if label == wanted] for wanted in (0, 1)]
    if min(map(len, texts)) < 2:
        share = (good + 1) / (good + bad + 2)
        return Model((), np.zeros(1), np.array([share]))
    dictionaries = tuple(_dictionary(own[::2]) for own in texts)
    compressors = _compressors(dictionaries)
    x = np.array([_difference(text, compressors) for own in texts for text in own[1::2]])
    rest = [len(own) // 2 for own in texts]
    return Model(dictionaries, *_curve(x, np.repeat([0.0, 1.0], rest), np.repeat([bad / rest[0], good / rest[1]], rest)))


def _dictionary(texts: list[bytes]) -> bytes:
    """The parts that many of the texts share; of texts too few for that simply their ends."""
    joined = b"".join(texts)
    try:
        return zstandard.train_dictionary(min(_DICTIONARY_BYTES, len(joined) // 4), texts, level=_LEVEL).as_bytes()
    except zstandard.ZstdError:
        return joined[-_DICTIONARY_BYTES:]


def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for data in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=_LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
    return made


def _difference(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> float:
    """How much smaller the good dictionary makes the text than the bad one, as a share of it."""
    parts = [text[at : at + _BLOCK_BYTES] for at in range(0, len(text), _BLOCK_BYTES)]
    bad, good = (sum(len(compressor.compress(part)) for part in parts) for compressor in compressors)
    return (bad - good) / max(1, len(text))


def _curve(x: np.ndarray, truth: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest rising steps (isotonic regression), each as its mean place and value."""
    steps: list[tuple[float, float, float]] = []  # weight, and the weighted sums of places and values
    for at in np.argsort(x, kind="stable"):
        step = (weights[at], weights[at] * x[at], weights[at] * truth[at])
        while steps and steps[-1][2] * step[0] >= step[2] * steps[-1][0]:
            step = tuple(map(sum, zip(steps.pop(), step)))
        steps.append(step)
    total, places, values = np.array(steps).T
    return places / total, values / total


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text has the good label."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", "text").mapInArrow(lambda batches: _scored(batches, shared.value), "doc_id long, score double")


def _scored(batches, model):
    compressors = _compressors(model.dictionaries)
    for batch in batches:
        texts = (text.as_py() or "" for text in batch.column(1))
        x = np.array([_difference(text.encode(), compressors) if text and compressors else 0.0 for text in texts])
        scores = pa.array(np.interp(x, model.places, model.chances), pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), scores], ["doc_id", "score"])
