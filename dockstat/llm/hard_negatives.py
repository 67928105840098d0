"""Hard negatives: rows of other labels that score nearly as high as an anchor's own kind.

Vectors are compared as integers, ``floor(256 * x)``, by inner product. For each anchor the best
other rows of its label are its positives. A positive's hard negatives are the best rows of
other labels that score at least ``percent`` of the positive's score and not more than it.

1. Every vector is turned by one fixed rotation and gets a one-bit code, the signs of its
   components. Stored beside it are the vector's length and its alignment with the code.
2. Rows and anchors are dealt into a grid of tiles. A tile counts bits between an anchor, with
   components of six bits, and the rows' codes. The alignment makes that an estimate of the
   score, and the Cauchy-Schwarz inequality bounds what the code leaves out, so the score lies
   within the interval for certain.
3. Only rows whose interval reaches into the scores still wanted get their exact score. Each
   tile returns an anchor's best rows, and these short lists are merged.

Defined results: rows with a null id or label, or a vector that is null, empty or has null or
non-finite components take no part; only vectors of equal length are compared. Rows that share
an id count once, with the smallest label and vector. Equal scores go to the smaller id. Scores
are exact below 2**53. Other columns are ignored; an empty table gives no rows.
"""

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat import workspace

SCALE = 256
_TILE_VALUES = 1 << 22
_FEWEST_ROWS = 1 << 10
_AT_ONCE = 1 << 13
_PLANES = 6
_CODED = "dims int, vec_id long, label long, is_anchor boolean, vector binary, code binary, length double, alignment double"


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), is_anchor.alias("is_anchor"), F.col("embedding").cast("array<double>"))
    workspace.shared_dir(vectors.sparkSession)
    coded = rows.mapInArrow(_coded, _CODED).checkpoint()

    everything = F.array(F.struct(F.lit(None).cast("long").alias("id"), F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    anchors = coded.where("is_anchor").withColumn("windows", everything)
    near = _merged(_best(coded, anchors, positives, True).drop("window_id"), ["anchor_id"], positives).drop("rank").checkpoint()

    score = F.col("score").cast("double")
    window = F.struct(F.col("row_id").alias("id"), (percent * score / 100).alias("low"), score.alias("high"))
    windows = near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    asked = coded.where("is_anchor").join(windows, "vec_id")
    found = _merged(_best(coded, asked, negatives, False), ["anchor_id", "window_id"], negatives)
    own = near.select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    hard = found.select("anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return hard.join(own, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _merged(best: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "row_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best(coded: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, window_id, row_id, score``: each tile's ``k`` best rows in each of an anchor's windows."""
    total, asked, dims = coded.agg(F.count("*"), F.count_if("is_anchor"), F.max("dims")).first()
    most = max(1, _TILE_VALUES // (dims or 1))
    cores = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, math.ceil(total / most), min(cores, total // _FEWEST_ROWS))
    parts = max(1, math.ceil(asked / most))

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int):
        place, copies = F.pmod(F.xxhash64("vec_id"), F.lit(own_count)), F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))
        rows = rows.toDF(*rows.columns)  # two views of one table must not share columns in a cogroup
        return rows.withColumn(own, place).withColumn(other, F.explode(copies)).groupBy("dims", "shard", "part")

    pairs = dealt(coded, "shard", shards, "part", parts).cogroup(dealt(anchors, "part", parts, "shard", shards))
    return pairs.applyInArrow(lambda rows, own: _tile(rows, own, k, same_label), "anchor_id long, window_id long, row_id long, score long")


@lru_cache(maxsize=4)
def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def _coded(batches):
    for batch in batches:
        ids, labels, is_anchor, lists = batch.columns
        sizes = np.diff(lists.offsets.to_numpy())
        flat = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False))
        starts = np.cumsum(sizes) - sizes
        for dims in np.unique(sizes):
            own = np.flatnonzero(sizes == dims)
            matrix = flat[starts[own][:, None] + np.arange(dims)]
            length = np.linalg.norm(matrix, axis=1)
            turned = matrix @ _rotation(int(dims)) / np.maximum(length, 1e-300)[:, None]
            code = np.packbits(np.pad(turned > 0, ((0, 0), (0, -dims % 64))), axis=1)
            columns = [pa.array(np.full(len(own), dims, np.int32)), *(column.take(pa.array(own)) for column in (ids, labels, is_anchor))]
            columns += [pa.array([row.tobytes() for row in values], pa.binary()) for values in (matrix, code)]
            columns += [pa.array(length), pa.array(np.abs(turned).sum(axis=1) / math.sqrt(dims))]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _CODED.split(", ")])


class _Vectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    codes: np.ndarray  # the signs as 64-bit words
    lengths: np.ndarray
    alignments: np.ndarray


def _vectors(table: pa.Table) -> tuple[_Vectors, np.ndarray]:
    """A tile's vectors by ascending label and id, one for each id, and their rows in the table."""
    ids, labels, lengths, alignments = (table.column(name).to_numpy() for name in ("vec_id", "label", "length", "alignment"))
    matrix, codes = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(len(ids), -1) for name, kind in (("vector", np.float64), ("code", np.uint64))
    )
    order = np.lexsort((labels, ids))
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*matrix.T[::-1], labels, ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    order = order[np.argsort(labels[order], kind="stable")]
    return _Vectors(*(values[order] for values in (ids, labels, matrix, codes, lengths, alignments))), order


def intervals(anchor: np.ndarray, rows: _Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the rows' inner products with the anchor, from their codes."""
    dims, length = len(anchor), float(np.linalg.norm(anchor))
    if not length:
        return np.zeros(len(rows.ids)), np.zeros(len(rows.ids))
    exact = anchor @ _rotation(dims) / length
    low = exact.min()
    step = max((exact.max() - low) / ((1 << _PLANES) - 1), 1e-300)
    levels = np.rint((exact - low) / step).astype(np.int64)
    rounded = low + step * levels
    counts = np.bitwise_count(rows.codes).sum(axis=1, dtype=np.int64) * low
    for plane in range(_PLANES):
        bits = np.packbits(np.pad(levels >> plane & 1, (0, -dims % 64)).astype(bool)).view(np.uint64)
        counts += np.bitwise_count(rows.codes & bits).sum(axis=1, dtype=np.int64) * (step * (1 << plane))
    along = (2 * counts - rounded.sum()) / math.sqrt(dims)
    rest = np.sqrt(np.maximum(0, 1 - rows.alignments**2) * np.maximum(0, rounded @ rounded - along**2))
    rest += np.linalg.norm(exact - rounded) + 1e-9
    middle, scale = rows.alignments * along, rows.lengths * length
    return (middle - rest) * scale, (middle + rest) * scale


def _tile(table: pa.Table, asked: pa.Table, k: int, same_label: bool) -> pa.Table:
    found: list[np.ndarray] = []
    if len(table) and len(asked):
        rows, _ = _vectors(table)
        anchors, order = _vectors(asked)
        windows = asked.column("windows").take(pa.array(order)).to_pylist()
        for anchor_id, label, vector, wanted in zip(anchors.ids, anchors.labels, anchors.matrix, windows):
            first, last = np.searchsorted(rows.labels, label), np.searchsorted(rows.labels, label, "right")
            ranges = [(first, last)] if same_label else [(0, first), (last, len(rows.ids))]
            for window, (scores, ids) in zip(wanted, _search(anchor_id, vector, rows, ranges, wanted, k)):
                window_id = -1 if window["id"] is None else window["id"]
                found.append(np.stack([np.full(len(ids), anchor_id), np.full(len(ids), window_id), ids, scores.astype(np.int64)]))
    columns = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
    return pa.table(dict(zip(("anchor_id", "window_id", "row_id", "score"), columns)))


def _search(anchor_id, vector, rows, ranges, windows, k):
    """For each window the ``k`` highest scores in it and their rows."""
    best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in windows]
    for begin, end in ranges:
        for at in range(begin, end, _AT_ONCE):
            part = _Vectors(*(values[at : min(end, at + _AT_ONCE)] for values in rows))
            low, high = intervals(vector, part)
            open_ = np.zeros(len(low), dtype=bool)
            for window, (scores, _) in zip(windows, best):
                open_ |= (high >= max(window["low"], scores[-1] if len(scores) == k else -math.inf)) & (low <= window["high"])
            left = np.flatnonzero(open_ & (part.ids != anchor_id))
            exact, ids = part.matrix[left] @ vector, part.ids[left]
            for place, window in enumerate(windows):
                fits = (exact >= window["low"]) & (exact <= window["high"])
                scores, own = np.append(best[place][0], exact[fits]), np.append(best[place][1], ids[fits])
                order = np.lexsort((own, -scores))[:k]
                best[place] = scores[order], own[order]
    return best
