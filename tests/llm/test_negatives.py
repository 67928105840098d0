"""Hard negatives against a comparison of all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockstat.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, shard int"


def _expected(rows, k=5):
    """Straight from the definition; ids are unique here."""
    whole = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label, *_ in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, own, label in whole:
        if anchor % 3:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in whole if i != anchor and len(v) == len(own))
        for score, positive, _ in [row for row in scored if row[2] == label][:k]:
            fits = [row for row in scored if row[2] != label and 80 * -score <= 100 * -row[0] <= 100 * -score][:k]
            out |= {(anchor, positive, rank, row[1], -score, -row[0]) for rank, row in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("dims", [3, 70])
def test_all_pairs_give_the_same_negatives(spark, monkeypatch, dims):
    draw = np.random.default_rng(dims)
    centres = draw.standard_normal((4, dims))
    vectors = [centres[n % 4] + draw.standard_normal(dims) * (0.3 + n % 3) for n in range(150)]
    vectors[10:14] = [vectors[9]] * 4
    rows = [(n, v.round(1).tolist(), n % 5 % 3, "x", 1) for n, v in enumerate(vectors)]
    rows += [(200, None, 1, "x", 1), (201, [float("nan")] * dims, 1, "x", 1), (202, [None] * dims, 1, "x", 1), (203, [1.0] * dims, None, "x", 1)]
    rows += [(204, [0.0] * dims, 1, "x", 1), (205, [1.0, 2.0], 1, "x", 1), (207, [1.0, 2.0], 1, "x", 1), (206, [1.0, 2.0], 2, "x", 1)]
    monkeypatch.setattr(hard_negatives, "_TILE_VALUES", 40 * dims)  # many small tiles
    table = spark.createDataFrame([*rows, rows[9], rows[30]], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 3 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == _expected(rows)


def test_intervals_hold_every_score():
    draw = np.random.default_rng(1)
    rows = [(n, 1, False, (draw.standard_normal(64) * 10 ** draw.uniform(-3, 3)).tolist()) for n in range(2000)]
    batch = hard_negatives.pa.RecordBatch.from_arrays([hard_negatives.pa.array(column) for column in zip(*rows)], ["vec_id", "label", "is_anchor", "embedding"])
    (coded,) = hard_negatives._coded([batch])
    vectors, _ = hard_negatives._vectors(hard_negatives.pa.Table.from_batches([coded]))
    for anchor in vectors.matrix[:50]:
        low, high = hard_negatives.intervals(anchor, vectors)
        scores = vectors.matrix @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        assert (high - low).mean() < 2 * (vectors.lengths * np.linalg.norm(anchor)).mean()


def test_no_rows_without_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).isEmpty()
