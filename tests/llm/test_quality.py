"""The quality classifier on small made-up texts, and its curve against an exhaustive search."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockstat.llm import queries, text_quality


def _text(seed: int, good: bool) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(draw.randint(20, 200))]
    return " ".join(words if good else (word.upper() + "!!" for word in words))


def test_held_out_texts_are_told_apart(spark):
    documents = spark.createDataFrame([(n, _text(n, n % 3 > 0), "x") for n in range(240)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(160)] + [(1, None), (None, 1), (2, 7)], "doc_id long, quality int")
    model = text_quality.fit(documents, labels)
    got = dict(text_quality.score_quality(documents, model).collect())
    assert all((got[n] >= 0.5) == (n % 3 > 0) for n in range(160, 240))
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "a"), (3, _text(7, True) * 20_000)], "doc_id long, text string")
    scores = [row.score for row in text_quality.score_quality(odd, model).collect()]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores) and scores[3] >= 0.5
    assert text_quality.score_quality(odd.limit(0), model).isEmpty()


def test_without_two_labels_the_score_is_the_share(spark):
    documents = spark.createDataFrame([(n, "some text") for n in range(4)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, 1) for n in range(4)], "doc_id long, quality int")
    for known, share in ((labels, 5 / 6), (labels.limit(0), 0.5)):
        scores = text_quality.score_quality(documents, text_quality.fit(documents, known)).collect()
        assert {row.score for row in scores} == {share}


def test_curve_is_the_closest_rising_one():
    draw = random.Random(4)
    for _ in range(50):
        truth, weights = np.array(draw.choices([0.0, 1.0], k=9)), np.array(draw.choices([1.0, 2.0], k=9))
        mean = {(a, b): np.average(truth[a : b + 1], weights=weights[a : b + 1]) for a in range(9) for b in range(a, 9)}
        closest = [max(min(mean[a, b] for b in range(i, 9)) for a in range(i + 1)) for i in range(9)]
        places, values = text_quality._curve(np.arange(9.0), truth, weights)
        assert all(np.diff(places) > 0) and np.allclose(values, np.unique(np.round(closest, 9)))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_labels_of_held_out_documents_are_predicted(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL")
    found = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right = {row.quality: row.right for row in found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert min(right.values()) > 0.9, right
