"""Which windows of the documents repeat, as spans of window starts.

Shared by the removal of repeated passages and of repeated byte strings: both give each
document the list of its repeated windows and then cut what those cover.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "doc_id long, first long, last long"
_BUCKET_BYTES = 4 << 20


def text_bytes(rows: DataFrame) -> int:
    """The size of all texts, from which sketches and groups take theirs."""
    return rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def buckets(rows: DataFrame, size: int) -> int:
    """How many groups to deal the windows of ``size`` bytes of text into: a few for each
    shuffle partition, and more where a group would hold too much."""
    return min(1 << 30, max(4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // _BUCKET_BYTES))


def spans_table(docs: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": docs.astype(np.int64), "first": firsts.astype(np.int64), "last": lasts.astype(np.int64)})


def attach_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the lists ``firsts`` and ``lasts`` (null if none repeats).
    Only the short lists are hashed in memory; the texts are neither sorted nor grouped."""
    lists = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    lists = lists.select("doc_id", F.col("spans.first").alias("firsts"), F.col("spans.last").alias("lasts"))
    return documents.select("doc_id", "text").join(lists.hint("shuffle_hash"), "doc_id", "left")


def merged(firsts: list[int], lasts: list[int], length: int) -> list[tuple[int, int]]:
    """The maximal covered stretches, end exclusive, of sorted spans of window starts."""
    out: list[tuple[int, int]] = []
    for first, last in zip(firsts, lasts):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last + length))
        else:
            out.append((first, last + length))
    return out
