"""Exact nearest vectors by tiled matrix products.

Rows and queries are dealt into a grid: a tile holds one shard of the rows and one block of
the queries. Each tile is one matrix product of bounded size, of which only every query's
best rows leave the task; these short lists are merged per query.

Defined results: vectors that are null, empty or hold null or non-finite components take no
part, and only vectors of equal length are compared. Rows with the query's own id are never
its results. Equal scores go to the smaller id. Empty tables give no rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
_SHARD_ROWS = 1 << 15
_BLOCK_QUERIES = 1 << 12
_AT_ONCE = 64


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of each query's ``k`` highest integer
    inner products, with components as ``floor(256 * x)``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite
    )
    total, asked = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    shards, parts = math.ceil(total / _SHARD_ROWS) or 1, math.ceil(asked / _BLOCK_QUERIES) or 1
    vectors = vectors.withColumn("place", F.xxhash64("vec_id"))

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return rows.select(
            F.size("embedding").alias("dims"),
            F.pmod("place", F.lit(own_count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other),
            "vec_id",
            "embedding",
        )

    tile = ["dims", "shard", "part"]
    rows = dealt(vectors, "shard", shards, "part", parts).groupBy(*tile)
    queries = dealt(vectors.where("is_query"), "part", parts, "shard", shards).groupBy(*tile)
    best = rows.cogroup(queries).applyInArrow(lambda a, b: _tile(a, b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and the scaled vectors."""
    ids = table.column("vec_id").to_numpy()
    flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], np.floor(SCALE * flat.astype(np.float64)).reshape(len(ids), -1)[order]


def _tile(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(rows) and len(queries):
        ids, matrix = _matrix(rows)
        asked, questions = _matrix(queries)
        for at in range(0, len(asked), _AT_ONCE):
            scores = questions[at : at + _AT_ONCE] @ matrix.T
            for query, row in zip(asked[at : at + _AT_ONCE], scores):
                row[np.searchsorted(ids, query) : np.searchsorted(ids, query, "right")] = -np.inf
                least = np.partition(row, max(0, len(row) - k))[max(0, len(row) - k)]
                above = np.flatnonzero(row > least)
                best = np.append(above, np.flatnonzero(row == least)[: k - len(above)])
                best = best[row[best] > -np.inf]
                found.append((np.full(len(best), query), ids[best], row[best].astype(np.int64)))
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
