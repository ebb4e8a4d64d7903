"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are projected on random lines. On each line a window around the query's own value
collects the vectors close to it; a near vector falls into most windows, a far one into few.
Vectors that collide on at least half of the lines are verified by their true distance. The
windows widen (virtual rehashing: the sorted projections serve all widths) until they are as wide
as the distance of the k-th neighbour found, at which nearly every true neighbour has
collided often enough.

Vectors and queries are dealt out in blocks, and each pair of blocks is a task of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import ship_package

LINES = 48
COLLISIONS = 24          # lines on which a candidate lies in the window
WIDEN = 1.5
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1024


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """The k nearest of ``vectors`` to each query found by collisions: (query row, vector row,
    distance). A query is no neighbour of itself."""
    lines = np.random.default_rng(5).normal(size=(vectors.shape[1], LINES))
    places = vectors @ lines
    order = np.argsort(places, axis=0, kind="stable")
    places = np.take_along_axis(places, order, 0)
    found = []
    for q, (query, own) in enumerate(zip(queries, query_ids, strict=True)):
        at = query @ lines
        hits = np.zeros(len(vectors), np.uint8)
        checked = ids == own
        rows, far = np.zeros(0, np.int64), np.zeros(0)
        low = [int(np.searchsorted(places[:, j], at[j])) for j in range(LINES)]
        high = list(low)
        spread = max(float(np.abs(places[-1] - places[0]).mean()), 1e-300)
        width = spread / 64
        while True:
            for j in range(LINES):
                a, b = np.searchsorted(places[:, j], (at[j] - width, at[j] + width + 1e-12 * spread), "left")
                a, b = min(int(a), low[j]), max(int(b), high[j])
                hits[order[a:low[j], j]] += 1
                hits[order[high[j]:b, j]] += 1
                low[j], high[j] = a, b
            new = np.flatnonzero((hits >= COLLISIONS) & ~checked)
            if len(new):
                checked[new] = True
                rows = np.concatenate((rows, new))
                far = np.concatenate((far, np.sqrt(((vectors[new] - query) ** 2).sum(1))))
                best = np.lexsort((ids[rows], far))[:k]
                rows, far = rows[best], far[best]
            if checked.all() or len(rows) == k and width >= far[-1]:
                break
            width *= WIDEN
        found.append((np.full(len(rows), q), rows, far))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest neighbours by Euclidean distance of each row (vec_id, embedding) for which
    ``is_query`` holds, among all other rows.

    Returns (query_id, rank, vec_id, score), the nearest first with rank 1; ties go to the
    smaller vec_id. There are fewer rows where there are fewer candidates. Vectors that are
    null, zero or empty, or have null or non-finite components, take no part, nor do rows
    without a vec_id; vectors of different lengths aren't compared. Rows that repeat a
    vec_id are not neighbours of each other. Other columns are ignored."""
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .withColumn("size", F.size("embedding")))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    wide, high = -(-max(n, 1) // BLOCK_VECTORS), -(-max(asking, 1) // BLOCK_QUERIES)
    hashed = F.xxhash64("vec_id")
    blocks = rows.select("size", "vec_id", "embedding", F.pmod(hashed, F.lit(wide).cast("long")).alias("across"),
                         F.explode(F.expr(f"sequence(0L, {high - 1}L)")).alias("down"))
    queries = rows.where("asks").select("size", "vec_id", "embedding", F.pmod(hashed, F.lit(high).cast("long")).alias("down"),
                                        F.explode(F.expr(f"sequence(0L, {wide - 1}L)")).alias("across"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("embedding").combine_chunks().flatten().to_numpy()
        return flat.reshape(table.num_rows, -1), table.column("vec_id").to_numpy()

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        points, ids = matrix(left)
        asked, own = matrix(right)
        query, row, far = search_block(points, ids, asked, own, k)
        return pa.table({"query_id": own[query], "vec_id": ids[row], "score": far})

    keys = ("size", "across", "down")
    found = (blocks.groupBy(*keys).cogroup(queries.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
