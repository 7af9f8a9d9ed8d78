"""Exact nearest neighbours by a join of matrix blocks.

Vectors are dealt into tiles, and each tile is compared with blocks of queries.
A tile's vectors are rounded to 8-bit integers, whose matrix product gives all
distances at once.  How far rounding moves a vector is known, so by the triangle
inequality a distance between rounded vectors bounds the true one from both sides.
Only pairs that may be among the nearest are computed again from the vectors
themselves.  Each query keeps a heap of its nearest in a tile, and the tiles'
heaps are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 4096
QUERY_ROWS = 4096
BLOCK_ROWS = 512
EXACT_PRODUCTS = 1024  # so many products of 8-bit integers add up exactly in a 32-bit float


def usable(vector: Column) -> Column:
    """Neither null nor zero, with finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


class Rounded:
    """Vectors as 8-bit integers times a scale, and how far each was moved."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.scale[self.scale == 0] = 1  # a vector too small to divide
        self.values = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        near = self.values * self.scale[:, None]
        self.moved = np.sqrt(((vectors - near) ** 2).sum(axis=1))
        self.square = (near**2).sum(axis=1)

    def distances(self, other: Rounded) -> np.ndarray:
        products = np.zeros((len(self.values), len(other.values)))
        for i in range(0, self.values.shape[1], EXACT_PRODUCTS):
            part = slice(i, i + EXACT_PRODUCTS)
            products += self.values[:, part].astype(np.float32) @ other.values[:, part].T.astype(np.float32)
        squares = self.square[:, None] + other.square - 2 * products * self.scale[:, None] * other.scale
        return np.sqrt(np.maximum(squares, 0))


def nearest_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of each query's k nearest vectors but itself."""
    found, tile = [], Rounded(vectors)
    for start in range(0, len(queries), BLOCK_ROWS):
        block = queries[start : start + BLOCK_ROWS]
        rounded = Rounded(block)
        about = rounded.distances(tile)
        # Rounding in the arithmetic itself is far below this margin.
        slack = rounded.moved[:, None] + tile.moved + 1e-6 * (np.sqrt(rounded.square)[:, None] + np.sqrt(tile.square))
        for i, query_id in enumerate(query_ids[start : start + BLOCK_ROWS]):
            others = np.flatnonzero(ids != query_id)
            most = about[i, others] + slack[i, others]
            limit = np.partition(most, k - 1)[k - 1] if len(most) > k else np.inf
            near = others[about[i, others] - slack[i, others] <= limit]
            exact = np.sqrt(((vectors[near] - block[i]) ** 2).sum(axis=1))
            found += [(int(query_id), vector, distance) for distance, vector in heapq.nsmallest(k, zip(exact.tolist(), ids[near].tolist()))]
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k rows nearest to each query row by Euclidean distance, in double precision:
    query_id, rank (from 1), vec_id and score (the distance); all other rows if there
    are fewer.  Ties go to the smaller vec_id.

    Takes vec_id and embedding; is_query is a condition on them.  Rows without a vec_id,
    and vectors that are null, zero or hold a null or non-finite component, take no part.
    Vectors of different lengths are not compared.  Rows with equal vec_id count once."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).withColumn("length", F.size("embedding"))
    sizes = rows.agg(F.count("*"), F.count_if("is_query")).first()
    tiles, blocks = (max(1, -(-n // most)) for n, most in zip(sizes, (TILE_ROWS, QUERY_ROWS)))
    number = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.withColumns({"tile": number(tiles), "is_query": F.lit(False)}).withColumn("block", every(blocks))
    queries = rows.where("is_query").withColumn("block", number(blocks)).withColumn("tile", every(tiles))

    def compared(table: pa.Table) -> pa.Table:
        def side(queries: bool) -> tuple[np.ndarray, np.ndarray]:
            part = table.filter(pc.equal(table["is_query"], queries)).combine_chunks()
            ids, first = np.unique(part["vec_id"].to_numpy(), return_index=True)
            return np.array(part["embedding"].to_pylist(), np.float64)[first], ids

        (queries, query_ids), (others, ids) = side(True), side(False)
        found = nearest_in_tile(queries, query_ids, others, ids, k) if len(query_ids) and len(ids) else []
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    near = candidates.unionByName(queries).groupBy("length", "block", "tile").applyInArrow(compared, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
