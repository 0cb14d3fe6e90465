"""The nearest neighbours of many vectors by inner product, exactly, as a block matrix join.

Query vectors and all rows are dealt into blocks, and every block of queries meets every
block of rows in a task of its own. Inside such a tile, vectors rounded to eight-bit whole numbers are
multiplied as matrices. How far rounding can have moved a product is known from the vectors'
rounding errors, so most pairs are ruled out at once; only those that could still be among
the nearest are worked out from the original vectors, and heaps keep the best of each query.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of vectors on each side of a tile, and queries and rows multiplied at a time; these bound a task's memory.
SIDE_BYTES = 1 << 25
MOST_QUERIES = 1 << 15
QUERIES, ROWS = 256, 1 << 14


class _Rounded:
    """Vectors as int8 numbers and a scale each, with the lengths of the vector, of what is rounded and of its error."""

    def __init__(self, vectors: np.ndarray) -> None:
        exact = vectors.astype(np.float64)
        self.scale = np.abs(exact).max(axis=1) / 127
        self.steps = np.rint(exact / self.scale[:, None]).astype(np.int8)
        rounded = self.steps * self.scale[:, None]
        self.length, self.rounded = np.linalg.norm(exact, axis=1), np.linalg.norm(rounded, axis=1)
        # The second part covers floating point error in these lengths and in the products.
        self.error = np.linalg.norm(exact - rounded, axis=1) + 1e-9 * self.length
        # Sums of int8 products stay exact in a float of 32 bits up to this many dimensions.
        self.matrix = self.steps.astype(np.float32 if vectors.shape[1] <= 1024 else np.float64)

    def products(self, part: slice, rows: _Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of some of these vectors with ``rows``, and how far off each can be."""
        near = (self.matrix[part] @ rows.matrix.T) * np.outer(self.scale[part], rows.scale)
        return near, np.outer(self.error[part], rows.length) + np.outer(self.rounded[part], rows.error)


def _inner_products(left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Inner products of chosen pairs in double precision, added in the order of dimensions so that equal vectors tie."""
    total = np.zeros(len(pairs[0]))
    for a, b in zip(left.T, right.T):
        total += a[pairs[0]].astype(np.float64) * b[pairs[1]]
    return total


def _first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -scores, groups))
    _, starts, sizes = np.unique(groups[order], return_index=True, return_counts=True)
    return order[np.arange(len(order)) - np.repeat(starts, sizes) < k]


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> list[list[tuple]]:
    """A heap of (score, -row id) for each query, with its ``k`` nearest among ``rows`` except its own."""
    heaps, rounded = [[] for _ in query_ids], _Rounded(queries)
    reached = np.full(len(query_ids), -np.inf)
    for start in range(0, len(rows), ROWS):
        ids, vectors = row_ids[start : start + ROWS], rows[start : start + ROWS]
        block = _Rounded(vectors)
        for first in range(0, len(queries), QUERIES):
            part = slice(first, first + QUERIES)
            near, off = rounded.products(part, block)
            least = reached[part]
            if len(ids) > k + 1 and np.isinf(least).any():
                # So many rows surely reach this score, one of which may be the query itself.
                least = np.maximum(least, np.partition(near - off, -k - 1, axis=1)[:, -k - 1])
            query, row = np.nonzero(~(near + off < least[:, None]))
            other = query_ids[part][query] != ids[row]
            query, row = query[other], row[other]
            scores = _inner_products(queries[part], vectors, (query, row))
            best = _first_of_each(query, scores, ids[row], k)
            for place, found in zip((first + query[best]).tolist(), zip(scores[best].tolist(), (-ids[row[best]]).tolist())):
                heap = heaps[place]
                if len(heap) < k:
                    heappush(heap, found)
                else:
                    heappushpop(heap, found)
                if len(heap) == k:
                    reached[place] = heap[0][0]
    return heaps


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("id").to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    return usable.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("dimensions"))


def nearest(
    spark: SparkSession,
    rows: DataFrame,
    is_query: Column,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: for each query its ``k`` rows of largest inner product.

    Queries are the rows that ``is_query`` selects; a row is never its own neighbour. Ties go to the smaller
    id. Rows without an id, and vectors that are NULL or zero or hold NULL or infinite numbers or NaN, take no part.
    Vectors meet only those with as many dimensions. Rows repeated with the same id and vector count once.
    """
    usable = _usable(rows, id_column, vector_column)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest; the others need no comparison.
    same = Window.partitionBy("vector").orderBy("id")
    candidates = usable.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
    candidates = candidates.withColumn("again", F.lag("id").over(same)).where(~F.col("id").eqNullSafe(F.col("again")))
    queries = _usable(rows.where(is_query), id_column, vector_column).distinct()

    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.max("dimensions").alias("dimensions")).first()
    most = max(1, SIDE_BYTES // (4 * (size.dimensions or 1)))
    row_blocks = max(-(-size.rows // most), spark.sparkContext.defaultParallelism)
    query_blocks = -(-queries.count() // min(most, MOST_QUERIES)) or 1

    def dealt(side: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        tile = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return side.select("id", "vector", "dimensions", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own), tile.alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, heaps = [], []
        if len(left) and len(right):
            ids, queries = _matrix(left)
            heaps = nearest_in_tile(ids, queries, *_matrix(right), k)
        found = [(query, -row, score) for query, heap in zip(ids, heaps) for score, row in heap]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    tile = ["dimensions", "query_block", "row_block"]
    left = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*tile)
    right = dealt(candidates, "row_block", row_blocks, "query_block", query_blocks).groupBy(*tile)
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
