"""Exact top-k search by inner product, without random access.

For a query, each dimension is a list of the vectors sorted by what they add to the
score. All lists are read from the top to the same depth, step by step. An entry holds a
vector's id, its component and its length. What a vector's unread parts can add is bounded
twice: by the last value read and the list's end, and by the length that is left of the
vector and of the query. So every vector has a lower and an upper score bound. Once few
other vectors' upper bounds reach the k-th lower bound, reading stops and the scores of these
finalists are resolved.

Vectors and queries are cut into blocks of fixed size; each pair of blocks is a group of
its own, and only k results a query leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

VECTOR_BLOCK, QUERY_BLOCK = 8192, 8192
#: Queries whose bounds are kept at a time.
QUERIES_AT_ONCE = 256
#: Depths, as parts of the lists, at which bounds are compared. Few vectors can be ruled out before.
DEPTHS = (0.6, 0.7, 0.8, 0.9)
#: Bounds are this much wider, as a part of the product of lengths, than worked out: far more than rounding can be off.
SLACK = 1e-9


class SortedLists:
    """The lists of a block of vectors. Queries with a negative component read that list from its low end."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, order, axis=0)
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(len(vectors))[:, None], axis=0)
        self.squares = (self.vectors**2).sum(axis=1)[:, None]

    def bounds(self, read: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score each vector (row) can have for each query once ``read`` entries of every list are known."""
        n, queries = len(self.vectors), queries.T
        known = least = most = left_of_vector = left_of_query = 0.0
        for seen, q, last, end in ((self.place >= n - read, np.maximum(queries, 0), self.values[n - read], self.values[0]),
                                   (self.place < read, np.minimum(queries, 0), self.values[read - 1], self.values[-1])):
            parts, unseen = np.where(seen, self.vectors, 0), (~seen).astype(np.float64)
            known = known + parts @ q
            most, least = most + (unseen * last) @ q, least + (unseen * end) @ q
            left_of_query = left_of_query + unseen @ q**2
            left_of_vector = left_of_vector + (unseen * self.vectors**2) @ (q != 0).astype(np.float64)
        rest = np.sqrt(left_of_query * left_of_vector)
        slack = SLACK * np.sqrt(self.squares * (queries**2).sum(axis=0))
        return known + np.maximum(least, -rest) - slack, known + np.minimum(most, rest) + slack

    def finalists(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, float]]:
        """For each query its place, the vectors that may be among its ``k`` best and the depth at which reading stopped.

        ``own`` marks the vector (row) that is the query (column) itself and doesn't count."""
        n, waiting = len(self.vectors), np.arange(len(queries))
        for depth in DEPTHS:
            read = int(n * depth)
            if read <= k or not len(waiting):
                continue
            least, most = self.bounds(read, queries[waiting])
            least[own[:, waiting]] = -np.inf
            qualify = most >= np.partition(least, n - k, axis=0)[n - k]
            settled = qualify.sum(axis=0) <= max(4 * k, n // 16)
            for i in np.flatnonzero(settled):
                yield int(waiting[i]), np.flatnonzero(qualify[:, i]), depth
            waiting = waiting[~settled]
        for q in waiting:
            yield int(q), np.arange(n), 1.0


def search_block(vectors: np.ndarray, vector_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of the ``k`` best vectors of a block for each query."""
    lists, out = SortedLists(vectors), []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some, ids = queries[start:start + QUERIES_AT_ONCE], query_ids[start:start + QUERIES_AT_ONCE]
        for q, finalists, _ in lists.finalists(some.astype(np.float64), vector_ids[:, None] == ids, k):
            finalists = finalists[vector_ids[finalists] != ids[q]]
            score = vectors[finalists] @ some[q]
            if len(score) > k:
                near = np.flatnonzero(score >= np.partition(score, -k)[-k])
                finalists, score = finalists[near], score[near]
            best = np.lexsort((vector_ids[finalists], -score))[:k]
            out.append((np.full(len(best), ids[q]), vector_ids[finalists[best]], score[best]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _blocks(rows: DataFrame, size: int, n: int, kind: str) -> DataFrame:
    """Rows packed into blocks: ids and components, each in one array."""
    block = F.pmod(F.xxhash64("id"), F.lit(-(-n // size))).cast("int").alias(kind)
    packed = rows.groupBy(F.size("v").alias("dim"), block).agg(F.collect_list(F.struct("id", "v")).alias("rows"))
    return packed.select("dim", kind, F.col("rows.id").alias("ids"), F.flatten("rows.v").alias("parts"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row that ``is_query`` selects.

    Each component x counts as floor(scale * x). Returns ``query_id, rank, vec_id, score``; equal
    scores rank by smaller id, and a query's own id is no result. Vectors that are null, or hold
    null or non-finite components, take no part; neither do null ids. An id given more than once counts once,
    with its least vector. Only vectors of equal length are compared."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    quantized = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = (vectors.where(finite & F.col(id_col).isNotNull() & (F.size(vector_col) > 0))
            .select(F.col(id_col).cast("bigint").alias("id"), quantized.alias("v"), is_query.alias("q"))
            .groupBy("id").agg(F.min(F.struct("v", "q")).alias("row")).select("id", "row.*"))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    v_blocks = _blocks(rows.select("id", "v"), VECTOR_BLOCK, max(1, n), "vb")
    q_blocks = _blocks(rows.where("q").select("id", "v"), QUERY_BLOCK, max(1, n_queries), "qb")
    every = lambda count, size: F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-count // size)) - 1)))
    pairs = (v_blocks.withColumn("qb", every(n_queries, QUERY_BLOCK)).withColumn("is_query", F.lit(False))
             .unionByName(q_blocks.withColumn("vb", every(n, VECTOR_BLOCK)).withColumn("is_query", F.lit(True))))

    def search(group: pa.Table) -> pa.Table:
        sides = {side: group.filter(pc.equal(group["is_query"], side)) for side in (False, True)}
        if not all(map(len, sides.values())):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        numbers = lambda side, column: sides[side][column].combine_chunks().flatten().to_numpy()
        ids = {side: numbers(side, "ids") for side in sides}
        parts = {side: numbers(side, "parts").reshape(len(ids[side]), -1) for side in sides}
        largest = [max(abs(int(p.min())), abs(int(p.max()))) for p in parts.values()]
        exact = np.float64 if largest[0] * largest[1] * parts[True].shape[1] < 2**53 else object  # sums must be exact
        result = search_block(parts[False].astype(exact), ids[False], parts[True].astype(exact), ids[True], k)
        return pa.table({"query_id": result[0], "vec_id": result[1], "score": pa.array(result[2].astype(np.int64))})

    found = pairs.groupBy("dim", "vb", "qb").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
