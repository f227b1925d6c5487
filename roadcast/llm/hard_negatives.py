"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are inner products of whole numbers, so that ties are real ties. Anchors and candidates meet
in blocks; a block's scores come from Strassen's multiplication, which splits matrices into quarters
and replaces one of eight products by additions. Sums of 64-bit integers are exact however large the
parts in between grow, since overflow cancels out.

Each block keeps only heaps: for every anchor its best positives, and for every anchor and positive
the best negatives whose score lies in the positive's window. Heaps of different blocks merge into one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Rows of a block of anchors and of candidates; candidates are scored so many at once.
ANCHOR_BLOCK, CANDIDATE_BLOCK, TILE = 4096, 16_384, 2048
#: Matrices with a side of this size are multiplied directly.
LEAF = 32
_HEAPS = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices; sides of odd length are padded with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _direct(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = len(a) // 2, len(b) // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Floating-point units are faster and exact while all sums stay below 2 ** 53."""
    largest = [max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) for x in (a, b)]
    if largest[0] * largest[1] * len(b) < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


class Heaps:
    """For each key the ``k`` best pairs of score and id: higher scores first, then smaller ids."""

    def __init__(self, k: int):
        self.k, self.best = k, {}

    def merge(self, key: tuple, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add pairs to a key's heap, themselves in order."""
        if len(ids):
            new = zip((~scores[:self.k]).tolist(), ids[:self.k].tolist())
            self.best[key] = sorted([*self.best.get(key, []), *new])[:self.k]

    def table(self) -> pa.Table:
        rows = [(*key, i, ~s) for key, heap in self.best.items() for s, i in heap]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("anchor_id", "positive_id", "positive_score", "id", "score"), columns)})


def in_order(scores: np.ndarray) -> np.ndarray:
    """Places from the highest score to the lowest; equal ones keep their order."""
    return np.argsort(~scores, kind="stable")


def _matrix(rows: pa.Table) -> np.ndarray:
    return np.array(rows["v"].combine_chunks().flatten(), np.int64).reshape(len(rows), -1)


def _sides(group: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_anchor = group["is_anchor"]
    return group.filter(is_anchor), group.filter(pc.invert(is_anchor)).sort_by("id")


def positives(group: pa.Table, k: int) -> pa.Table:
    """The best rows of the same label for each anchor of a block."""
    anchors, candidates = _sides(group)
    heaps, labels, ids = Heaps(k), np.array(candidates["label"]), np.array(candidates["id"])
    for label in np.unique(np.array(anchors["label"])):
        some = anchors.filter(pc.equal(anchors["label"], int(label)))
        same = np.flatnonzero(labels == label)
        for start in range(0, len(same), TILE):
            part = same[start:start + TILE]
            scores = strassen(_matrix(some), _matrix(candidates.take(part)).T)
            for anchor, row in zip(some["id"].to_pylist(), scores):
                best = in_order(row)[:k + 1]  # one more, as the anchor itself may be among them
                best = best[ids[part[best]] != anchor]
                heaps.merge((anchor, None, None), ids[part[best]], row[best])
    return heaps.table()


def window_negatives(group: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """The best rows of other labels in the window of each anchor's positives."""
    anchors, candidates = _sides(group)
    heaps, labels, ids = Heaps(k), np.array(candidates["label"]), np.array(candidates["id"])
    if not len(anchors):
        return heaps.table()
    matrix, rows = _matrix(anchors), anchors.select(["id", "label", "positives"]).to_pylist()
    for start in range(0, len(ids), TILE):
        tile = slice(start, start + TILE)
        scores = strassen(matrix, _matrix(candidates[tile]).T)
        for anchor, row in zip(rows, scores):
            other = np.flatnonzero(labels[tile] != anchor["label"])
            order = other[in_order(row[other])]
            falling = ~row[order]
            for p in anchor["positives"]:
                most, least = high * p["score"] // 100, -(-low * p["score"] // 100)
                if least > most or most < -2**63 or least >= 2**63:
                    continue
                begin = np.searchsorted(falling, ~min(most, 2**63 - 1), "left")
                end = np.searchsorted(falling, ~max(least, -2**63), "right")
                found = order[begin:min(end, begin + k)]
                heaps.merge((anchor["id"], p["id"], p["score"]), ids[tile][found], row[found])
    return heaps.table()


def _best(heaps: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Merge the heaps of all blocks."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, low: int = 30, high: int = 90,
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Negatives for each anchor that ``is_anchor`` selects and each of its ``n_positives`` best positives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: the ``n_negatives`` best
    rows of another label whose score lies from ``low`` to ``high`` percent of the positive's. A component x counts
    as floor(scale * x); higher scores come first, then smaller ids. A positive without such rows has none, and so has a
    window around a negative score, which is empty. Rows with a null id, label or vector, or with null or non-finite
    components, take no part. An id given more than once counts once, with its least vector. Only vectors of equal length
    are compared. Scores must fit 64 bits."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = (vectors.where(finite & F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0))
            .select(F.col(id_col).cast("bigint").alias("id"), whole.alias("v"), F.col(label_col).cast("bigint").alias("label"), is_anchor.alias("a"))
            .groupBy("id").agg(F.min(F.struct("v", "label", "a")).alias("row")).select("id", "row.*"))
    n, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("a")).first()
    n_blocks, n_anchor_blocks = math.ceil(n / CANDIDATE_BLOCK) or 1, math.ceil(n_anchors / ANCHOR_BLOCK) or 1
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    shape = ["id", "v", "label", F.size("v").alias("dim")]
    no_positives = F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("positives")
    anchors = rows.where("a").select(*shape, F.lit(True).alias("is_anchor"), block(n_anchor_blocks).alias("anchors"))
    candidates = rows.select(*shape, F.lit(False).alias("is_anchor"), no_positives, block(n_blocks).alias("block"), every(n_anchor_blocks).alias("anchors"))

    def pairs(anchors: DataFrame) -> DataFrame:
        return candidates.unionByName(anchors.withColumn("block", every(n_blocks))).groupBy("dim", "block", "anchors")

    best = _best(pairs(anchors.withColumn("positives", no_positives)).applyInArrow(lambda g: positives(g, n_positives), _HEAPS), ["anchor_id"], n_positives)
    found = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    heaps = pairs(anchors.join(found, "id")).applyInArrow(lambda g: window_negatives(g, n_negatives, low, high), _HEAPS)
    return _best(heaps, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
