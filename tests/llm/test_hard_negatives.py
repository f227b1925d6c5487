"""Hard negatives against a plain search, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (130, 67, 65), (40, 200, 33)])
def test_strassen_equals_the_plain_product(shape):
    m, k, n = shape
    pick = np.random.default_rng(1)
    for largest in (300, 2**29):  # the latter only fits in 64 bits
        a, b = pick.integers(-largest, largest, (m, k)), pick.integers(-largest, largest, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def plainly(rows: dict[int, tuple[list[int], int]], anchors: list[int]) -> list[tuple]:
    out = []
    for a in anchors:
        vector, label = rows[a]
        score = {i: sum(x * y for x, y in zip(v, vector)) for i, (v, _) in rows.items() if i != a and len(v) == len(vector)}
        first = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in first if rows[i][1] == label][:5]:
            close = [i for i in first if rows[i][1] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(close, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_negatives_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 12)
    pick = np.random.default_rng(6)
    vectors = (pick.normal(size=(300, 6)) * scale).round(2).tolist()
    vectors[40:70] = [vectors[40]] * 30  # ties
    vectors[200] = [0.0] * 6
    labels = [int(x) for x in pick.integers(0, 4, 300)]
    labels[10] = 77  # no positives
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels))]
    bad = [(1000, None, 1), (1010, [None] + [1.0] * 5, 1), (1020, [float("nan")] * 6, 1), (1030, [float("inf")] * 6, 1), (1040, [], 1),
           (None, [1.0] * 6, 1), (1050, [1.0] * 6, None), (1060, [1.0, 2.0], 1), (1061, [1.0, 2.0], 1), (1062, [0.5, 1.0], 2)]
    docs = spark.createDataFrame(rows + rows[:9] + bad, "vec_id int, embedding array<double>, label int").withColumn("rank", F.lit("clash"))
    whole = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label in rows + bad[-3:]}
    expected = plainly(whole, [i for i in whole if i % 10 == 0])
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(docs, F.col("vec_id") % 10 == 0).collect())) == expected
    assert len(expected) > 500


def test_table_without_rows(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
