"""The dataset manifest against a plain tree over all rows, on rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and the siblings of each on its way there."""
    steps: list[list[tuple[str, str]]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for i in under[at]:
                    steps[i].append(("".join(nodes[j] for j in run if j < at), "".join(nodes[j] for j in run if j > at)))
        nodes, under = [digest(*[nodes[i] for i in run]) for run in runs], [[i for at in run for i in under[at]] for run in runs]
    return nodes[0], steps


@pytest.mark.parametrize("height", [1, 2, 4])
def test_proofs_equal_a_plain_tree(spark, height):
    langs = ["en"] * 130 + ["de"] * 65 + [None] * 9 + ["fr"] + ["é"] * 8 + [f"x{i}" for i in range(7)]
    rows = [(i * 7 % 1009, f"src{i % 3}" if i % 5 else None, lang, i if i % 4 else None, None if i % 11 == 0 else f"Text É {i}") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, lang string, n_chars bigint, text string").withColumn("tree", F.lit("clash"))
    by_lang = {lang: sorted(r for r in rows if r[2] == lang) for lang in set(langs)}
    trees = {lang: climb([leaf(r) for r in members]) for lang, members in by_lang.items()}
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    root, above = climb([trees[lang][0] for lang in order])
    expected = {}
    for lang, members in by_lang.items():
        for r, steps in zip(members, trees[lang][1]):
            steps = steps + above[order.index(lang)]
            expected[r[0]] = (leaf(r), trees[lang][0], root, digest(*[left + right for left, right in steps]))
    recorded = manifest.record(docs, COLUMNS, "lang", "doc_id", height)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    got = {r.doc_id: r for r in manifest.verify(changed, recorded, "doc_id").collect()}
    assert {i: tuple(r)[1:5] for i, r in got.items()} == expected
    same = {r[0] for r in rows if r[0] % 2 or r[4] is None}
    assert {i for i, r in got.items() if r.verified} == same == {i for i, r in got.items() if r.folded_root == root}


def test_rows_without_an_id_repeated_rows_and_unknown_ones(spark):
    rows = [(None, "a"), (None, "b"), (1, "same"), (1, "same"), (1, "other")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("lang", F.lit("en"))
    recorded = manifest.record(docs, ["doc_id", "text"], "lang", "doc_id")
    assert [r.verified for r in manifest.verify(docs, recorded, "doc_id").collect()] == [True] * 5
    new = spark.createDataFrame([(None, "c"), (2, "new")], "doc_id bigint, text string").withColumn("lang", F.lit("en"))
    assert [(r.root, r.verified) for r in manifest.verify(new, recorded, "doc_id").collect()] == [(None, False)] * 2


def test_table_without_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, lang string")
    assert manifest.verify(none, manifest.record(none, ["doc_id"], "lang", "doc_id"), "doc_id").count() == 0


def test_layout_puts_upper_halves_before_lower_subtrees():
    places = manifest.addresses(5)
    assert sorted(p for level in places for p in level) == [*range(manifest.subtree_size(5))]
    assert places[0] == [0] and places[1] == [*range(1, 9)]  # the upper two levels
    lower = manifest.subtree_size(3)  # 64 subtrees of three levels follow
    assert places[2] == [9 + i * lower for i in range(64)]
    assert places[4][:8] == [np.int64(9 + 2 + i) for i in range(8)]
