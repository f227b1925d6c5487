"""Repeated passages of words against a plain version, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from roadcast.llm import repeated_words

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def plainly(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Every window of every document compared with all others by a dictionary."""
    docs = [(2**63 - 1 if i is None else i, WORDS(t or "")) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, words in docs:
        for p in range(len(words) - 12):
            key = tuple(words[p:p + 13])
            first[key] = min(i, first.get(key, i))
    out = []
    for (row_id, _), (i, words) in zip(rows, docs):
        gone = {q for p in range(len(words) - 12) if first[tuple(words[p:p + 13])] < i for q in range(p, p + 13)}
        out.append((row_id, len(words), len(gone), " ".join(w for q, w in enumerate(words) if q not in gone)))
    return sorted(out, key=str)


def odd_texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(8)
    words = lambda n: [pick.choice(["the", "of", "été", "a", f"word{pick.randrange(400)}", " x", "longer-than-any-prefix-needs-to-be"]) for _ in range(n)]
    passages = [words(n) for n in (12, 13, 14, 40, 200)]
    rows: list = [(1000, None), (1001, ""), (1002, " \n\t "), (1003, "x" * 50_000), (1004, "again " * 300), (1005, "again " * 12),
                  (None, " ".join(passages[3])), (None, " ".join(passages[3])), (1006, "x" * 50_000 + " " + " ".join(passages[4]))]
    for i in range(150):
        parts = [w for _ in range(pick.randrange(4)) for w in (*words(pick.randrange(30)), *pick.choice(passages)[pick.randrange(3):])]
        parts[:1] = [" " * (i % 2) + w for w in parts[:1]]
        rows.append((i, "".join(w + pick.choice([" ", "\n", "  ", "\t"]) for w in parts)))
    return rows + [(5, rows[14][1]), rows[30], rows[30]]


@pytest.mark.parametrize("cell_bytes", [3_000, 4_000_000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, cell_bytes):
    monkeypatch.setattr(repeated_words, "CELL_BYTES", cell_bytes)
    rows = odd_texts()
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("kept", F.lit("clash")).withColumn("cell", F.lit(1))
    got = sorted((tuple(r) for r in repeated_words.cut_repeated_passages(docs).collect()), key=str)
    expected = plainly(rows)
    assert got == expected and sum(r[2] > 0 for r in got) > 50


def test_corpus_without_rows_or_words(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_words.cut_repeated_passages(none).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "two words")], "doc_id bigint, text string")
    assert sorted(map(tuple, repeated_words.cut_repeated_passages(blank).collect())) == [(1, 0, 0, ""), (2, 2, 0, "two words")]
