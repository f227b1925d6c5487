"""Tokenizers, quality rules, packing and toxicity on small, odd texts made up for the tests."""

from __future__ import annotations

import base64
import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadcast.llm import byte_bpe, packing, quality, token_counts, toxicity
from roadcast.llm.texts import tokenizer_file

_random = random.Random(3)
TEXTS = [None, "", " ", "a", "it's we're 'll ''s\n\n  two  spaces ", "ab" * 3000, "a" * 20_000, "é" * 300, "日本語 ١٢٣ ½",
         "a\x1cb\x85c\xa0d\u200be", "same text", "same text", "<|endoftext|> and <|startoftext|>", "ΑΣ İ ŉ",
         "".join(_random.choice("abcstrvlmde'' 1!.é\n") for _ in range(5000)),
         " ".join("".join(_random.choice("thering") for _ in range(_random.randrange(1, 12))) for _ in range(4000))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns named like those that the operators add."""
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens int")


def reference_ids(text: str) -> bytes:
    lines = tokenizer_file("byte_bpe_50k.tiktoken").splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = reference_ids.__dict__.setdefault("encoding", tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))
    return np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def test_byte_bpe_equals_the_reference_library_and_decodes(docs):
    got = byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    digests = {r.doc_id: r for r in byte_bpe.round_trip(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect()}
    assert len(got) == len(TEXTS) + 1
    for row in got:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert bytes(row.ids) == reference_ids(text) and row.n_tokens == len(row.ids) // 4
        assert digests[row.doc_id].ids_sha256 == sha256(row.ids).hexdigest()
        assert digests[row.doc_id].decoded_sha256 == sha256(text.encode()).hexdigest() and digests[row.doc_id].lossless


def test_token_counts_of_letters_newer_than_the_tables_of_python():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    capitals = [*range(0xA7CB, 0xA7DD), *range(0x10D50, 0x10D66), *range(0x13460, 0x143FA, 9), 0x1C89, 0x3A3, 0x130]
    texts = [f"{chr(c)}s {chr(c)}{chr(c)}1 a{chr(c)}" for c in capitals]
    expected = [len(library.encode(text, add_special_tokens=False).ids) for text in texts]
    assert token_counts.load(tokenizer_file("word_bpe_49k.json")).count(texts) == expected


def test_token_counts_equal_the_reference_library(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")).collect():
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len(text.encode()), n > 2048)


def test_packing_keeps_every_token_once(docs):
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), length=64).collect()
    found: dict = {}
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == 64 and row.cu_seqlens[-1] == row.n_tokens <= 64 and row.position_resets == row.cu_seqlens[:-1]
        positions = packing.unpack_positions(row.position_resets, row.n_tokens)
        assert (positions[row.position_resets] == 0).all() and positions.max() < 64
        for doc, at, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            found.setdefault(doc, {})[at] = ids[a:b].tobytes()
    assert len({r.row_id for r in rows}) == len(rows)
    joined = {doc: b"".join(parts[at] for at in sorted(parts)) for doc, parts in found.items()}
    assert joined == {i: reference_ids(t) for i, t in [*enumerate(TEXTS), (None, "no id")] if t}


def test_best_fit_takes_the_tightest_row():
    lengths = [6, 5, 4, 3, 2]
    assert [[lengths[i] for i in row] for row in packing.best_fit(lengths, 10)] == [[6, 4], [5, 3, 2]]


def test_quality_counts_and_verdicts(spark):
    prose = " ".join(f"word{i} of text" for i in range(40))
    texts = {1: prose, 2: None, 3: "too short", 4: "again and again " * 40, 5: " ".join(f"w{i}%%%" for i in range(80)),
             6: prose.upper(), 7: "a b\na b\n\n \na b", 8: "x\u00a0y\x1cz"}
    docs = spark.createDataFrame([*texts.items()], "doc_id int, text string").withColumn("kept", F.lit("clash"))
    got = {r.doc_id: r for r in quality.measure_quality(docs).collect()}
    assert {i for i, r in got.items() if r.kept} == {1}
    assert {i for i, r in got.items() if r.base_failed} == {2, 3, 4, 7, 8}
    assert tuple(got[7])[1:6] == (6, 6, 0, 2, 6) and tuple(got[2])[1:6] == (0, 0, 0, 0, 0)
    assert got[5].n_symbols == 240 and got[8].n_words == 1 and got[4].n_repeat_words == 120
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_toxicity_learns_from_positives_only(spark):
    words = [f"{a}{b}" for a in ("lo", "mi", "ra", "tu", "ve") for b in ("nar", "pel", "sio", "dor", "kam")]
    pick = random.Random(5)
    rows = []
    for i in range(1200):
        toxic = i % 6 == 0
        text = [pick.choice(words) for _ in range(40)] + [pick.choice(["grubok", "grubokas", "fleziu"]) for _ in range(3 * toxic)]
        pick.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    rows += [(2000, None, None), (2001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    labels = docs.where("label is not null").select("doc_id", F.col("label").alias("toxic"))
    got = toxicity.score_toxicity(docs, labels).join(labels, "doc_id", "left").collect()
    held_out = [r for r in got if r.held_out and r.toxic is not None]
    assert len(held_out) > 200 and sum(r.predicted == r.toxic for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got) and all(r.predicted == 0 for r in got if r.toxic is None)
    assert toxicity.score_toxicity(docs, labels.where("toxic = 0")).agg(F.max("score")).first()[0] < 0.01


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    for out in (byte_bpe.encode_documents(none, ranks), token_counts.count_tokens(none, tokenizer_file("word_bpe_49k.json")),
                packing.pack_documents(none, ranks), quality.measure_quality(none), quality.keep_good(none),
                toxicity.score_toxicity(none, spark.createDataFrame([], "doc_id bigint, toxic int"))):
        assert out.count() == 0
