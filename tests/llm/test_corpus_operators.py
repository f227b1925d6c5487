"""Near duplicates, repeated passages, mixing, search and url rules against plain versions,
on rows made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadcast.llm import jaccard_join, mixing, suffix_dedup, topk, url_filter


def near_copies() -> list[tuple[int | None, str | None]]:
    pick = random.Random(11)
    words = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    rows: list = [(900, None), (901, ""), (902, "few words"), (903, "few words"), (904, "the " * 400), (905, "the " * 500), (None, "few words")]
    for group in range(12):
        base = words(pick.choice([30, 80, 400]))
        for copy in range(6):
            text = list(base)
            for _ in range(copy):
                text[pick.randrange(len(text))] = words(1)[0]
            rows.append((group * 10 + copy, " ".join(text)))
    return rows


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 3)  # so that groups span tiles
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("class_id", F.lit("clash"))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))} for i, t in rows if i is not None and (t or "").split()}
    links = {i: {j for j in sets if j != i and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j])} for i in sets}
    expected = {}
    for i in sorted(sets):
        if i not in expected:
            todo = [i]
            while todo:
                j = todo.pop()
                if j not in expected:
                    expected[j] = i
                    todo += links[j]
    got = {r.doc_id: r for r in jaccard_join.join_similar(docs).collect()}
    assert len(got) == len(rows)
    assert {i: (r.class_id, r.n_links) for i, r in got.items() if i in sets} == {i: (expected[i], len(links[i])) for i in sets}
    assert (got[900].class_id, got[901].class_id, got[None].class_id) == (900, 901, None)
    kept = jaccard_join.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*expected.values(), 900, 901}  # the row without an id is a copy of 902


def test_repeated_rows_and_copies_without_an_id_are_kept_once(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "another text"), (2, "one text"), (None, "one text"), (None, "only here"), (None, "only here"), (3, None), (3, None)]
    kept = jaccard_join.keep_first(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, "one text"), (1, "another text"), (None, "only here"), (3, None)]))


def test_short_pages_are_found_among_many_that_share_their_passage(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET", 4)
    monkeypatch.setattr(jaccard_join, "SKETCH_TILE", 5)  # so that large buckets span tiles
    pick = random.Random(3)
    words = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))
    rows, pairs = [], {}
    for family in range(0, 6000, 1000):
        passage = words(100)
        rows += [(family + i, f"{passage} {words(100)}") for i in range(2, 300)]
        rows += [(family + i, f"{passage} {words(10)}") for i in range(2)]  # 96 of 116 shingles are shared
        pairs |= {family: family, family + 1: family}
    got = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: pairs.get(i, i) for i, _ in rows}


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CELL_BYTES", 5_000)
    pick = random.Random(2)
    noise = lambda n: "".join(pick.choice("abcdefgh é") for _ in range(n))
    passage, long_ = noise(90), noise(3000)
    texts = [noise(200) + passage + noise(50), passage, passage[:49], passage[20:70], noise(30) + passage[5:60] + noise(40), None, "",
             long_, long_[:1500] + "X" + long_[1500:], long_, "ab" * 200, "ab" * 150 + noise(20), noise(60) + passage * 3]
    rows = [*enumerate(texts), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("spans", F.lit("clash"))
    raw = [(i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, int] = {}
    for i, t in sorted(raw):
        for p in range(len(t) - 49):
            first.setdefault(t[p:p + 50], i)
    expected = []
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = True
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0, append=0)).reshape(-1, 2)
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        expected.append((i, [tuple(e) for e in edges.tolist()], sha256(kept).hexdigest()))
    got = [(r.doc_id, [tuple(s) for s in r.spans], sha256(r.kept).hexdigest()) for r in suffix_dedup.mark_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)
    cut = suffix_dedup.remove_repeats(docs)
    assert cut.columns == docs.columns
    left = {i for (i, _, digest), (_, t) in zip(expected, raw) if not t or digest != sha256(b"").hexdigest()}
    assert {r.doc_id for r in cut.collect()} == left and 0 in left and 9 not in left


def test_mix_stays_within_a_block_of_the_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_TASK", 50)
    rows = [(i, "big" if i < 700 else "small" if i < 900 else None) for i in range(1000)] + [(5, "big")]
    docs = spark.createDataFrame(rows, "doc_id int, source string").withColumn("position", F.lit("clash"))
    got = mixing.mix(docs, {"big": 3, "small": 2}, block_rows=4).orderBy("position").collect()
    assert len({r.position for r in got}) == len(got) == len(rows)
    assert sorted((r.doc_id, r.source or "") for r in got) == sorted((i, s or "") for i, s in rows)
    shares = {"big": 3 / 6, "small": 2 / 6, None: 1 / 6}
    for n in range(4, 540, 4):  # until the first source runs out
        for source, share in shares.items():
            assert abs(sum(r.source == source for r in got[:n]) - share * n) < 4
    assert mixing.mix(docs.limit(0), {}).count() == 0


def test_pipeline_result_keeps_the_order_of_the_mix(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 50 * 20 + 1), f"src{i % 3}") for i in range(600)], "doc_id bigint, text string, source string")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    monkeypatch.setattr(type(spark.read), "parquet", lambda self, path, read=type(spark.read).parquet: docs if path == "made up/documents.parquet" else read(self, path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the mix has several files
    try:
        got = corpus_pipeline.run(spark, "made up").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = mixing.mix(docs, mixing.CORPUS_WEIGHTS).orderBy("position").collect()
    assert [(r.doc_id, r.position) for r in got] == [(r.doc_id, r.position) for r in expected]


def test_one_period_keeps_every_deadline():
    weights = {"a": 5, "b": 3, "c": 3, "d": 1}
    order = mixing.one_period(weights)
    for t in range(len(order) + 1):
        for source, w in weights.items():
            assert abs(order[:t].count(source) - t * w / len(order)) < 1


def slot_by_slot(blocks: dict[str, int], weights: dict[str, int]) -> list[tuple[str, int]]:
    """The schedule worked out one slot at a time; it starts anew when a source's turn comes that has run out."""
    out, used = [], dict.fromkeys(blocks, 0)
    while left := {s: weights[s] for s in blocks if used[s] < blocks[s]}:
        total, done, slot = sum(left.values()), dict.fromkeys(left, 0), 0
        while True:
            released = [s for s, w in left.items() if done[s] * total // w <= slot]
            source = min(released, key=lambda s: (-(-(done[s] + 1) * total // left[s]), s))
            if used[source] == blocks[source]:
                break
            out.append((source, used[source]))
            done[source] += 1
            used[source] += 1
            slot += 1
    return out


def scheduled(plan: dict[str, list[dict]], blocks: dict[str, int]) -> list[tuple[str, int]]:
    slots = {}
    for source, stretches in plan.items():
        for block in range(blocks[source]):
            stretch = [p for p in stretches if p["first"] <= block][-1]
            rounds, at = divmod(block - stretch["first"], len(stretch["slots"]))
            slots[stretch["slot"] + rounds * stretch["period"] + stretch["slots"][at]] = (source, block)
    assert sorted(slots) == [*range(sum(blocks.values()))]
    return [slots[i] for i in sorted(slots)]


def test_schedule_equals_one_worked_out_slot_by_slot():
    pick = random.Random(9)
    for _ in range(200):
        sources = [f"s{i}" for i in range(pick.randrange(1, 9))]
        blocks = {s: pick.randrange(0, 40) for s in sources}
        weights = {s: pick.choice([1, 1, 2, 3, 6, 10, 50]) for s in sources}
        assert scheduled(mixing.phases(blocks, weights), blocks) == slot_by_slot(blocks, weights)


def test_many_sources_and_large_weights_are_scheduled():
    pick = random.Random(10)
    blocks = {f"site{i}": int(pick.paretovariate(1)) for i in range(10_000)}  # as sites differ in size
    plan = mixing.phases(blocks, dict.fromkeys(blocks, 1))
    assert sum(map(len, plan.values())) < 500_000
    assert mixing.whole_weights({"a": 500_000, "b": 500_000}, ["a", "b"], 1) == {"a": 1, "b": 1}


def test_fractional_weights_are_exact():
    whole = lambda *weights: [*mixing.whole_weights(dict(zip("abc", weights)), [*"abc"[:len(weights)]], 1).values()]
    assert whole(0.7, 0.2, 0.1) == [7, 2, 1]
    assert whole(1, 0.0001) == [10_000, 1]
    assert whole(4, 3, 2) == [4, 3, 2]
    with pytest.raises(ValueError, match="fewer digits"):
        whole(1 / 3, 0.5)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_top_k_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 60)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    pick = np.random.default_rng(4)
    vectors = (pick.normal(size=(300, 6)) * scale).round(2).tolist()
    vectors[40:60] = [vectors[40]] * 20  # ties
    bad = [(1000, None), (1001, [None] + [1.0] * 5), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, []), (None, [1.0] * 6)]
    docs = spark.createDataFrame([*enumerate(vectors), (7, vectors[7]), *bad], "vec_id bigint, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(np.int64).astype(object)  # sums beyond the exact range of floats
    expected = []
    for q in range(0, 300, 10):
        score = whole @ whole[q]
        best = [i for i in sorted(range(300), key=lambda i: (-score[i], i)) if i != q][:5]
        expected += [(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, topk.top_k(docs, F.col("vec_id") % 10 == 0).collect())) == expected
    assert topk.top_k(docs.limit(0), F.lit(True)).count() == 0


def test_top_k_stops_reading_early_on_vectors_of_equal_length():
    pick = np.random.default_rng(8)
    vectors = pick.normal(size=(4000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    own, lists = np.eye(4000, 30, dtype=bool), topk.SortedLists(vectors)
    found = {q: (set(rows.tolist()), depth) for q, rows, depth in lists.finalists(vectors[:30], own, 5)}
    assert len(found) == 30 and max(depth for _, depth in found.values()) <= 0.8
    for q, (finalists, _) in found.items():
        score = vectors @ vectors[q]
        score[q] = -np.inf
        assert set(np.flatnonzero(score >= np.sort(score)[-5]).tolist()) <= finalists
        least, most = lists.bounds(2000, vectors[q:q + 1])
        assert (np.delete(least[:, 0] <= score, q)).all() and (most[:, 0] >= score).all()


def test_url_rules(spark):
    urls = {1: "http://Example.COM/en/x?q=1", 2: "https://www.example.com/en/", 3: "http://a.net/fr/1#y", 4: "http://a.net/de/", 5: None,
            6: "no scheme/", 7: "http://example.com", 8: "http://notexample.com/en/", 9: "x://y://com/", 10: "http://m.free-bets.example.org/z",
            11: "http://free-bets.example.com/de/", 12: "http://a.net/fr/1#y", 13: "http://com\n/en/?"}
    pages = spark.createDataFrame([*urls.items()], "page_id int, url string").withColumn("rule", F.lit("clash"))
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(
        pages, spark.sql(url_filter.HOST_RULES), spark.sql(url_filter.UNWANTED_HOSTS)).collect()}
    assert got == {
        1: ("example.com", "/en/x", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("a.net", "/fr/1", "net/fr/", "block"), 4: ("a.net", "/de/", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("example.com", "", None, "allow"), 8: ("notexample.com", "/en/", "com/", "allow"), 9: ("y:", "//com/", None, "allow"),
        10: ("m.free-bets.example.org", "/z", None, "block"), 11: ("free-bets.example.com", "/de/", "com/", "allow"),
        12: ("a.net", "/fr/1", "net/fr/", "block"), 13: ("com\n", "/en/", None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), spark.sql(url_filter.HOST_RULES)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, spark.sql(url_filter.HOST_RULES).limit(0)).collect()} == {"allow"}


def test_pages_are_judged_by_a_given_list(spark, tmp_path):
    spark.createDataFrame([(1, "http://a.bad.test/x"), (2, "http://good.test/")], "page_id int, url string").write.parquet(f"{tmp_path}/pages.parquet")
    listed = spark.createDataFrame([("bad.test", "/")], "host string, path string")
    assert {r.page_id: r.verdict for r in url_filter.page_verdicts(spark, str(tmp_path), listed).collect()} == {1: "block", 2: "allow"}


def test_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard_join.join_similar(none).count() == suffix_dedup.mark_repeats(none).count() == suffix_dedup.remove_repeats(none).count() == 0
