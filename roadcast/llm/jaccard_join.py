"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The chosen-path join finds who may belong together. A set is split off to the bucket of one
of its tokens, chosen by a random order that all sets share, so that similar sets choose the same
token as often as they are similar. Buckets that are still large are split again on another
token; small ones are compared in full, and so are those that stay large after the last split, in
tiles. Each run chooses other tokens, and runs repeat until a pair at the threshold is missed less
often than the target recall allows; every further split asks for more runs.

Sets with equal shingles are joined as one, so copies cost nothing. Buckets compare sketches and
only name groups; then every pair of a group is checked on the whole shingle sets, in tiles
of bounded size, which gives exact links.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadcast.llm.texts import map_texts
from roadcast.storage import checkpoint

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999
#: Tokens in a sketch, one for every split of every run. Sketches estimate similarity to about 0.05; the margin is four times that.
SKETCH, MARGIN = 76, 0.2
#: Sets up to which a bucket is not split again; how often larger ones are split, and how often in the runs that all sets take part in.
BUCKET, SPLITS, USUAL_SPLITS = 256, 4, 2
#: Sets on either side of a tile, where whole sets and where sketches are compared.
TILE, SKETCH_TILE = 256, 2048
MEMORY = 200_000
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, SKETCH, dtype=np.uint32)
_word_prints: dict[str, int] = {}


def shingles(text: str) -> np.ndarray:
    """Distinct fingerprints of every run of five words; a shorter text is one shingle, an empty one has none."""
    words = text.split()
    if len(_word_prints) > MEMORY:
        _word_prints.clear()
    for word in set(words).difference(_word_prints):
        _word_prints[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
    prints = np.fromiter(map(_word_prints.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1) if words else 0
    out = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + prints[i:i + n]
    return np.unique(out ^ (out >> np.uint64(32)))


def sketch(tokens: np.ndarray) -> np.ndarray:
    """For each of the shared random orders, the first token of the set, as 32 bits."""
    x = (tokens * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    first = np.full(SKETCH, 2**32 - 1, np.uint32)
    for at in range(0, len(x), 2048):
        first = np.minimum(first, (x[at:at + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    return first


def n_runs(splits: int, recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has met with the given probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - SIMILARITY**splits))


def groups_of(similar: np.ndarray) -> np.ndarray:
    """The connected group of each row of a symmetric matrix, named by its first row."""
    group = np.arange(len(similar))
    while True:
        least = np.where(similar, group, len(group)).min(axis=1, initial=len(group))
        least = np.minimum(group, least)
        least = least[least]
        if (least == group).all():
            return group
        group = least


def groups_by_sketch(sketches: np.ndarray) -> np.ndarray:
    """The connected group of each sketch, named by its first row, where links join sketches that look similar.

    Rows that a group has reached are not compared with each other again, so that many near copies take few steps."""
    group, left = np.arange(len(sketches)), np.arange(len(sketches))
    while len(left):
        first, left = left[0], left[1:]
        reached, rest = [first], sketches[left]
        while reached and len(left):
            near = np.count_nonzero(rest == sketches[reached.pop()], axis=1) >= (SIMILARITY - MARGIN) * SKETCH
            if near.any():
                group[left[near]] = first
                reached += left[near].tolist()
                left, rest = left[~near], rest[~near]
    return group


def each_group(names: np.ndarray) -> list[np.ndarray]:
    """The row numbers of every group of equal names."""
    order = np.argsort(names, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(names[order])) + 1) if len(order) else []


def compare_buckets(rows: pa.Table) -> pa.Table:
    """Link each set of a bucket to the first one of those that it may belong to by its sketch."""
    ids = rows["id"].to_numpy()
    sketches = np.stack([np.frombuffer(s.as_buffer(), np.uint32) for s in rows["sketch"]])
    found: list[tuple[np.ndarray, np.ndarray]] = [(ids[:0], ids[:0])]
    for bucket in each_group(rows["bucket"].to_numpy()):
        bucket = bucket[np.argsort(ids[bucket])]
        first = bucket[groups_by_sketch(sketches[bucket])]
        found.append((ids[bucket[first != bucket]], ids[first[first != bucket]]))
    return pa.table({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])})


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of tokens that each pair of sets shares."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[token]
    owner, token = owner[keep], number[token[keep]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), 4096):
        i, j = np.searchsorted(token, (at, at + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[i:j], token[i:j] - at] = 1
        out += has @ has.T
    return out


def check_tiles(rows: pa.Table) -> pa.Table:
    """Exact links between the two blocks of every tile: per set, the number of similar texts and
    documents, and the first set of its connected group."""
    ids, side, copies = (rows[c].to_numpy() for c in ("id", "block", "copies"))
    sets = [np.frombuffer(t.as_buffer(), np.uint64) for t in rows["tokens"]]
    out: list[list[np.ndarray]] = [[ids[:0]] * 4]
    for tile in each_group(rows["tile"].to_numpy()):
        tile = tile[np.argsort(ids[tile])]
        shared = overlaps([sets[i] for i in tile]).astype(np.int64)
        sizes = np.array([len(sets[i]) for i in tile])
        similar = 100 * shared >= round(100 * SIMILARITY) * (sizes[:, None] + sizes - shared)
        np.fill_diagonal(similar, False)
        if len(np.unique(side[tile])) > 1:  # pairs within a block belong to the block's own tile
            similar &= side[tile][:, None] != side[tile]
        out.append([ids[tile], similar.sum(axis=1), similar @ copies[tile], ids[tile[groups_of(similar)]]])
    return pa.table(dict(zip(("id", "texts", "documents", "first"), map(np.concatenate, zip(*out)))))


def components(edges: DataFrame) -> DataFrame:
    """The connected component of every node of ``edges`` (``a``, ``b``): node ``a``, smallest member ``b``.

    Nodes link to the smallest neighbour of their neighbours until nothing changes."""
    last = None
    edges = edges.select("a", "b")
    while True:
        both = edges.union(edges.select("b", "a")).where("a != b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        far = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                             F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = checkpoint(near.select("e.*").where("a != b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            return edges
        last = state


def may_belong(sets: DataFrame, batches: int) -> DataFrame:
    """Links ``a, b`` between sets (``id``, ``sketch``) that share buckets and look similar.

    A pair meets in a run if it shares the tokens of all splits that its bucket goes through. The usual runs are
    enough for pairs that two splits at most bring to a small bucket; sets that any run splits further take part
    in as many more as the deepest bucket needs. Either kind of pair may be missed in half of the allowed cases."""
    half = (1 + RECALL) / 2
    usual, most = n_runs(USUAL_SPLITS, half), n_runs(SPLITS, half)
    buckets, deep = split_buckets(sets, range(usual), most)
    if deep is not None:
        buckets += split_buckets(sets.join(deep.select("id").distinct(), "id", "left_semi"), range(usual, most), most)[0]
    if not buckets:
        return sets.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    rows = reduce(DataFrame.union, buckets).join(sets.select("id", "sketch"), "id")
    return in_batches(rows, "bucket", batches).applyInArrow(compare_buckets, "a bigint, b bigint")


def split_buckets(sets: DataFrame, runs: range, most: int) -> tuple[list[DataFrame], DataFrame | None]:
    """Tables of ``id`` and ``bucket`` to compare in full, and the sets split more often than usual, if any.

    Each run splits by the sketch tokens of its own, of ``most`` runs in all. A bucket that is large after the
    last split becomes tiles, one for every two blocks of its sets, so that each pair still meets."""
    token = lambda i: F.substring("sketch", F.lit(4 * (i % SKETCH) + 1), F.lit(4))
    paths = [F.array(*[F.xxhash64(F.lit(run), *[token(run + most * level) for level in range(depth)]) for run in runs])
             for depth in range(1, SPLITS + 1)]
    left = sets.select("id", F.explode(F.arrays_zip(*[p.alias(f"p{i}") for i, p in enumerate(paths)])).alias("path"))
    left = left.select("id", "path.*")
    buckets, deep = [], None
    for depth in range(SPLITS):
        path = f"p{depth}"
        together = checkpoint(left.join(left.groupBy(path).count().where("count > 1"), path))
        if not together.take(1):
            break
        if depth == USUAL_SPLITS:
            deep = together
        buckets.append(together.where(F.col("count") <= BUCKET).select("id", F.col(path).alias("bucket")))
        left = together.where(F.col("count") > BUCKET).drop("count")
        if depth == SPLITS - 1:
            blocks = F.ceil(F.col("count") / SKETCH_TILE).cast("int")
            large = together.where(F.col("count") > BUCKET).select("id", path, blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
            # a block meets each other one in a tile of both, and itself in any of them
            other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
                F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: o != F.col("block")))
            large = large.withColumn("other", F.explode(other))
            buckets.append(large.select("id", F.xxhash64(path, F.least("block", "other"), F.greatest("block", "other")).alias("bucket")))
    return buckets, deep


def in_batches(rows: DataFrame, name: str, batches: int):
    """Whole groups of equal ``name``, many small ones to a call."""
    return rows.groupBy(F.pmod(F.xxhash64(name), F.lit(batches)).alias("batch"))


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``n_linked_texts`` of every document.

    Two documents are linked if their shingle sets have a similarity of 0.8 or more. ``class_id`` is the
    smallest id among all that links connect; ``n_links`` counts a document's linked documents and
    ``n_linked_texts`` the different shingle sets among them, without its own. Null and empty texts have no links and are their
    own class, as is a null id. Repeated rows count as copies of each other."""
    def measure(texts: list[str]) -> dict[str, list]:
        sets = [shingles(t) for t in texts]
        return {"copy_of": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "sketch": [sketch(s).tobytes() if len(s) else None for s in sets]}
    measured = checkpoint(map_texts(docs.withColumn(id_col, F.col(id_col).cast("bigint")), measure, "copy_of binary, sketch binary", id_col, text_col))
    sets = (measured.where("copy_of is not null and doc_id is not null").groupBy("copy_of")
            .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("sketch").alias("sketch")))
    batches = measured.count() // 1000 + 8
    groups = components(checkpoint(may_belong(sets, batches)))
    groups = groups.union(groups.select("b", "b").distinct()).toDF("id", "group")
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("blocks"))
    members = groups.join(sizes, "group").join(sets.select("id", "copies"), "id")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).join(members.select("id"), "id")
    tokens = map_texts(texts, lambda t: {"tokens": [shingles(x).tobytes() for x in t]}, "tokens binary", "id")
    tokens = tokens.groupBy(F.col("doc_id").alias("id")).agg(F.max("tokens").alias("tokens"))  # repeated rows
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = members.join(tokens, "id").withColumn("other", other)
    tiles = tiles.withColumn("tile", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")))
    checked = checkpoint(in_batches(tiles.select("id", "block", "copies", "tokens", "tile"), "tile", batches).applyInArrow(
        check_tiles, "id bigint, texts bigint, documents bigint, first bigint"))

    links = checked.groupBy("id").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    classes = components(checked.select(F.col("id").alias("a"), F.col("first").alias("b"))).toDF("id", "class_id")
    known = sets.join(links, "id", "left").join(classes, "id", "left").select(
        "copy_of", F.coalesce("class_id", "id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("documents", F.lit(0))).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_linked_texts"))
    none = F.lit(0).cast("bigint")
    return measured.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("copy_of")).alias("copy_of")).join(known, "copy_of", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", none).alias("n_links"),
        F.coalesce("n_linked_texts", none).alias("n_linked_texts"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates, the one with the smallest id.

    Rows without an id come after all others; for the comparison, each gets a large id made from its text.
    Of rows that share both id and text, one stays."""
    key = max(docs.columns, key=len) + "_key"  # longer than any other name, so that it cannot clash
    made = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64(F.col(text_col)), 2)
    rows = docs.withColumn(key, F.coalesce(F.col(id_col).cast("bigint"), made))
    later = join_similar(rows, key, text_col).where("class_id <> doc_id").select(F.col("doc_id").alias(key))
    same = Window.partitionBy(key, text_col).orderBy(key)
    kept = rows.join(later, key, "left_anti").withColumn(f"{key}_n", F.row_number().over(same))
    return kept.where(F.col(f"{key}_n") == 1).select(*docs.columns)


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class and the number of links of every document."""
    return join_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"))
