"""Removing passages of 13 words or more that an earlier document holds, by suffix trees.

A suffix is a document's text from one of its words on. The suffixes of a large corpus do
not fit one tree, so they are split by prefixes of variable length: as few words as make up
some characters, since long words tell more than short ones. Suffixes with equal prefixes
share a group, groups are spread over tasks of a few MB, and each builds its subtree.

Only some suffixes become leaves. Each window of 13 words belongs to the suffix in it whose
prefix has the least fingerprint, about every fifth. A leaf carries the words of its windows, so
that equal windows always meet in one subtree. A node as deep as a window with leaves of several
documents is a repeat; neighbouring ones add up to the maximal repeat.

Documents lie in cells of a few MB, which work in three passes:

1. Each cell names the prefixes it holds; only those that another document has too go on.
2. Cells send the leaves under these prefixes, equal ones once with the smallest document id,
   so that a passage in every document arrives once a cell. Subtrees tell which windows are earlier elsewhere.
3. Each cell removes the words that repeat.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadcast.llm.arrays import ranges

WINDOW = 13
#: A prefix ends with the word that brings it to so many bytes, or after so many words.
PREFIX_BYTES, PREFIX_WORDS = 24, 5
CELL_BYTES = 4_000_000
SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTERS = np.random.default_rng(13).integers(0, 2**64, 256, np.uint64)
_ODD = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_PLACE_BITS = np.uint64(32)
_ASKED = "cell int, bucket int, keys binary, words binary, windows binary, ids binary"
_TOLD = "round int, cell int, bucket int, found binary"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> _PLACE_BITS)) * _ODD[1] + b * _ODD[2]
    return x ^ (x >> np.uint64(29))


def split_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and fingerprint of every word of ``text``, which ends with a separator."""
    edges = np.flatnonzero(np.diff(SEPARATORS[text], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    sizes = ends - starts
    power = np.multiply.accumulate(np.full(int(sizes.max()), _ODD[0]))
    letters = _LETTERS[text[ranges(starts, sizes)]] * power[ranges(np.zeros_like(starts), sizes)]
    return starts, ends, _mix(np.add.reduceat(letters, np.cumsum(sizes) - sizes), sizes.astype(np.uint64))


def prefixes(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprint of the prefix that begins at each word."""
    total, print_ = sizes.copy(), words.copy()
    for n in range(1, min(PREFIX_WORDS, len(words))):
        longer = np.flatnonzero(total[:-n] < PREFIX_BYTES)
        print_[longer] = _mix(print_[longer], words[longer + n])
        total[longer] += sizes[longer + n]
    return print_


def subtree_nodes(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The node that each window beginning ``at`` reaches after 13 words.

    The tree grows from the root: nodes of some depth are split by the nodes that their suffixes
    reach when they start where the depth ends."""
    node, depth = np.unique(words, return_inverse=True)[1], 1
    while depth < WINDOW:
        step = min(depth, WINDOW - depth)
        depth += step
        if depth == WINDOW:
            node = node[at].astype(np.int64) << 32 | node[at + step]
        else:
            node = node[:-step].astype(np.int64) << 32 | node[step:]
        node = np.unique(node, return_inverse=True)[1]
    return node


class Cell:
    """The documents of a cell as one text, with the leaves that stand for their windows."""

    def __init__(self, rows: pa.Table, told: pa.Table | None, buckets: int):
        texts = rows["text"].to_pylist()
        self.text = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        self.doc_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
        self.ids = rows["doc_id"].fill_null(2**63 - 1).to_numpy().astype(np.int64)
        self.number, self.buckets = rows["cell"][0].as_py(), buckets
        self.told: dict[int, list[np.ndarray]] = {1: [], 2: []}
        for row in sorted(told.to_pylist() if told is not None else [], key=lambda r: r["bucket"]):
            self.told[row["round"]].append(np.frombuffer(row["found"], np.bool_))
        self.starts, self.ends, self.words = split_words(self.text)
        self.doc = np.searchsorted(self.doc_starts, self.starts, "right") - 1

    @cached_property
    def leaves(self) -> tuple[np.ndarray, ...]:
        """Prefix, first window, number of windows and document id of each leaf, ordered by prefix."""
        n = len(self.words) - WINDOW + 1
        if n < 1:
            return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
        prefix = prefixes(self.words, self.ends - self.starts)
        least = (prefix >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(prefix), dtype=np.uint64)
        for step in (1, 2, 4, WINDOW - PREFIX_WORDS - 7):  # the least of 9 neighbours
            least = np.minimum(least[:-step], least[step:])
        window = np.flatnonzero(self.doc[:n] == self.doc[WINDOW - 1:])
        suffix = (least[window] & np.uint64(2**32 - 1)).astype(np.int64)
        new = np.ones(len(window), np.bool_)
        new[1:] = (suffix[1:] != suffix[:-1]) | (np.diff(window) > 1)
        begins = np.flatnonzero(new)
        prefix, first, count = prefix[suffix[begins]], window[begins], np.diff(begins, append=len(window))
        order = np.argsort(prefix, kind="stable")
        return prefix[order], first[order], count[order], self.ids[self.doc[first[order]]]

    def _bucket(self, prefix: np.ndarray) -> np.ndarray:
        return ((prefix >> _PLACE_BITS) * np.uint64(self.buckets) >> _PLACE_BITS).astype(np.int64)

    @cached_property
    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the leaves of each prefix begin, and whether they are of several documents."""
        prefix, _, _, ids = self.leaves
        begins = np.flatnonzero(np.diff(prefix, prepend=~prefix[:1]))
        if not len(begins):
            return begins, np.empty(0, np.bool_)
        return begins, np.minimum.reduceat(ids, begins) != np.maximum.reduceat(ids, begins)

    def ask_prefixes(self) -> list[dict]:
        keys = self.leaves[0][self.groups[0]]
        names, begins = np.unique(self._bucket(keys), return_index=True)
        return [{"cell": self.number, "bucket": b, "keys": part.tobytes()}
                for b, part in zip(names.tolist(), np.split(keys, begins[1:]))]

    @cached_property
    def shared(self) -> tuple[np.ndarray, ...]:
        """Leaves whose prefix another document has: their places; the first of equal ones, with the
        least document id; and which of these each equals."""
        prefix, first, count, ids = self.leaves
        begins, several = self.groups
        several = several | np.concatenate([np.empty(0, np.bool_), *self.told[1]])
        known = np.flatnonzero(np.repeat(several, np.diff(begins, append=len(prefix))))
        print_ = count[known].astype(np.uint64)
        for n in range(int(count.max(initial=0)) + WINDOW - 1):
            inside = np.flatnonzero(n < count[known] + WINDOW - 1)
            print_[inside] = _mix(print_[inside], self.words[first[known[inside]] + n])
        order = np.lexsort((ids[known], print_, prefix[known]))
        known, print_ = known[order], print_[order]
        new = np.ones(len(known), np.bool_)
        new[1:] = (print_[1:] != print_[:-1]) | (np.diff(prefix[known]) > 0)
        return known, known[new], np.cumsum(new) - 1

    def ask_leaves(self) -> list[dict]:
        prefix, first, count, ids = self.leaves
        leaf = self.shared[1]
        names, begins = np.unique(self._bucket(prefix[leaf]), return_index=True)
        out = []
        for b, part in zip(names.tolist(), np.split(leaf, begins[1:])):
            start = self.starts[first[part]]
            text = self.text[ranges(start, self.ends[first[part] + count[part] + WINDOW - 2] - start + 1)]
            out.append({"cell": self.number, "bucket": b, "words": text.tobytes(),
                        "windows": count[part].astype(np.uint8).tobytes(), "ids": ids[part].tobytes()})
        return out

    def repeated(self) -> np.ndarray:
        """Whether each word of the cell lies in a window that starts in an earlier document, too."""
        _, first, count, ids = self.leaves
        known, leaf, equal = self.shared
        marks = np.zeros(len(self.words) + 1, np.int64)
        if len(known):
            earlier = np.concatenate(self.told[2])
            begins = np.cumsum(count[leaf]) - count[leaf]
            window = ranges(first[known], count[known])
            found = earlier[ranges(begins[equal], count[known])] | np.repeat(ids[known] > ids[leaf][equal], count[known])
            np.add.at(marks, window[found], 1)
            np.add.at(marks, window[found] + WINDOW, -1)
        return np.cumsum(marks[:-1]) > 0

    def result(self) -> dict[str, list]:
        """Words, removed words and the text that is left of each document."""
        gone, n = self.repeated(), len(self.ids)
        sizes = (self.ends - self.starts + 1)[~gone]  # a word and the separator behind it
        text = self.text[ranges(self.starts[~gone], sizes)]
        text[np.cumsum(sizes) - 1] = 0x20
        text = text.tobytes()
        cuts = np.cumsum([0, *np.bincount(self.doc[~gone], sizes, n).astype(np.int64)]).tolist()
        return {"n_words": np.bincount(self.doc, minlength=n), "n_removed": np.bincount(self.doc[gone], minlength=n),
                "kept": [text[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]}


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of all rows as one, and where to cut it apart again."""
    parts = [np.frombuffer(v.as_buffer(), kind) for v in column]
    return np.concatenate(parts), np.cumsum([len(p) for p in parts])[:-1]


def _tell(round_: int, rows: pa.Table, found: list[np.ndarray]) -> pa.Table:
    return pa.table({"round": pa.array([round_] * len(rows), pa.int32()), "cell": rows["cell"], "bucket": rows["bucket"],
                     "found": pa.array([f.tobytes() for f in found], pa.binary())})


def tell_shared(rows: pa.Table) -> pa.Table:
    """Which of the prefixes that cells sent to a bucket came from several cells."""
    keys, cuts = _joined(rows["keys"], np.uint64)
    _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    return _tell(1, rows, np.split(count[which] > 1, cuts))


def tell_earlier(rows: pa.Table) -> pa.Table:
    """Build the subtree of a bucket: which windows also are in a leaf with a smaller document id."""
    windows, _ = _joined(rows["windows"], np.uint8)
    windows = windows.astype(np.int64)
    ids = np.repeat(_joined(rows["ids"], np.int64)[0], windows)
    _, _, words = split_words(_joined(rows["words"], np.uint8)[0])
    sizes = windows + WINDOW - 1
    node = subtree_nodes(words, ranges(np.cumsum(sizes) - sizes, windows))
    least = np.full(node.max() + 1, 2**63 - 1)
    np.minimum.at(least, node, ids)
    per_row = [int(np.frombuffer(v.as_buffer(), np.uint8).sum(dtype=np.int64)) for v in rows["windows"]]
    return _tell(2, rows, np.split(ids > least[node], np.cumsum(per_row)[:-1]))


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row of ``docs``.

    Words are what stands between ASCII white space, taken unchanged. A word is removed if it lies in
    13 consecutive words of its document that also start in a document with a smaller id; ``kept`` are the
    others, joined by one space. A null text has no words; texts under 13 words lose none. Rows with the
    same id don't count as earlier for one another, and a null id comes after all others. Other columns are ignored."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = size // CELL_BYTES + 1
    cells = docs.select(F.pmod(F.xxhash64(F.col(id_col), F.lit("passages")), F.lit(n)).cast("int").alias("cell"),
                        F.col(id_col).cast("bigint").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text")).repartition("cell")
    asked = pa.schema([("cell", pa.int32()), ("bucket", pa.int32()), *((c, pa.binary()) for c in ("keys", "words", "windows", "ids"))])

    def name_prefixes(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(Cell(rows, None, n).ask_prefixes(), asked)

    def send_leaves(rows: pa.Table, told: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(Cell(rows, told, n).ask_leaves() if len(rows) else [], asked)

    def finish(rows: pa.Table, told: pa.Table) -> pa.Table:
        columns = Cell(rows, told, n).result() if len(rows) else dict.fromkeys(("n_words", "n_removed", "kept"), [])
        types = (pa.int64(), pa.int64(), pa.binary())
        return pa.table({"doc_id": rows["doc_id"], **{c: pa.array(v, t) for (c, v), t in zip(columns.items(), types)}})

    told = cells.groupBy("cell").applyInArrow(name_prefixes, _ASKED).groupBy("bucket").applyInArrow(tell_shared, _TOLD)
    leaves = cells.groupBy("cell").cogroup(told.groupBy("cell")).applyInArrow(send_leaves, _ASKED)
    told = told.union(leaves.groupBy("bucket").applyInArrow(tell_earlier, _TOLD))
    cut = cells.groupBy("cell").cogroup(told.groupBy("cell")).applyInArrow(
        finish, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")
    return cut.withColumn("kept", F.col("kept").cast("string"))


def corpus_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat passages of earlier ones, and a digest of the rest."""
    cut = cut_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
