"""Finding passages that also stand in an earlier document, byte by byte.

A byte repeats if a string of 50 bytes around it also starts in a document with a
smaller id. Documents lie in cells of a few MB. Within a cell, equal strings are found by
suffix sorting with bucket pointers: suffixes are first bucketed by their 8 bytes, then
refined by sorting on the buckets that hold the suffixes 8, 16 and 18 bytes later, each
round reusing the buckets of the round before. Sorting the suffixes of the whole corpus
together would move many times its size, so cells tell each other only what may repeat:

1. *Anchors*: of the 32-byte strings in every 50-byte window, the one with the least
   fingerprint. Windows with equal text have equal anchors, so a window can only repeat if
   its anchor is known from elsewhere.
2. *Surroundings*: everything that windows around such an anchor can cover, as one
   fingerprint. Most repeats are settled by it.
3. *Windows* whose surroundings differ although the anchor is known: the suffixes to sort.

In each exchange, a cell sends distinct fingerprints with the smallest document id, so that
a passage in every document arrives once a cell; fingerprints are spread evenly over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

LENGTH, ANCHOR = 50, 32
REACH = LENGTH - ANCHOR
#: Text of one cell, and text whose fingerprints are worked out at once.
CELL_BYTES, BLOCK_BYTES = 4_000_000, 200_000
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA24BAED4963EE407, 0x9FB21C651E98DF25)]
_REQUEST = "round int, cell int, bucket int, keys binary, more binary, ids binary"
_ANSWER = "round int, cell int, bucket int, earlier binary, several binary"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _MIX[1] + (b ^ (b >> np.uint64(31))) * _MIX[2]
    x ^= x >> np.uint64(29)
    return x


def _slide(x: np.ndarray, width: int, least_or_most: np.ufunc) -> np.ndarray:
    """The least or most of every ``width`` neighbours."""
    n = 1
    while 2 * n <= width:
        x, n = least_or_most(x[:-n], x[n:]), 2 * n
    rest = width - n
    return least_or_most(x[:-rest], x[rest:]) if rest else x


def _distinct(x: np.ndarray) -> np.ndarray:
    """The values of ``x`` once each, sorted."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def refine(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Split buckets by the bucket of a later offset; new buckets are numbered in sorted order."""
    return np.unique(bucket.astype(np.int64) << 32 | later, return_inverse=True)[1]


def sort_suffixes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bucket of each suffix beginning ``at`` (sorted, distinct), equal for equal first 50 bytes."""
    levels = [at]
    for offset in (REACH, 16, 8):  # whose buckets the next finer level looks up
        levels.append(_distinct(np.concatenate([levels[-1], levels[-1] + offset])))
    first = levels.pop()
    grams = np.lib.stride_tricks.sliding_window_view(text, 8)[first]
    bucket = np.unique(np.ascontiguousarray(grams).view(">u8").ravel(), return_inverse=True)[1]
    known = first
    for offset in (8, 16, REACH):
        wanted = levels.pop()
        bucket = refine(bucket[np.searchsorted(known, wanted)], bucket[np.searchsorted(known, wanted + offset)])
        known = wanted
    return bucket


class Cell:
    """The documents of a cell, and what other cells have answered so far."""

    def __init__(self, rows: pa.Table, answers: pa.Table | None, buckets: int):
        texts = rows["text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = texts.buffers()[2]
        self.text = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and offsets[-1] > offsets[0] else np.empty(0, np.uint8)
        self.starts, self.ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        self.ids = rows["doc_id"].fill_null(2**63 - 1).to_numpy().astype(np.int64)
        self.number = rows["cell"][0].as_py()
        self.buckets = buckets
        self.answers: dict[int, list[np.ndarray]] = {}
        for row in sorted(answers.to_pylist() if answers is not None else [], key=lambda r: (r["round"], r["bucket"])):
            for part, name in enumerate(("earlier", "several")):
                self.answers.setdefault(2 * row["round"] + part, []).append(np.frombuffer(row[name], np.bool_))

    def answer(self, round_: int, part: int = 0) -> np.ndarray:
        return np.concatenate(self.answers.get(2 * round_ + part, [np.empty(0, np.bool_)]))

    @cached_property
    def anchors(self) -> tuple[np.ndarray, ...]:
        """Place, fingerprint, fingerprint of the surroundings, first and last window, and document of each anchor."""
        window = np.zeros(len(self.text) + 1, np.int32)  # whether 50 bytes of one document begin here
        long_ = self.ends - self.starts >= LENGTH
        np.add.at(window, self.starts[long_], 1)
        np.add.at(window, self.ends[long_] - LENGTH + 1, -1)
        window = np.cumsum(window[:-1], dtype=np.int32) > 0
        parts = [self._anchors(at, window) for at in range(0, len(self.text), BLOCK_BYTES)]
        return tuple(np.concatenate(p) if parts else np.empty(0, np.int64) for p in (zip(*parts) if parts else [()] * 6))

    def _anchors(self, at: int, window: np.ndarray) -> tuple[np.ndarray, ...]:
        low, high = max(0, at - 2 * LENGTH), min(len(self.text), at + BLOCK_BYTES + 2 * LENGTH)
        none = tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64))
        if high - low < LENGTH:
            return none
        print_ = (self.text[low:high].astype(np.uint64) + _MIX[3]) * _MIX[0]
        for n in (1, 2, 4, 8, 16):
            print_ = _mix(print_[:-n], print_[n:])
        least = _slide(print_, REACH + 1, np.minimum)
        least[~window[low:low + len(least)]] = 0
        edge = np.zeros(REACH, np.uint64)
        is_anchor = _slide(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == print_
        place = np.flatnonzero(is_anchor)
        place = place[(place + low >= at) & (place + low < at + BLOCK_BYTES)]
        if not len(place):
            return none
        doc = np.searchsorted(self.starts, place + low, "right") - 1
        first = np.maximum(place - REACH, self.starts[doc] - low)
        last = np.minimum(place, self.ends[doc] - low - LENGTH)
        whole = _mix(_mix(print_[first], print_[first + REACH]), _mix(print_[last], print_[last + REACH]))
        whole = _mix(whole, ((place - first) * 64 + (place - last)).astype(np.uint64))
        return place + low, print_[place], whole, first + low, last + low, doc

    def request(self, round_: int, keys: np.ndarray, more: np.ndarray | None = None,
                ids: np.ndarray | None = None) -> list[dict]:
        """Sorted fingerprints as one row per bucket, their upper bits naming the bucket."""
        bucket = (keys >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        names, begins = np.unique(bucket, return_index=True)
        ends = [*begins[1:], len(keys)]
        keys = keys if round_ == 3 else keys.astype(np.uint32)  # an anchor is only a hint; half its bits will do
        return [{"round": round_, "cell": self.number, "bucket": int(b), "keys": keys[i:j].tobytes(),
                 "more": more[i:j].tobytes() if more is not None else None, "ids": ids[i:j].tobytes() if ids is not None else None}
                for b, i, j in zip(names, begins, ends)]

    def ask_anchors(self) -> list[dict]:
        return self.request(1, _distinct(self.anchors[1]))

    @cached_property
    def known(self) -> tuple[np.ndarray, ...]:
        """Anchors that also stand in another document, by fingerprint and surroundings; groups of equal ones."""
        _, anchor, whole, _, _, doc = self.anchors
        order = np.argsort(anchor)
        begins = np.flatnonzero(np.diff(anchor[order], prepend=~anchor[order[:1]]))
        if not len(begins):
            return begins, begins, begins
        ids = self.ids[doc[order]]
        elsewhere = self.answer(1) | (np.minimum.reduceat(ids, begins) != np.maximum.reduceat(ids, begins))
        keep = order[np.repeat(elsewhere, np.diff(begins, append=len(order)))]
        keep = keep[np.lexsort((whole[keep], anchor[keep]))]
        anchor, whole = anchor[keep], whole[keep]
        new = np.ones(len(keep), np.bool_)
        new[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
        return keep, np.flatnonzero(new), np.cumsum(new) - 1

    @staticmethod
    def _least(group: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The least id in each group."""
        order = np.argsort(group, kind="stable")
        begins = np.flatnonzero(np.diff(group[order], prepend=-1))
        return np.minimum.reduceat(ids[order], begins)

    def ask_surroundings(self) -> list[dict]:
        keep, begins, group = self.known
        _, anchor, whole, _, _, doc = self.anchors
        if not len(keep):
            return []
        return self.request(2, anchor[keep][begins], whole[keep][begins], np.minimum.reduceat(self.ids[doc[keep]], begins))

    @cached_property
    def settled(self) -> tuple[np.ndarray, np.ndarray]:
        """Windows that repeat by their surroundings, as marks; places of windows still to compare."""
        keep, begins, group = self.known
        _, _, _, first, last, doc = self.anchors
        repeats = np.zeros(len(self.text) + 1, np.int32)
        open_ = np.zeros(len(self.text) + 1, np.int32)
        if len(keep):
            ids = self.ids[doc[keep]]
            earlier = self.answer(2)[group] | (ids > np.minimum.reduceat(ids, begins)[group])
            for marks, which in ((repeats, earlier), (open_, ~earlier & self.answer(2, 1)[group])):
                np.add.at(marks, first[keep[which]], 1)
                np.add.at(marks, last[keep[which]] + 1, -1)
        repeats = np.cumsum(repeats[:-1], dtype=np.int32) > 0
        return repeats, np.flatnonzero((np.cumsum(open_[:-1], dtype=np.int32) > 0) & ~repeats)

    @cached_property
    def compared(self) -> tuple[np.ndarray, ...]:
        """The windows to compare: fingerprint and least id of each distinct one, and which one each place has."""
        at = self.settled[1]
        if not len(at):
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        bucket = sort_suffixes(self.text, at)
        ids = self.ids[np.searchsorted(self.starts, at, "right") - 1]
        least = self._least(bucket, ids)
        place = np.empty(len(least), np.int64)
        place[bucket] = at
        print_ = np.zeros(len(place), np.uint64)
        for i in range(0, len(place), 100_000):
            rows = np.lib.stride_tricks.sliding_window_view(self.text, LENGTH)[place[i:i + 100_000]]
            words = np.zeros((len(rows), 56), np.uint8)
            words[:, :LENGTH] = rows
            for word in np.ascontiguousarray(words.view("<u8").T).astype(np.uint64):
                print_[i:i + 100_000] = _mix(print_[i:i + 100_000] + _MIX[3], word * _MIX[0])
        return print_, least, bucket, ids

    def ask_windows(self) -> list[dict]:
        print_, least, _, _ = self.compared
        order = np.argsort(print_, kind="stable")
        return self.request(3, print_[order], ids=least[order]) if len(order) else []

    def spans(self) -> list[list[dict]]:
        """The repeated byte ranges of each document."""
        repeats = self.settled[0].copy()
        print_, least, bucket, ids = self.compared
        if len(print_):
            earlier = np.empty(len(print_), np.bool_)
            earlier[np.argsort(print_, kind="stable")] = self.answer(3)
            repeats[self.settled[1][earlier[bucket] | (ids > least[bucket])]] = True
        marks = np.diff(repeats.astype(np.int8), prepend=0, append=0)
        begins, ends = np.flatnonzero(marks == 1), np.flatnonzero(marks == -1) + LENGTH - 1
        docs = np.searchsorted(self.starts, begins, "right") - 1
        out: list[list[dict]] = [[] for _ in self.ids]
        for doc, begin, end in zip(docs.tolist(), (begins - self.starts[docs]).tolist(), (ends - self.starts[docs]).tolist()):
            if out[doc] and begin <= out[doc][-1]["end"]:
                out[doc][-1]["end"] = end
            else:
                out[doc].append({"begin": begin, "end": end})
        return out


def answer(rows: pa.Table) -> pa.Table:
    """For the fingerprints that cells sent to one bucket: whether another cell has the same one
    (with a smaller id, where ids were sent), and whether an anchor has several surroundings."""
    round_ = rows["round"][0].as_py()
    read = lambda name, kind: np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in rows[name]])
    kind = np.dtype(np.uint64 if round_ == 3 else np.uint32)
    keys = read("keys", kind)
    sizes = [len(v.as_buffer()) // kind.itemsize for v in rows["keys"]]
    several = np.zeros(len(keys), np.bool_)
    if round_ == 1:
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        earlier = np.zeros(len(keys), np.bool_)
        earlier[order[1:]] |= same
        earlier[order[:-1]] |= same
    else:
        ids = read("ids", np.int64)
        more = read("more", np.uint64) if round_ == 2 else keys
        order = np.lexsort((more, keys)) if round_ == 2 else np.argsort(keys)
        k, m = keys[order], more[order]
        new_key = np.concatenate([[True], k[1:] != k[:-1]])
        new = new_key | np.concatenate([[True], m[1:] != m[:-1]])
        group = np.cumsum(new) - 1
        earlier = np.empty(len(keys), np.bool_)
        earlier[order] = ids[order] > np.minimum.reduceat(ids[order], np.flatnonzero(new))[group]
        of_key = np.cumsum(new_key) - 1
        several[order] = (np.bincount(of_key, new) > 1)[of_key]
    cuts = np.cumsum(sizes)[:-1]
    return pa.table({"round": rows["round"], "cell": rows["cell"], "bucket": rows["bucket"],
                     "earlier": pa.array([p.tobytes() for p in np.split(earlier, cuts)], pa.binary()),
                     "several": pa.array([p.tobytes() for p in np.split(several, cuts)], pa.binary())})


def cut_out(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without its ``spans``."""
    edges = [0, *(e for s in spans for e in (s["begin"], s["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def mark_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``doc_id``, ``text`` (bytes), ``spans`` and ``kept``.

    ``spans`` are the maximal byte ranges covered by 50-byte strings that also start in a
    document with a smaller id, ``kept`` the bytes outside. A null text counts as empty; texts under
    50 bytes have no span. Rows with the same id don't count as earlier for one another, and a
    null id comes after all others."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = size // CELL_BYTES + 1
    rest = F.struct(*[c for c in docs.columns if c != text_col])
    cells = docs.select(F.pmod(F.xxhash64(F.col(id_col), F.lit("cell")), F.lit(n)).cast("int").alias("cell"),
                        F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"), rest.alias("row")).repartition("cell")
    none = F.lit(None)
    schema = cells.select("doc_id", "text", "row", none.cast("array<struct<begin:bigint,end:bigint>>").alias("spans"),
                          none.cast("binary").alias("kept")).schema
    request_type = pa.schema([("round", pa.int32()), ("cell", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()),
                              ("more", pa.binary()), ("ids", pa.binary())])

    def exchange(ask: Callable[[Cell], list[dict]], answers: DataFrame | None) -> DataFrame:
        """All cells ask; what the buckets answer, with the answers so far."""
        def requests(rows: pa.Table, so_far: pa.Table | None = None) -> pa.Table:
            return pa.Table.from_pylist(ask(Cell(rows, so_far, n)) if len(rows) else [], request_type)
        groups = cells.groupBy("cell")
        if answers is None:
            asked = groups.applyInArrow(lambda rows: requests(rows), _REQUEST)
            return asked.groupBy("bucket").applyInArrow(answer, _ANSWER)
        asked = groups.cogroup(answers.groupBy("cell")).applyInArrow(lambda rows, so_far: requests(rows, so_far), _REQUEST)
        return answers.union(asked.groupBy("bucket").applyInArrow(answer, _ANSWER))

    def finish(rows: pa.Table, answers: pa.Table) -> pa.Table:
        spans = Cell(rows, answers, n).spans() if len(rows) else []
        kept = [cut_out(t.as_py(), s) for t, s in zip(rows["text"], spans)]
        found = pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
        return pa.table({"doc_id": rows["doc_id"], "text": rows["text"], "row": rows["row"], "spans": found,
                         "kept": pa.array(kept, pa.binary())})

    answers = None
    for ask in (Cell.ask_anchors, Cell.ask_surroundings, Cell.ask_windows):
        answers = exchange(ask, answers)
    return cells.groupBy("cell").cogroup(answers.groupBy("cell")).applyInArrow(finish, schema)


def remove_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts; the columns stay.

    Where a cut goes through a character, the character goes too. Rows that had text and
    have none left, as later copies of a document, are dropped."""
    marked = mark_repeats(docs, text_col=text_col)
    marked = marked.where((F.octet_length("text") == 0) | F.octet_length("kept").__gt__(0))
    text = F.when(F.size("spans") == 0, F.col("text").cast("string")).otherwise(
        F.regexp_replace(F.call_function("make_valid_utf8", F.col("kept").cast("string")), "�", ""))
    return marked.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    length = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    return mark_repeats(docs).select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), length.alias("n_removed"),
                                     F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
