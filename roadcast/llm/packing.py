"""Packing tokenized documents into rows of a fixed length, ready for training.

Documents longer than a row are split; full pieces fill rows of their own. The other
pieces go, longest first, to the row with the least room that still fits them (best-fit
decreasing). A segment tree over room sizes finds that row in a few steps.

Every task packs the documents it reads and forgets none: all tokens are written once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadcast.llm.byte_bpe import load
from roadcast.llm.texts import slices, tokenizer_file

#: Tokens packed together; a larger pool leaves less padding, at 4 bytes a token of memory.
POOL_TOKENS = 4_000_000
SCHEMA = ("row_id bigint, n_tokens int, ids binary, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<bigint>, doc_offsets array<bigint>")


class RoomTree:
    """Rows by the room they have left; finds the least room of at least ``need``."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        node = need + self.leaves
        while not self.count[node]:  # up to the next subtree on the right that holds a row
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Rows as lists of indexes of ``lengths`` (each from 1 to ``length``)."""
    tree, rows = RoomTree(length), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = tree.take(lengths[i]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > lengths[i]:
            tree.put(room - lengths[i], row)
    return rows


def pack(docs: list[tuple[int | None, np.ndarray]], length: int, pad: int) -> dict[str, list]:
    """Columns of the packed rows of ``docs``, pairs of id and token ids."""
    pieces = [(doc, at, ids[at:at + length]) for doc, ids in docs for at in range(0, len(ids), length)]
    out: dict[str, list] = {name: [] for name in ("n_tokens", "ids", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets")}
    for row in best_fit([len(p[2]) for p in pieces], length):
        ends = np.cumsum([0, *(len(pieces[i][2]) for i in row)])
        ids = np.full(length, pad, "<u4")
        ids[:ends[-1]] = np.concatenate([pieces[i][2] for i in row])
        for name, value in zip(out, (int(ends[-1]), ids.tobytes(), ends.tolist(), ends[:-1].tolist(),
                                     [pieces[i][0] for i in row], [pieces[i][1] for i in row])):
            out[name].append(value)
    return out


def unpack_positions(position_resets: list[int], n_tokens: int) -> np.ndarray:
    """The position of every token of a packed row within its segment."""
    starts = np.zeros(n_tokens, np.int64)
    starts[position_resets] = position_resets
    return np.arange(n_tokens) - np.maximum.accumulate(starts)


def pack_documents(docs: DataFrame, ranks_file: bytes, length: int = 2048, pad: int = 0, text_col: str = "text",
                   id_col: str = "doc_id") -> DataFrame:
    """Tokenize ``docs`` and pack them into rows of ``length`` ids.

    ``ids`` is a row of the id matrix (32-bit little-endian, ``pad`` behind ``n_tokens``);
    ``cu_seqlens`` are the cumulative segment lengths from 0 and ``position_resets`` the places
    where positions start at 0 again. ``doc_ids`` and ``doc_offsets`` tell which document each
    segment is from, and its first token's place there. ``row_id`` is unique. Null and empty
    texts have no tokens and thus no segment; repeated rows are packed each; other columns are ignored."""
    rows = docs.select(F.col(id_col).cast("bigint"), F.coalesce(F.col(text_col).cast("string"), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        pool, size = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            columns = pack(pool, length, pad)
            n = len(columns["ids"])
            types = (pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()),
                     pa.list_(pa.int64()))
            columns = {"row_id": range(next_id, next_id + n)} | columns
            next_id += n
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types)], [*columns])

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts):
                tokens, cuts = load(ranks_file).encode_flat(texts[a:b])
                pool += zip(ids[a:b], np.split(tokens, cuts[1:-1]))
                size += len(tokens)
                if size >= POOL_TOKENS:
                    yield packed()
                    pool, size = [], 0
        if size:
            yield packed()

    return rows.mapInArrow(run, SCHEMA)


def corpus_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, tokenized with the 50k byte vocabulary and packed into rows of 2,048."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.tiktoken"))
