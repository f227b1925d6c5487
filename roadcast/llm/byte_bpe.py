"""Byte-level BPE encoding and decoding with padded numpy matrices.

A text is cut by the split pattern; each distinct piece is encoded once per
worker. New pieces go into matrices of rows of similar length. In each round every
row merges its leftmost pair of minimum rank; pair ranks come from a hashed lookup
table, and the row closes the gap. Rows without a mergeable pair are finished.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import regex
from pyspark.sql import DataFrame

from roadcast.llm.arrays import ranges
from roadcast.llm.texts import map_texts, tokenizer_file

#: Letters with a leading space, digits, other signs, spaces, English contractions.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts whose characters all are in Latin-1, where listed classes make it twice as fast.
_LETTERS, _DIGITS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^{_SPACES}{_LETTERS}{_DIGITS}]+"
                 rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
NONE = np.int32(2**31 - 1)
#: Widths of the matrices; longer pieces are encoded one at a time.
WIDTHS = (4, 8, 12, 16, 24, 32, 64)
#: Cells of one matrix, and pieces remembered by one worker: memory bounds only.
MATRIX_CELLS, MEMORY = 1_000_000, 500_000


class PieceNumbers(dict):
    """A number for every piece; one not seen before gets the next."""

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


class PairRanks:
    """Rank of the token that two adjacent tokens form, by open addressing."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(left, right, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                 if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None]
        left, right, rank = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        self.bits = max(10, int(len(rank)).bit_length() + 3)
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NONE, dtype=np.int32)
        keys, slots = left << 32 | right, self._slot(left << 32 | right)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = rank[placed]
            keys, rank, slots = keys[~placed], rank[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        there = self.keys[slots]
        found = np.where(there == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((there != keys) & (there != -1))
        keys, slots = keys.ravel()[open_], slots.ravel()[open_]
        while len(open_):
            slots = (slots + 1) & (len(self.keys) - 1)
            there = self.keys[slots]
            hit = there == keys
            found.flat[open_[hit]] = self.ranks[slots[hit]]
            more = ~hit & (there != -1)
            open_, keys, slots = open_[more], keys[more], slots[more]
        return found


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split_any = ranks, regex.compile(pattern).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else self.split_any
        self.token = {rank: token for token, rank in ranks.items()}
        self.byte_id = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pair_rank = PairRanks(ranks)
        self.forget()

    def forget(self) -> None:
        self.numbers = PieceNumbers()
        self.starts, self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, "<u4")

    def merge_rows(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the rows of ``raw`` (bytes padded to one width); a round merges one pair a row.

        Returns a matrix of ids and how many of each row count. The matrices are held by column,
        so that closing a gap moves whole columns."""
        out, sizes = np.zeros(raw.shape, "<u4"), np.zeros(len(raw), np.int32)
        row, lengths = np.arange(len(raw)), lengths.astype(np.int32)
        ids = np.ascontiguousarray(self.byte_id[raw].T)
        rank = self.pair_rank(ids[:-1], ids[1:])
        rank[np.arange(1, len(ids), dtype=np.int32)[:, None] >= lengths] = NONE
        while len(row):
            best = rank.min(axis=0)
            done = best == NONE
            if 4 * np.count_nonzero(done) >= len(row):  # compaction: finished rows leave, the rest may be narrower
                out[row[done], :len(ids)] = ids[:, done].T
                sizes[row[done]] = lengths[done]
                keep = ~done
                row, lengths, best = row[keep], lengths[keep], best[keep]
                if not len(row):
                    break
                width = max(2, int(lengths.max()))
                ids, rank, done = ids[:width, keep], rank[:width - 1, keep], done[keep]
            at = np.full(len(row), len(ids), dtype=np.int32)
            for column in range(len(rank) - 1, -1, -1):
                np.copyto(at, np.int32(column), where=rank[column] == best)
            at[done] = len(ids)
            for column in range(1, len(ids)):
                gap = at < column
                np.copyto(ids[column], ids[column + 1] if column + 1 < len(ids) else np.int32(0), where=gap)
                if column < len(rank):
                    np.copyto(rank[column], rank[column + 1] if column + 1 < len(rank) else NONE, where=gap)
            active = np.flatnonzero(~done)
            at = at[active]
            ids[at, active] = best[active]
            lengths[active] -= 1
            for first in (at - 1, at):  # only pairs with the new token have new ranks
                ok = first >= 0
                line, first = active[ok], first[ok]
                ok = first + 1 < lengths[line]
                ends = line[~ok], first[~ok]
                line, first = line[ok], first[ok]
                rank[first, line] = self.pair_rank(ids[first, line], ids[first + 1, line])
                inside = ends[1] < len(rank)
                rank[ends[1][inside], ends[0][inside]] = NONE
        return out, sizes

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Encode one long piece: a round merges every occurrence of the minimum pair,
        from the left. That equals single merges, as a merge yields only later ranks."""
        ids = self.byte_id[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            rank = self.pair_rank(ids[:-1], ids[1:])
            best = rank.min()
            if best == NONE:
                break
            at = np.flatnonzero(rank == best)
            run = np.concatenate([[True], np.diff(at) > 1])  # in a run of overlapping pairs every other one merges
            first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids

    def split(self, text: str) -> list[str]:
        """The pieces that are encoded one by one."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.split_any(text)
        return self.split_latin(text)

    def learn(self, pieces: list[str]) -> None:
        """Encode ``pieces``, the last ones numbered, and remember their ids."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        whole = np.fromiter((self.ranks.get(r, -1) for r in raw), np.int64, len(raw))
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        text, at = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths) - lengths
        sizes = np.ones(len(raw), np.int32)
        groups = [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
        narrower = 0
        for width in WIDTHS:
            rows = np.flatnonzero((whole < 0) & (lengths > narrower) & (lengths <= width))
            narrower = width
            for start in range(0, len(rows), MATRIX_CELLS // width):
                part = rows[start:start + MATRIX_CELLS // width]
                cells = np.minimum(at[part][:, None] + np.arange(width), len(text) - 1)
                ids, sizes[part] = self.merge_rows(text[cells], lengths[part])
                groups.append((part, ids))
        for i in np.flatnonzero((whole < 0) & (lengths > WIDTHS[-1])):
            ids = self.merge_long(raw[i])
            sizes[i] = len(ids)
            groups.append((np.array([i]), ids[None]))
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        found = np.empty(int(sizes.sum()), "<u4")
        for part, ids in groups:
            column = np.arange(ids.shape[1])
            used = column < sizes[part][:, None]
            found[(starts[part][:, None] + column)[used]] = ids[used]
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, found])

    def encode_flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and where each text's ids begin and the last ones end."""
        pieces = [self.split(text) for text in texts]
        if len(self.numbers) > MEMORY:
            self.forget()
        before, n = len(self.numbers), np.cumsum([0, *map(len, pieces)])
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(pieces)), np.int64, n[-1])
        if new := len(self.numbers) - before:
            self.learn([*islice(reversed(self.numbers), new)][::-1])
        sizes = self.sizes[number]
        return self.ids[ranges(self.starts[number], sizes)], np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[n]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        ids, cuts = self.encode_flat(texts)
        ids = ids.tobytes()
        return [ids[4 * a:4 * b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The encoder for a file of lines 'base64 token, space, rank', kept per worker."""
    lines = map(bytes.split, ranks_file.splitlines())
    return ByteBpe({base64.b64decode(line[0]): int(line[1]) for line in lines if line}, pattern)


def encode_documents(docs: DataFrame, ranks_file: bytes, text_col: str = "text") -> DataFrame:
    """Each document's token ids: ``doc_id, n_tokens, ids`` (binary, 32-bit little-endian).

    A null or empty text has no ids. Repeated rows each give a row; other columns are ignored."""
    def encode(texts: list[str]) -> dict[str, list]:
        ids = load(ranks_file).encode(texts)
        return {"n_tokens": [len(i) // 4 for i in ids], "ids": ids}
    return map_texts(docs, encode, "n_tokens bigint, ids binary", text_col=text_col)


def round_trip(docs: DataFrame, ranks_file: bytes, text_col: str = "text") -> DataFrame:
    """Encode each document, decode the ids again, and return digests of both.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256, lossless``; the last says whether
    the decoded bytes are the text's. A null text counts as empty."""
    def digest(texts: list[str]) -> dict[str, list]:
        bpe = load(ranks_file)
        ids = bpe.encode(texts)
        decoded = [bpe.decode(i) for i in ids]
        return {"n_tokens": [len(i) // 4 for i in ids], "ids_sha256": [sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [sha256(d).hexdigest() for d in decoded],
                "lossless": [d == t.encode("utf-8", "replace") for d, t in zip(decoded, texts)]}
    return map_texts(docs, digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string, lossless boolean",
                     text_col=text_col)


def corpus_round_trip(spark, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the 50k byte vocabulary."""
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.tiktoken"))
