"""Counting tokens with finite-state machines compiled from a tokenizer file.

Two machines count the tokens of a BPE vocabulary with word ends, without ever
making the tokens:

* A splitter with seven states finds the words. Texts are cut into chunks of equal
  length, anywhere. All chunks are read at once, each from every state, which gives a
  map from entry state to exit state per chunk; a parallel prefix scan composes the
  maps, so that each chunk's true entry state is known before words are marked.
* A deterministic transducer reads the bytes of a word. Its transitions carry how many
  tokens they complete. A state holds the vocabulary entries that may be under way and
  the token before each; states are compiled when a word first needs them.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from roadcast.llm.texts import map_texts, tokenizer_file

CHUNK = 512
#: Compiled transitions and words one worker keeps: a memory bound only.
MEMORY = 1_000_000
SPACE, OTHER, QUOTE, NUMBER, LETTER, STMD, R, V, L, E = range(10)
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
BETWEEN, WORD, SIGNS, QUOTED, AFTER_R, AFTER_V, AFTER_L = range(7)
HERE, BEFORE = 1, 2  # a word begins at this character; at the one before


def characters_of(category: str) -> str:
    """All characters of a Unicode category, by the tables of the tokenizer library: those of Python may be of another version.
    Planes beyond the third hold no letters, digits or capitals."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    parts = pre_tokenizers.Split(Regex(rf"[^\p{{{category}}}]+"), "removed").pre_tokenize_str(every)
    return "".join(part for part, _ in parts)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The splitter's class of every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for category, kind in (("L", LETTER), ("N", NUMBER)):
        classes[np.frombuffer(characters_of(category).encode("utf-32-le"), np.uint32)] = kind
    for letters, kind in ((WHITE_SPACE, SPACE), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        classes[[ord(c) for c in letters]] = kind
    return classes


def _splitter_step(state: int, kind: int) -> tuple[int, int]:
    """Next state and marks. Words are runs of letters, single digits, runs of other signs,
    and the endings 's 't 'm 'd 're 've 'll where a word may begin."""
    if state == QUOTED:
        if kind == STMD:
            return BETWEEN, 0
        if kind in (R, V, L):
            return {R: AFTER_R, V: AFTER_V, L: AFTER_L}[kind], 0
        if kind in (OTHER, QUOTE):
            return SIGNS, 0
    if (state, kind) in ((AFTER_R, E), (AFTER_V, E), (AFTER_L, L)):
        return BETWEEN, 0
    marks = BEFORE if state in (AFTER_R, AFTER_V, AFTER_L) else 0  # no ending: the letter began a word
    if kind == SPACE:
        return BETWEEN, marks
    if kind == NUMBER:
        return BETWEEN, marks | HERE
    if kind in (OTHER, QUOTE):
        if state == SIGNS:
            return SIGNS, marks
        return (QUOTED if kind == QUOTE else SIGNS), marks | HERE
    return WORD, marks if state == WORD or marks else HERE


_STEPS = np.array([[_splitter_step(s, k) for k in range(10)] for s in range(7)])
NEXT, MARKS = _STEPS[..., 0].astype(np.intp).ravel(), _STEPS[..., 1].astype(np.uint8).ravel()


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of ``text``."""
    kinds = character_classes()[np.frombuffer((text + " ").encode("utf-32-le", "surrogatepass"), np.uint32)]
    n_chunks = -(-len(kinds) // CHUNK)
    chunks = np.zeros(n_chunks * CHUNK, np.intp)
    chunks[:len(kinds)] = kinds
    columns = np.ascontiguousarray(chunks.reshape(n_chunks, CHUNK).T)
    maps = np.tile(np.arange(7), (n_chunks, 1))
    for column in columns:
        maps = NEXT[maps * 10 + column[:, None]]
    step = 1
    while step < n_chunks:  # prefix scan: after it, maps[i] leads through chunks 0 to i
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    state = np.concatenate([[BETWEEN], maps[:-1, BETWEEN]])
    marks = np.empty((CHUNK, n_chunks), np.uint8)
    for i, column in enumerate(columns):
        at = state * 10 + column
        marks[i], state = MARKS[at], NEXT[at]
    marks = marks.T.ravel()[:len(kinds)]
    begins = (marks & HERE) > 0
    begins[:-1] |= (marks[1:] & BEFORE) > 0
    events = np.flatnonzero(begins | (kinds == SPACE))
    starts = begins[events[:-1]]
    return events[:-1][starts], events[1:][starts]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable ones for
    themselves, the others in order from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def newer_capitals() -> tuple[re.Pattern, dict[str, str]]:
    """Capital letters that Python doesn't know as such, and their small letters."""
    lower = normalizers.Lowercase().normalize_str
    small = {c: lower(c) for c in characters_of("Lu") + characters_of("Cn") if lower(c) != c.lower()}
    return re.compile(f"[{''.join(small)}]" if small else r"(?!)"), small


def normalized(text: str) -> str:
    """Composed characters in lower case; a sigma has one small form, also at a word's end."""
    if text.isascii():
        return text.lower()
    capitals, small = newer_capitals()
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return capitals.sub(lambda m: small[m[0]], text).lower()


class TokenCounter:
    """Counts tokens by the machines compiled from a tokenizer's JSON description."""

    def __init__(self, description: dict):
        model, letters = description["model"], byte_letters()
        end = model["end_of_word_suffix"]

        def symbols(token: str) -> tuple[int, ...]:
            last = token.endswith(end) and len(token) > len(end)
            raw = [letters[c] for c in (token[:-len(end)] if last else token)]
            return (*raw[:-1], raw[-1] + 256 * last)

        self.symbols = {i: symbols(t) for t, i in model["vocab"].items() if all(c in letters for c in t.removesuffix(end))}
        vocab = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.single = {s[0]: i for i, s in self.symbols.items() if len(s) == 1}
        self.child: dict[int, int] = {}
        self.token_at, self.inner, nodes = {}, set(), 1
        for token, path in self.symbols.items():
            node = 0
            for symbol in path:
                self.inner.add(node)
                key = node << 9 | symbol
                if key not in self.child:
                    self.child[key], nodes = nodes, nodes + 1
                node = self.child[key]
            self.token_at[node] = token
        added = [t["content"] for t in description.get("added_tokens", [])]
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.ids = [start], {start: 0}
        self.arcs: dict[int, int] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.words: dict[str, int] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves ``left`` and ``right`` as two tokens."""
        if (left, right) not in self.neighbours:
            path = (self.symbols[left] if left >= 0 else ()) + self.symbols[right]
            ids = [self.single[s] for s in path]
            while True:
                best = min(((self.merges[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges), default=None)
                if best is None:
                    break
                (_, merged), i = best
                ids[i:i + 2] = [merged]
            self.neighbours[left, right] = ids == [t for t in (left, right) if t >= 0]
        return self.neighbours[left, right]

    def compile_arc(self, state: int, symbol: int) -> int:
        """The transition on ``symbol``: next state and tokens completed, or their number at a word's end."""
        under_way, ended = [], None
        for node, before, count in self.states[state]:
            node = self.child.get(node << 9 | symbol)
            if node is None:
                continue
            token = self.token_at.get(node)
            if ended is None and token is not None and self.may_follow(before, token):
                ended = (0, token, count + 1)
            if node in self.inner:
                under_way.append((node, before, count))
        if symbol >= 256:
            arc = ended[2]
        else:
            under_way.append(ended)
            done = min(count for _, _, count in under_way)
            new = tuple((node, before, count - done) for node, before, count in under_way)
            if new not in self.ids:
                self.ids[new] = len(self.states)
                self.states.append(new)
            arc = self.ids[new] << 8 | done
        self.arcs[state << 9 | symbol] = arc
        return arc

    def count_word(self, word: str) -> int:
        raw, state, total, arcs = word.encode("utf-8", "replace"), 0, 0, self.arcs
        for byte in raw[:-1]:
            arc = arcs.get(state << 9 | byte)
            if arc is None:
                arc = self.compile_arc(state, byte)
            state, total = arc >> 8, total + (arc & 255)
        last = arcs.get(state << 9 | raw[-1] | 256)
        return total + (self.compile_arc(state, raw[-1] | 256) if last is None else last)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text. A special token's own text counts as one token."""
        parts, owner = [], []
        total = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces = self.added.split(text)
            total[i] = len(pieces) - 1
            for piece in pieces:
                parts.append(normalized(piece))
                owner.append(i)
        text = " ".join(parts)
        starts, ends = word_spans(text)
        words = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        if len(self.words) + len(self.arcs) > MEMORY:
            self.forget()
        for word in set(words).difference(self.words):
            self.words[word] = self.count_word(word)
        counts = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        part_starts = np.cumsum([0, *(len(p) + 1 for p in parts)])[:-1]
        owners = np.asarray(owner)[np.searchsorted(part_starts, starts, "right") - 1]
        return (total + np.bincount(owners, counts, len(texts)).astype(np.int64)).tolist()


@lru_cache(maxsize=2)
def load(description: bytes) -> TokenCounter:
    """The counter for a tokenizer's JSON file, kept per worker."""
    return TokenCounter(json.loads(description))


def count_tokens(docs: DataFrame, description: bytes, limit: int = 2048, text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document (more than ``limit`` tokens).

    A null text counts as empty and has no tokens; other columns are ignored."""
    def count(texts: list[str]) -> dict[str, list]:
        return {"n_bytes": [len(t.encode("utf-8", "replace")) for t in texts], "n_tokens": load(description).count(texts)}
    counted = map_texts(docs, count, "n_bytes bigint, n_tokens bigint", text_col=text_col)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def corpus_token_counts(spark, tables_dir: str) -> DataFrame:
    """Count the tokens of every document by the 49k word vocabulary."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
