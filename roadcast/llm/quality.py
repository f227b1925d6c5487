"""Quality rules applied as a short-circuit cascade.

Each rule says whether it rejects a text. On a small sample the cost of every rule
and the share of texts it rejects are measured; the cascade then runs the rules in
the order of rejections per second and stops at the first rejection. The order
changes the time a job takes, never its result.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadcast.llm.texts import map_texts

_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
SYMBOLS = "#*$%&|<>"
#: Texts measured to order the rules, none longer than so many bytes.
SAMPLE_TEXTS, SAMPLE_BYTES = 200, 1_000_000


class TextFacts:
    """Counts over one whole text, each worked out when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[str]:
        return _WORDS(self.text)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip("\x20\x09\x0A\x0B\x0C\x0D")]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur at least twice."""
        words = self.words
        counts = Counter(zip(words, words[1:], words[2:]))
        if len(counts) == max(0, len(words) - 2):
            return 0
        total = covered = 0
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            if counts[window] > 1:
                total += i + 3 - max(i, covered)
                covered = i + 3
        return total

    @cached_property
    def upper_share(self) -> float:
        upper, lower = sum(map(str.isupper, self.text)), sum(map(str.islower, self.text))
        return upper / max(1, upper + lower)


Rule = Callable[[TextFacts], bool]

BASE_RULES: dict[str, Rule] = {
    "too_short": lambda t: len(t.words) < 50,
    "repetitive": lambda t: 100 * t.n_repeat_words > 50 * len(t.words),
}
#: Limits far from running prose, so that clean text in any language passes.
STYLE_RULES: dict[str, Rule] = {
    "symbol_heavy": lambda t: 4 * t.n_symbols > len(t.words),
    "shouting": lambda t: t.upper_share > 0.5,
    "repeated_lines": lambda t: 10 * t.n_dup_lines > 3 * max(10, len(t.lines)),
    "odd_word_length": lambda t: bool(t.words) and not 2 <= t.word_chars / len(t.words) <= 20,
    "one_word": lambda t: bool(t.words) and 3 * max(Counter(t.words).values()) > len(t.words),
    "few_letters": lambda t: 2 * sum(any(map(str.isalpha, w)) for w in t.words) < len(t.words),
}


def cascade_order(docs: DataFrame, rules: dict[str, Rule], text_col: str = "text") -> list[str]:
    """Rule names by rejections per second of cost, measured on a sample of ``docs``."""
    text = F.col(text_col).cast("string")
    sample = [r[0] for r in docs.select(text).where(F.octet_length(text) <= SAMPLE_BYTES).sample(0.1, 7).take(SAMPLE_TEXTS)]
    worth = {}
    for name, rule in rules.items():
        start = time.perf_counter()
        rejected = sum(rule(TextFacts(text)) for text in sample)
        worth[name] = (rejected + 0.5) / (time.perf_counter() - start + 1e-6)
    return sorted(rules, key=worth.get, reverse=True)


def passes(facts: TextFacts, rules: list[Rule]) -> bool:
    """Whether no rule rejects; later rules don't run after a rejection."""
    return not any(rule(facts) for rule in rules)


def measure_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts and verdict of every document.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, ``base_failed`` (under
    50 words, or over half of them in repeated three-word windows) and ``kept``: passed
    both the base rules and the cascade of style rules. A null text counts as empty and
    fails; repeated rows are judged alike; other columns are ignored."""
    style = [STYLE_RULES[name] for name in cascade_order(docs, STYLE_RULES, text_col)]

    def judge(texts: list[str]) -> dict[str, list]:
        rows = []
        for text in texts:
            t = TextFacts(text)
            failed = any(rule(t) for rule in BASE_RULES.values())
            rows.append((len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed,
                         not failed and passes(t, style)))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
        return dict(zip(names, map(list, zip(*rows))))

    return map_texts(docs, judge, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                                  "n_repeat_words bigint, base_failed boolean, kept boolean", text_col=text_col)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text no rule rejects."""
    rules = BASE_RULES | STYLE_RULES
    order = [rules[name] for name in cascade_order(docs, rules, text_col)]
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([passes(TextFacts(t), order) for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def corpus_quality(spark, tables_dir: str) -> DataFrame:
    """Measure and judge every document."""
    return measure_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
