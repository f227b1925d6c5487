"""Running a function over the texts of a table, batch by batch, in Arrow."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Characters handled at once inside a batch; bounds what one Python worker holds.
SLICE_CHARS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``).

    It is read where the job starts and travels with the job: vocabulary files
    are a few MB whatever the corpus."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` holding about ``chars`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def map_texts(df: DataFrame, fn: Callable[[list[str]], dict[str, list]], schema: str,
              id_col: str | Column = "doc_id", text_col: str | Column = "text") -> DataFrame:
    """One row per row of ``df``: its id as ``doc_id`` and the columns ``fn`` returns.

    ``fn`` gets lists of whole texts, null as the empty text, and returns one list
    per column of ``schema``. Other columns of ``df`` are not read, so their names
    cannot clash with the new ones."""
    text = F.col(text_col) if isinstance(text_col, str) else text_col
    ids = F.col(id_col) if isinstance(id_col, str) else id_col
    rows = df.select(ids.alias("doc_id"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                columns = fn(texts[a:b])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *map(pa.array, columns.values())],
                                                 ["doc_id", *columns])

    return rows.mapInArrow(run, f"doc_id {id_type}, {schema}")
