"""Size checks before broadcasting or embedding a small table, and partitions for a large one."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Every executor holds a whole copy of what is broadcast.
MAX_BROADCAST_BYTES = 256_000_000

#: Rows that a task sorts or groups in memory.
ROWS_PER_TASK = 1_000_000


class TooLarge(ValueError):
    """A table meant to be small has more rows than its stated bound."""


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a dimension table whose size is checked against ``max_rows`` first.

    Reads at most ``max_rows + 1`` rows, so an unexpectedly large table fails fast
    instead of flooding the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLarge(f"{what} has more than {max_rows} rows")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of text as JSON; otherwise leave
    the choice to the planner (sort-merge, or adaptive execution's runtime switch)."""
    size = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def partitions_for(df: DataFrame) -> int | None:
    """Into how many partitions to deal ``df`` so that a task's memory does not grow with the table; None where the
    session's shuffle partitions are enough. Counting the rows of a stored table reads only its files' footers."""
    needed = -(-df.count() // ROWS_PER_TASK)
    return needed if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None
