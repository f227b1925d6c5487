"""Named-relation SQL, the time-range filter, measure projection and distinct rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadcast.functions.timekeys import ANALYSIS_END, ANALYSIS_START, in_range
from roadcast.operators import sizing

_BINS = 65_536  # of row hashes, to find rows that repeat very often

# The analysis-year readings query: every reading of the analysis year,
# both bounds included, over a relation named Roads.
ANALYSIS_YEAR_SQL = (
    "SELECT * FROM Roads WHERE DateTime BETWEEN "
    "CAST(:start AS TIMESTAMP_NTZ) AND CAST(:end AS TIMESTAMP_NTZ)"
)


def query(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword DataFrame visible under its keyword name.

    Views are registered under the given names for the duration of analysis;
    the returned DataFrame keeps its analysed plan, so it stays valid.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        result = spark.sql(sql, args=args or {})
        _ = result.schema  # analyse now, while the views exist
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
    return result


def filter_time_range(df: DataFrame, ts: str, start: str = ANALYSIS_START,
                      end: str = ANALYSIS_END) -> DataFrame:
    """Rows whose ``ts`` lies from ``start`` through ``end``, both included; null times out.

    The bounds are zone-free literals, so the filter reaches the Parquet scan.
    """
    return df.where(in_range(ts, start, end))


def project_measures(df: DataFrame, ts: str, measures: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Narrow a table to its time column and the measures used downstream."""
    return df.select(ts, *measures)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row of ``df`` (nulls equal) once, with ``n_copies``.

    A small table is counted on every task before the shuffle. In a large one that would fill
    each task's memory with rows that mostly differ, so its rows are dealt out first, a bounded
    number to a task. Rows that repeat so often that they would overfill one, found by counting
    hashes, are still counted before the shuffle.
    """
    count = F.count(F.lit(1)).alias("n_copies")
    parts = sizing.partitions_for(df)
    if parts is None:
        return df.groupBy(*df.columns).agg(count)
    place = F.pmod(F.xxhash64(*df.columns), F.lit(_BINS))
    sizes = df.groupBy(place.alias("place")).count()
    full = [r.place for r in sizes.where(F.col("count") > sizing.ROWS_PER_TASK).collect()]
    often = place.isin(full)
    out = (df.where(~often) if full else df).repartition(parts, *df.columns).groupBy(*df.columns).agg(count)
    return out.unionByName(df.where(often).groupBy(*df.columns).agg(count)) if full else out
