"""Weekday and hour keyed aggregates and their alignment.

All aggregates group on small keys (at most 7 x 24 cells) with Spark's partial
aggregation, so each map task sends at most one row per cell to the shuffle,
whatever the input size and however skewed the rows are across stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadcast.functions.timekeys import hour_of, iso_dow, weekday_name

PROFILE_COLUMNS = ["dow", "weekday", "hour", "avg_road_temp", "avg_air_temp", "incident_count"]


def rounded(c: Column, digits: int | None) -> Column:
    """Round a floating result for reproducible output; ``None`` keeps it as computed.

    Floating-point sums depend on the order rows meet, which depends on
    partitioning. The value is first fixed to 10 decimal places, which removes
    that last-bit noise, and then rounded half away from zero, so a mean that is
    exactly halfway rounds the same way on any cluster. NaN, infinities and values
    too large for the decimal pass through unchanged.
    """
    if digits is None:
        return c
    fixed = F.round(c.try_cast("decimal(38,10)"), digits).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), c).otherwise(F.coalesce(fixed, c))


def weekday_buckets(df: DataFrame, ts: str) -> DataFrame:
    """Rows per ISO weekday of ``ts``: ``dow, weekday, n_rows``. A weekday exists only with a row."""
    keyed = df.where(F.col(ts).isNotNull()).select(iso_dow(ts).alias("dow"))
    counts = keyed.groupBy("dow").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("dow", weekday_name("dow").alias("weekday"), "n_rows")


def hourly_means(df: DataFrame, ts: str, measures: dict[str, str], digits: int | None = None,
                 count_as: str | None = None) -> DataFrame:
    """Mean of each measure per (dow, hour) of ``ts`` in one pass: ``dow, hour, <alias>...``.

    ``measures`` maps input column to output name. Each mean skips its own nulls.
    """
    keyed = df.where(F.col(ts).isNotNull()).select(
        iso_dow(ts).alias("dow"), hour_of(ts).alias("hour"), *measures.keys())
    aggs = [rounded(F.avg(m), digits).alias(name) for m, name in measures.items()]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return keyed.groupBy("dow", "hour").agg(*aggs)


def hourly_counts(df: DataFrame, ts: str, name: str = "incident_count") -> DataFrame:
    """Rows per (dow, hour) of ``ts``: ``dow, hour, <name>``. Rows with a null time are left out."""
    keyed = df.where(F.col(ts).isNotNull()).select(iso_dow(ts).alias("dow"), hour_of(ts).alias("hour"))
    return keyed.groupBy("dow", "hour").agg(F.count(F.lit(1)).alias(name))


def align_profiles(means: DataFrame, counts: DataFrame) -> DataFrame:
    """Put means and counts on one (dow, hour) axis; either side may lack cells (null there)."""
    joined = means.join(counts, ["dow", "hour"], "full")
    return joined.select("dow", weekday_name("dow").alias("weekday"), "hour",
                         *[c for c in joined.columns if c not in ("dow", "hour")])
