"""Rank errors of percentiles from daily summaries, and planted shifts of a road sensor."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F
from roadcast.plans.daily_summaries import PARTS, DailySummaries
from roadcast.storage import new_run_folder


def assert_within_a_hundredth(values: np.ndarray, row) -> None:
    values = np.sort(values)
    n = len(values)
    assert row.n_readings == n
    for q, found in ((0.1, row.p10_road), (0.5, row.p50_road), (0.9, row.p90_road)):
        low, high = (min(n, max(1, rank)) for rank in (math.floor(math.ceil(q * n) - n / 100), math.ceil(math.ceil(q * n) + n / 100)))
        assert values[low - 1] <= found <= values[high - 1]


def test_large_days_with_repeated_values_and_later_days(spark):
    day = lambda n: dt.datetime(2017, 1, n, 5)
    number = F.col("id").cast("double")
    frames = [spark.range(30_000).select(F.lit(day(n)).cast("timestamp_ntz").alias("date_time"), v.alias("road_surface_temperature"))
              for n, v in ((1, F.sqrt(number)), (2, F.floor(number / 9000) * 50.0), (3, F.when(number > 9, 7.0)), (4, -number))]
    summaries = DailySummaries(spark, new_run_folder(spark, "summaries"))
    summaries.extend(frames[0].union(frames[1]))
    first = {tuple(r) for r in summaries.table().collect()}
    summaries.extend(frames[0].union(frames[2]).union(frames[3]))  # the first day has its summary already
    assert first < {tuple(r) for r in summaries.table().collect()}
    assert summaries.table().groupBy("day").count().agg(F.max("count")).first()[0] <= 2 * PARTS
    for a, b in ((1, 1), (1, 4), (2, 3), (3, 4)):
        values = np.concatenate([[r[1] for r in f.dropna().collect()] for f in frames[a - 1:b]])
        assert_within_a_hundredth(values, summaries.between(day(a), day(b)).first())
    assert summaries.between("2018-01-01", "2018-02-01").count() == 0
    assert DailySummaries(spark, new_run_folder(spark, "summaries")).by_months().count() == 0


def plain_split(values):
    """The same rule, one split at a time."""
    best = (0.0, None, 0.0)
    for n1 in range(14, len(values) - 13):
        a, b = np.array(values[:n1]), np.array(values[n1:])
        s = math.sqrt((((a - a.mean())**2).sum() + ((b - b.mean())**2).sum()) / (len(values) - 2))
        shift = abs(b.mean() - a.mean())
        score = shift / (s * math.sqrt(1 / len(a) + 1 / len(b))) if s else math.inf if shift else 0.0
        if score > best[0]:
            best = score, n1, shift
    if best[1] is None or best[0] < 4.5 or best[2] < 0.5:
        return [len(values)]
    return plain_split(values[:best[1]]) + plain_split(values[best[1]:])
