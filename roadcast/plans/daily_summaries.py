"""Percentiles of road temperature for any range of dates, from one small summary per day.

A summary cuts a day's values, in ascending order, into parts of equal weight and keeps each part's
greatest value and weight; a value that reaches over a cut is kept on its own. A sum of such
summaries misplaces a value by less than one part of each, so the error stays the same share of
the rows however many days are joined.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadcast.functions.timekeys import date_of
from roadcast.operators.sizing import broadcast_if_small
from roadcast.streaming.run_tables import RunTables

#: Parts of a summary, which has at most twice as many rows. Summaries of days and then of months are each off
#: by up to one part: together 0.8% of the rows.
PARTS = 250
MAX_DAYS = 1_000_000  # joined by broadcast
SHARES = {"p10_road": 0.1, "p50_road": 0.5, "p90_road": 0.9}


def summarise(weighted: DataFrame, by: str, parts: int = PARTS) -> DataFrame:
    """``by, value, n`` cut down to at most ``2 * parts`` rows for each ``by``. Equal values are added up before they are sorted."""
    values = weighted.groupBy(by, "value").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(by)
    upto = F.sum("n").over(whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    values = values.withColumn("upto", upto).withColumn("total", F.sum("n").over(whole))
    part = lambda rank: F.floor(rank * parts / F.col("total"))
    return (values.groupBy(by, part(F.col("upto") - F.col("n")).alias("first_part"), part(F.col("upto") - 1).alias("last_part"))
            .agg(F.max("value").alias("value"), F.sum("n").alias("n")).select(by, "value", "n"))


def percentiles_by_range(summaries: DataFrame, period: str) -> DataFrame:
    """``first_period, last_period, n_readings`` and percentiles of every range between two of the whole-numbered periods.

    A percentile is a value of the data whose rank is at most one part of the summaries too high.
    A task holds the summaries from one first period on."""
    least = summaries.agg(F.min(period)).first()[0]
    if least is None:
        least = 0
    starts = F.explode(F.sequence(F.lit(least).cast("int"), F.col(period).cast("int")))
    shares = list(SHARES.values())

    def ranges(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("value", kind="stable")
        values, weights, periods = rows["value"].to_numpy(), rows["n"].to_numpy(), rows[period].to_numpy()
        found = []
        for last in np.unique(periods) if (periods == key[0]).any() else ():
            upto = np.cumsum(np.where(periods <= last, weights, 0))
            ranks = [max(1, int(np.ceil(round(q * int(upto[-1]), 6)))) for q in shares]
            found.append((key[0], last, upto[-1], *values[np.searchsorted(upto, ranks)]))
        return pd.DataFrame(found, columns=["first_period", "last_period", "n_readings", *SHARES])

    schema = "first_period int, last_period int, n_readings bigint, " + ", ".join(f"{c} double" for c in SHARES)
    return summaries.select(starts.alias("first_period"), period, "value", "n").groupBy("first_period").applyInPandas(ranges, schema)


class DailySummaries:
    """The published summaries, one set of rows per calendar day, to which later days are added."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = RunTables(spark, folder)

    def table(self) -> DataFrame:
        return self.store.read("summaries", "day date, value double, n bigint")

    def extend(self, readings: DataFrame) -> None:
        """Summarise the days that have no summary yet. A day is complete once it has one: later readings of it don't count."""
        counted = readings.select(date_of("date_time").alias("day"), F.col("road_surface_temperature").alias("value"), F.lit(1).alias("n")).dropna(subset=["day", "value"])
        known = broadcast_if_small(self.table().select("day").distinct(), MAX_DAYS)
        self.store.append(summaries=summarise(counted.join(known, "day", "left_anti"), "day"))

    def between(self, first_day, last_day) -> DataFrame:
        """``n_readings`` and percentiles of the days from ``first_day`` through ``last_day``; no row if none has readings."""
        days = self.table().where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
        return percentiles_by_range(summarise(days.withColumn("period", F.lit(0)), "period"), "period").drop("first_period", "last_period")

    def by_months(self) -> DataFrame:
        """``first_month, last_month, n_readings`` and percentiles for every range from one month with readings to another."""
        months = self.table().withColumn("month", F.year("day") * 12 + F.month("day") - 1)
        month = lambda c: F.make_date(F.floor(F.col(c) / 12).cast("int"), F.col(c) % 12 + 1, F.lit(1))
        return percentiles_by_range(summarise(months, "month"), "month").select(
            month("first_period").alias("first_month"), month("last_period").alias("last_month"), "n_readings", *SHARES)
