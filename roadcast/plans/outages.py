"""Outages of stations, and what happened near them meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadcast.functions.timekeys import date_of, wall_micros
from roadcast.operators.sequences import consecutive_gaps
from roadcast.operators.stations import attach_station, stations_within
from roadcast.plans.profile import parsed_incidents


def station_outages(readings: DataFrame, stations: DataFrame, times_median: float = 10.0) -> DataFrame:
    """``station_id, outage_start, outage_end``: pauses between a station's readings that are longer
    than ``times_median`` times the median of all its pauses.

    Stations report at their own pace, so a fixed limit would miss some outages and invent others."""
    times = attach_station(readings.select("station_name", "date_time"), stations).select("station_id", "date_time")
    pause = (wall_micros("gap_end") - wall_micros("gap_start")).alias("pause")
    pauses = consecutive_gaps(times, "station_id", "date_time", 0).select("station_id", "gap_start", "gap_end", pause)
    usual = pauses.groupBy("station_id").agg(F.median("pause").alias("usual"))
    return pauses.join(usual, "station_id").where(F.col("pause") > times_median * F.col("usual")).select(
        "station_id", F.col("gap_start").alias("outage_start"), F.col("gap_end").alias("outage_end"))


def incidents_during_outages(readings: DataFrame, incidents: DataFrame, stations: DataFrame, times_median: float = 10.0,
                             radius_km: float = 5.0) -> DataFrame:
    """Each outage with ``n_incidents``: distinct incidents within ``radius_km`` of the station, strictly between
    its last reading before and its first reading after.

    Outages are listed under each day that they touch and an incident under its own, so that
    both meet by station and day, and only once."""
    outages = station_outages(readings, stations, times_median)
    located = incidents.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    near = stations_within(parsed_incidents(located, ("event_id", "latitude", "longitude")).distinct(), stations, radius_km)
    near = near.select("station_id", "event_id", "event_time", date_of("event_time").alias("day"))
    days = outages.withColumn("day", F.explode(F.sequence(date_of("outage_start"), date_of("outage_end"))))
    met = (days.join(near, ["station_id", "day"])
           .where((F.col("event_time") > F.col("outage_start")) & (F.col("event_time") < F.col("outage_end")))
           .groupBy("station_id", "outage_start").agg(F.count_distinct("event_id").alias("n_incidents")))
    return outages.join(met, ["station_id", "outage_start"], "left").select(
        "station_id", "outage_start", "outage_end", F.coalesce("n_incidents", F.lit(0)).alias("n_incidents"))
