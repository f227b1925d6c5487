"""Jobs exposing the profile's building blocks one at a time, each over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.functions.timekeys import (
    ANALYSIS_END, ANALYSIS_START, date_of, hour_of, iso_dow, parse_incident_time, weekday_name,
)
from roadcast.jobs.profile import REPORT_DIGITS, WEEKDAY_HOUR_PROFILE_SQL, WEEKDAY_HOUR_SERIES_SQL
from roadcast.jobs.sqlparts import IN_2017_SQL, PARSED_INCIDENTS_CTE, WEEKDAY_NAME_SQL
from roadcast.operators import aggregate as agg
from roadcast.operators.relational import ANALYSIS_YEAR_SQL, filter_time_range as range_filter
from roadcast.operators.relational import project_measures as narrow, query
from roadcast.plans import profile as plan
from roadcast.sources import tables

_RANGE = IN_2017_SQL.format(c="date_time")

READINGS_IN_RANGE_SQL = f"SELECT * FROM station_readings WHERE {_RANGE}"

PROJECT_MEASURES_SQL = "SELECT date_time, road_surface_temperature, air_temperature FROM station_readings"

PARSE_INCIDENT_TIME_SQL = f"""
WITH {PARSED_INCIDENTS_CTE.strip()}
SELECT event_id, event_date, event_time FROM parsed_incidents
"""

DERIVE_DATE_SQL = "SELECT record_id, date_time, CAST(date_time AS DATE) AS reading_date FROM station_readings"

DERIVE_WEEKDAY_SQL = f"""
SELECT record_id, date_time, CAST(isodow(date_time) AS INT) AS dow,
       {WEEKDAY_NAME_SQL.format(dow="CAST(isodow(date_time) AS INT)")} AS weekday
FROM station_readings
"""

DERIVE_HOUR_SQL = "SELECT record_id, date_time, CAST(hour(date_time) AS INT) AS hour FROM station_readings"

BUCKET_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(date_time) AS INT) AS dow, {WEEKDAY_NAME_SQL.format(dow="CAST(isodow(date_time) AS INT)")}
       AS weekday, count(*) AS n_rows
FROM station_readings WHERE {_RANGE} GROUP BY 1, 2 ORDER BY 1
"""

HOURLY_MEAN_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(date_time) AS INT) AS dow, {WEEKDAY_NAME_SQL.format(dow="CAST(isodow(date_time) AS INT)")}
       AS weekday, CAST(hour(date_time) AS INT) AS hour,
       CAST(round(CAST(avg(road_surface_temperature) AS DECIMAL(38, 10)), 6) AS DOUBLE) AS avg_road_temp,
       CAST(round(CAST(avg(air_temperature) AS DECIMAL(38, 10)), 6) AS DOUBLE) AS avg_air_temp
FROM station_readings WHERE {_RANGE} GROUP BY 1, 2, 3 ORDER BY 1, 3
"""

HOURLY_COUNT_BY_WEEKDAY_SQL = f"""
WITH {PARSED_INCIDENTS_CTE.strip()}
SELECT CAST(isodow(event_time) AS INT) AS dow, {WEEKDAY_NAME_SQL.format(dow="CAST(isodow(event_time) AS INT)")}
       AS weekday, CAST(hour(event_time) AS INT) AS hour, count(*) AS incident_count
FROM parsed_incidents WHERE event_time IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 3
"""

ALIGN_PROFILES_SQL = WEEKDAY_HOUR_PROFILE_SQL
ORDERED_SERIES_SQL = WEEKDAY_HOUR_SERIES_SQL


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis-year readings query run as SQL over the readings named ``Roads``."""
    roads = tables.readings(spark, tables_dir).withColumnRenamed("date_time", "DateTime")
    out = query(spark, ANALYSIS_YEAR_SQL, {"start": ANALYSIS_START, "end": ANALYSIS_END}, Roads=roads)
    return out.withColumnRenamed("DateTime", "date_time")


def filter_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from 2017-01-01 00:00:00 through 2017-12-31 23:59:59, both included."""
    return range_filter(tables.readings(spark, tables_dir), "date_time")


def project_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings narrowed to their time and the two temperatures."""
    return narrow(tables.readings(spark, tables_dir), "date_time",
                  ["road_surface_temperature", "air_temperature"])


def parse_incident_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident with its time text parsed (null when unreadable)."""
    inc = tables.incidents(spark, tables_dir)
    return inc.select("event_id", "event_date", parse_incident_time("event_date").alias("event_time"))


def derive_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's wall-clock calendar date."""
    r = tables.readings(spark, tables_dir)
    return r.select("record_id", "date_time", date_of("date_time").alias("reading_date"))


def derive_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's ISO weekday number and upper-case name."""
    r = tables.readings(spark, tables_dir)
    return r.select("record_id", "date_time", iso_dow("date_time").alias("dow"),
                    weekday_name(iso_dow("date_time")).alias("weekday"))


def derive_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's hour of day."""
    r = tables.readings(spark, tables_dir)
    return r.select("record_id", "date_time", hour_of("date_time").alias("hour"))


def bucket_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2017 readings per ISO weekday."""
    r = range_filter(tables.readings(spark, tables_dir).select("date_time"), "date_time")
    return agg.weekday_buckets(r, "date_time").orderBy("dow")


def hourly_mean_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean road and air temperature of 2017 readings per weekday and hour."""
    means = agg.hourly_means(plan.counted_readings(tables.readings(spark, tables_dir)), "date_time",
                             plan.MEASURES, REPORT_DIGITS)
    return means.select("dow", weekday_name("dow").alias("weekday"), "hour", "avg_road_temp",
                        "avg_air_temp").orderBy("dow", "hour")


def hourly_count_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed incidents of every year per weekday and hour."""
    counts = agg.hourly_counts(plan.parsed_incidents(tables.incidents(spark, tables_dir), any_year=True), "event_time")
    return counts.select("dow", weekday_name("dow").alias("weekday"), "hour",
                         "incident_count").orderBy("dow", "hour")


def align_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means and hourly counts put on one weekday-hour axis (full outer join)."""
    means = agg.hourly_means(plan.counted_readings(tables.readings(spark, tables_dir)), "date_time",
                             plan.MEASURES, REPORT_DIGITS)
    counts = agg.hourly_counts(plan.parsed_incidents(tables.incidents(spark, tables_dir), any_year=True), "event_time")
    return agg.align_profiles(means, counts).select(*agg.PROFILE_COLUMNS).orderBy("dow", "hour")


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile as chart points, panel by panel, Monday first, by hour."""
    profile = plan.weekday_hour_profile(tables.readings(spark, tables_dir), tables.incidents(spark, tables_dir),
                                        digits=REPORT_DIGITS)
    return plan.to_series(profile)
