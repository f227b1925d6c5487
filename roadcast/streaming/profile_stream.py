"""The weekday-hour profile and incident counts kept current over streams.

Readings and incidents are read as file streams (new Parquet files in a folder).
Both feed one running aggregation keyed by (dow, hour): sums and counts for the
means, and the incident count. No watermark is set, so late rows are never
dropped; the state is at most 168 keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadcast.functions.timekeys import (
    ANALYSIS_END, ANALYSIS_START, hour_of, in_range, iso_dow, parse_incident_time, weekday_name,
)
from roadcast.operators.aggregate import rounded
from roadcast.schemas import STATION_READINGS_SCHEMA, TRAFFIC_INCIDENTS_SCHEMA
from roadcast.streaming.sinks import compact, current_rows, run_available


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def incident_count_updates(incidents: DataFrame) -> DataFrame:
    """Running incident counts per (dow, hour); unreadable times are left out, never fatal."""
    t = parse_incident_time("event_date", any_year=True)
    keyed = incidents.select(iso_dow(t).alias("dow"), hour_of(t).alias("hour")).where(F.col("dow").isNotNull())
    return keyed.groupBy("dow", "hour").agg(F.count(F.lit(1)).alias("incident_count"))


def profile_updates(readings: DataFrame, incidents: DataFrame, start: str = ANALYSIS_START,
                    end: str = ANALYSIS_END) -> DataFrame:
    """Running sums and counts per (dow, hour) from both streams in one aggregation."""
    r = readings.where(in_range("date_time", start, end)).select(
        iso_dow("date_time").alias("dow"), hour_of("date_time").alias("hour"),
        F.col("road_surface_temperature").alias("road"), F.col("air_temperature").alias("air"),
        F.lit(1).alias("is_reading"), F.lit(0).alias("is_incident"))
    t = parse_incident_time("event_date", any_year=True)
    i = incidents.select(iso_dow(t).alias("dow"), hour_of(t).alias("hour"),
                         F.lit(None).cast("double").alias("road"), F.lit(None).cast("double").alias("air"),
                         F.lit(0).alias("is_reading"), F.lit(1).alias("is_incident")
                         ).where(F.col("dow").isNotNull())
    both = r.unionByName(i)
    return both.groupBy("dow", "hour").agg(
        F.sum("road").alias("road_sum"), F.count("road").alias("road_n"),
        F.sum("air").alias("air_sum"), F.count("air").alias("air_n"),
        F.sum("is_reading").alias("n_readings"), F.sum("is_incident").alias("n_incidents"))


def profile_from_state(state: DataFrame, digits: int | None = None) -> DataFrame:
    """Turn running sums and counts into the profile table."""
    def mean(s, n):
        return rounded(F.when(F.col(n) > 0, F.col(s) / F.col(n)), digits)
    return state.select(
        "dow", weekday_name("dow").alias("weekday"), "hour",
        F.when(F.col("n_readings") > 0, mean("road_sum", "road_n")).alias("avg_road_temp"),
        F.when(F.col("n_readings") > 0, mean("air_sum", "air_n")).alias("avg_air_temp"),
        F.when(F.col("n_incidents") > 0, F.col("n_incidents")).cast("bigint").alias("incident_count"),
    ).orderBy("dow", "hour")


def run_profile_stream(spark: SparkSession, readings_folder: str, incidents_folder: str, state_folder: str,
                       readings_glob: str | None = None, incidents_glob: str | None = None,
                       max_files_per_trigger: int | None = None, digits: int | None = None) -> DataFrame:
    """Process all readings and incident files available now into the running profile.

    ``state_folder`` holds the checkpoint and the profile's change log; calling this
    again with the same folder resumes without counting any row twice.
    """
    readings = file_stream(spark, readings_folder, STATION_READINGS_SCHEMA, readings_glob, max_files_per_trigger)
    incidents = file_stream(spark, incidents_folder, TRAFFIC_INCIDENTS_SCHEMA, incidents_glob,
                            max_files_per_trigger)
    run_available(profile_updates(readings, incidents), state_folder + "/checkpoint", state_folder + "/profile")
    compact(spark, state_folder + "/profile", ["dow", "hour"])
    return profile_from_state(current_rows(spark, state_folder + "/profile", ["dow", "hour"]), digits)


def run_incident_count_stream(spark: SparkSession, incidents_folder: str, state_folder: str,
                              glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all incident files available now into running counts per weekday and hour."""
    incidents = file_stream(spark, incidents_folder, TRAFFIC_INCIDENTS_SCHEMA, glob, max_files_per_trigger)
    run_available(incident_count_updates(incidents), state_folder + "/checkpoint", state_folder + "/counts")
    compact(spark, state_folder + "/counts", ["dow", "hour"])
    counts = current_rows(spark, state_folder + "/counts", ["dow", "hour"])
    return counts.select("dow", weekday_name("dow").alias("weekday"), "hour",
                         F.col("incident_count").cast("bigint")).orderBy("dow", "hour")
