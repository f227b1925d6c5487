"""Streaming and incremental jobs over the project's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.jobs.ingest import SCAN_READINGS_CSV_SQL
from roadcast.jobs.profile import REPORT_DIGITS, WEEKDAY_HOUR_PROFILE_SQL
from roadcast.jobs.sqlparts import PARSED_INCIDENTS_CTE, WEEKDAY_NAME_SQL, typed_readings_sql
from roadcast.sources import tables
from roadcast.storage import new_run_folder
from roadcast.streaming.conditions_stream import run_conditions_stream
from roadcast.streaming.incremental import DeliveryIngest
from roadcast.streaming.profile_stream import run_incident_count_stream, run_profile_stream
from roadcast.streaming.report_revisions import ReportRevisions
from roadcast.streaming.silent_stations import SilenceWatch
from roadcast.streaming.version_history import VersionHistory

STREAMING_WEEKDAY_HOUR_PROFILE_SQL = WEEKDAY_HOUR_PROFILE_SQL

STREAMING_INCIDENT_COUNTS_SQL = f"""
WITH {PARSED_INCIDENTS_CTE.strip()}
SELECT CAST(isodow(event_time) AS INT) AS dow, {WEEKDAY_NAME_SQL.format(dow="CAST(isodow(event_time) AS INT)")}
       AS weekday, CAST(hour(event_time) AS INT) AS hour, count(*) AS incident_count
FROM parsed_incidents WHERE event_time IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 3
"""

INCREMENTAL_OBJECT_INGEST_SQL = SCAN_READINGS_CSV_SQL.replace(
    "SELECT StationName,", "SELECT object_name, StationName,", 1)

_VERSION_FIELDS = "StationName, StationLocation, DateTime, RoadSurfaceTemperature, AirTemperature"

READINGS_VERSION_HISTORY_SQL = f"""
WITH delivered AS (
  SELECT * FROM ({typed_readings_sql("csv_lines")}) WHERE reject IS NULL AND RecordId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY RecordId, delivered_at, object_name ORDER BY line_no DESC) = 1
), compared AS (
  SELECT *, row({_VERSION_FIELDS}) AS fields, lag(row({_VERSION_FIELDS})) OVER in_order AS before, row_number() OVER in_order AS n
  FROM delivered WINDOW in_order AS (PARTITION BY RecordId ORDER BY delivered_at, object_name)
), opened AS (SELECT * FROM compared WHERE n = 1 OR fields IS DISTINCT FROM before)
SELECT RecordId, CAST(row_number() OVER in_order AS INTEGER) AS version_no, {_VERSION_FIELDS}, object_name,
       delivered_at AS valid_from, lead(delivered_at) OVER in_order AS valid_to
FROM opened WINDOW in_order AS (PARTITION BY RecordId ORDER BY delivered_at, object_name)
"""


def _stream_path(tables_dir: str, name: str) -> str:
    """A table's path as a pattern: a stream takes a folder of files or a single file only through one."""
    return tables.table_path(tables_dir, name)[:-1] + "[t]"


def streaming_weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2017 weekday-hour profile kept by a streaming aggregation over the readings
    and incident files, with progress and state in a checkpoint."""
    state = new_run_folder(spark, "streaming_weekday_hour_profile")
    return run_profile_stream(spark, _stream_path(tables_dir, "station_readings"),
                              _stream_path(tables_dir, "traffic_incidents"), state, digits=REPORT_DIGITS)


def streaming_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running incident counts per weekday and hour over the incident files as a stream."""
    state = new_run_folder(spark, "streaming_incident_counts")
    return run_incident_count_stream(spark, _stream_path(tables_dir, "traffic_incidents"), state)


def streaming_hourly_conditions_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly network means from readings deliveries as a stream that closes each hour after a watermark and drops
    rows arriving later, with progress and open hours kept for the next run."""
    state = new_run_folder(spark, "streaming_hourly_conditions")
    return run_conditions_stream(spark, _stream_path(tables_dir, "csv_lines"), state, digits=REPORT_DIGITS)


def incremental_object_ingest(spark: SparkSession, tables_dir: str, deliveries_per_run: int | None = None) -> DataFrame:
    """Ingest all pending readings deliveries exactly once (or so many per run), each
    redelivered object replacing its earlier rows; returns the final table."""
    ingest = DeliveryIngest(spark, new_run_folder(spark, "incremental_object_ingest"))
    ingest.run_all(tables.csv_lines(spark, tables_dir), deliveries_per_run)
    return ingest.table()


def readings_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each delivered reading with the time for which it was valid, kept as a table that later
    deliveries continue."""
    history = VersionHistory(spark, new_run_folder(spark, "readings_version_history"))
    history.extend(tables.csv_lines(spark, tables_dir))
    return history.table()


def silent_station_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that fell silent for over six hours while others reported: when the alarm was raised and cleared."""
    watch = SilenceWatch(tables.stations(spark, tables_dir), new_run_folder(spark, "silent_station_alarms"))
    watch.follow(_stream_path(tables_dir, "csv_lines"))
    return watch.alarms()


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each delivery changed the weekday-hour report, slot by slot. The log is kept as a table that later deliveries
    continue, and gives the report after any delivery."""
    revisions = ReportRevisions(spark, new_run_folder(spark, "report_revisions"), REPORT_DIGITS)
    revisions.extend(tables.csv_lines(spark, tables_dir))
    return revisions.log()
