"""Jobs over delivered CSV objects (the ``csv_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from roadcast.jobs.profile import REPORT_DIGITS, WEEKDAY_HOUR_PROFILE_SQL
from roadcast.jobs.sqlparts import CURRENT_LINES_CTE, parse_time_sql, typed_incidents_sql, typed_readings_sql
from roadcast.operators.aggregate import rounded
from roadcast.plans import ingest as plan
from roadcast.plans.profile import weekday_hour_profile
from roadcast.sources import csv_objects, tables
from roadcast.sources.object_store import ObjectStore
from roadcast.storage import new_run_folder, publish, write_table


class LinesLost(RuntimeError):
    """Typed plus quarantined lines do not add up to the input lines."""


SCAN_READINGS_CSV_SQL = f"""
WITH {CURRENT_LINES_CTE.strip()}
SELECT StationName, StationLocation, DateTime, RecordId, RoadSurfaceTemperature, AirTemperature
FROM ({typed_readings_sql("current_lines")}) WHERE reject IS NULL
"""

SCAN_INCIDENTS_CSV_SQL = f"""
WITH {CURRENT_LINES_CTE.strip()}
SELECT EventId, Date, Longitude, Latitude
FROM ({typed_incidents_sql("current_lines")}) WHERE reject IS NULL
"""

CSV_WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {CURRENT_LINES_CTE.strip()},
station_readings AS (
  SELECT DateTime AS date_time, RoadSurfaceTemperature AS road_surface_temperature,
         AirTemperature AS air_temperature
  FROM ({typed_readings_sql("current_lines")}) WHERE reject IS NULL
), traffic_incidents AS (
  SELECT EventId AS event_id, Date AS event_date
  FROM ({typed_incidents_sql("current_lines")}) WHERE reject IS NULL
), profile AS ({WEEKDAY_HOUR_PROFILE_SQL.strip().replace("WITH ", "WITH ", 1)})
SELECT * FROM profile ORDER BY dow, hour
"""

READINGS_QUARANTINE_SQL = f"""
WITH {CURRENT_LINES_CTE.strip()}
SELECT object_name, line_no, line, reject AS reason
FROM ({typed_readings_sql("current_lines")}) WHERE reject IS NOT NULL
"""

INCIDENTS_QUARANTINE_SQL = f"""
WITH {CURRENT_LINES_CTE.strip()}
SELECT object_name, line_no, line,
       coalesce(reject, CASE WHEN {parse_time_sql("Date")} IS NULL THEN 'bad_time' END) AS reason
FROM ({typed_incidents_sql("current_lines")})
WHERE coalesce(reject, CASE WHEN {parse_time_sql("Date")} IS NULL THEN 'bad_time' END) IS NOT NULL
"""

DELIVERY_MANIFEST_SQL = f"""
WITH rejected AS (
  SELECT object_name, delivered_at, count(*) FILTER (WHERE reject IS NOT NULL) AS n_rejected
  FROM ({typed_readings_sql("csv_lines")} UNION ALL {typed_incidents_sql("csv_lines").replace(
      "EventId, f[2] AS Date, ", "EventId, f[2] AS Date, NULL AS c5, ").replace(
      "AS Latitude,", "AS Latitude, NULL AS c8,")})
  GROUP BY 1, 2
), per AS (
  SELECT object_name, delivered_at, split_part(object_name, '/', 1) AS kind, count(*) AS n_lines,
         count(*) FILTER (WHERE line = '') AS n_blank
  FROM csv_lines GROUP BY 1, 2, 3
)
SELECT p.object_name, p.delivered_at, kind, n_lines, n_blank, coalesce(n_rejected, 0) AS n_rejected,
       p.delivered_at = max(p.delivered_at) OVER (PARTITION BY p.object_name) AS is_latest
FROM per p LEFT JOIN rejected r USING (object_name, delivered_at)
ORDER BY 1, 2
"""

LATE_DELIVERY_REPORT_SQL = f"""
WITH typed AS (
  SELECT object_name, delivered_at,
         date_diff('microsecond', DateTime, delivered_at) / 3600000000.0 AS lag_hours
  FROM ({typed_readings_sql("csv_lines")}) WHERE reject IS NULL AND DateTime IS NOT NULL
), deliveries AS (
  SELECT DISTINCT object_name, delivered_at FROM csv_lines WHERE object_name LIKE 'conditions/%'
)
SELECT object_name, delivered_at, count(lag_hours) AS n_typed,
       count(*) FILTER (WHERE lag_hours > 48) AS n_late, CAST(round(CAST(max(lag_hours) AS DECIMAL(38, 10)), 6) AS DOUBLE) AS max_lag_hours
FROM deliveries LEFT JOIN typed USING (object_name, delivered_at)
GROUP BY 1, 2 ORDER BY 1, 2
"""

READINGS_MERGE_BY_RECORD_SQL = f"""
SELECT RecordId, StationName, StationLocation, DateTime, RoadSurfaceTemperature, AirTemperature,
       object_name, delivered_at
FROM ({typed_readings_sql("csv_lines")})
WHERE reject IS NULL AND RecordId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY RecordId ORDER BY delivered_at DESC, line_no DESC, object_name DESC) = 1
"""


def scan_readings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from the current content of every readings object (headers checked,
    explicit schema, untypeable lines dropped), written as a table."""
    typed = csv_objects.scan_readings(tables.csv_lines(spark, tables_dir))
    return publish(typed, "scan_readings_csv")


def scan_incidents_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed incidents (time kept as text) from the current content of every incident
    object, written as a table."""
    typed = csv_objects.scan_incidents(tables.csv_lines(spark, tables_dir))
    return publish(typed, "scan_incidents_csv")


def csv_weekday_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday-hour profile computed from the raw delivered CSV objects."""
    return weekday_hour_report_from_lines(tables.csv_lines(spark, tables_dir))


def weekday_hour_report_from_lines(lines: DataFrame) -> DataFrame:
    """Type both kinds of objects by their fixed schemas, drop bad rows, build the
    profile and write it as a table."""
    readings = csv_objects.as_station_readings(csv_objects.scan_readings(lines))
    incidents = csv_objects.as_traffic_incidents(csv_objects.scan_incidents(lines))
    profile = weekday_hour_profile(readings, incidents, digits=REPORT_DIGITS)
    return publish(profile, "csv_weekday_hour_report", order_by=["dow", "hour"])


def weekday_hour_report_from_store(spark: SparkSession, store: ObjectStore, readings_objects: list[str],
                                   incident_objects: list[str], incident_store: ObjectStore | None = None) -> DataFrame:
    """The weekday-hour profile from CSV objects in a store, addressed by bucket and
    object name; endpoint, keys and TLS come with ``store``. Incidents may lie in a store of
    their own, ``incident_store``. Headers are checked, both
    files are typed by their fixed schemas with bad rows dropped, and the profile is
    written as a table."""
    readings = csv_objects.as_station_readings(store.read_readings(spark, readings_objects))
    incidents = csv_objects.as_traffic_incidents((incident_store or store).read_incidents(spark, incident_objects))
    profile = weekday_hour_profile(readings, incidents, digits=REPORT_DIGITS)
    return publish(profile, "csv_weekday_hour_report", order_by=["dow", "hour"])


def delivery_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered object version: kind, line counts, rejected lines, is_latest."""
    return plan.delivery_manifest(tables.csv_lines(spark, tables_dir))


def _ingest_with_quarantine(job: str, content: DataFrame, typed_cols: list[str],
                            reason: str = "reason") -> DataFrame:
    """Write a typed table and a quarantine table, and return the quarantine.

    One pass over the input types every line and writes it to a staging table, from
    which both tables are taken: no line can be in both. Lines are counted as they
    are read; the tables must hold as many.
    """
    spark = content.sparkSession
    folder = new_run_folder(spark, job)
    status = F.when(F.col(reason).isNull(), F.lit("typed")).otherwise(F.lit("quarantine"))
    read = Observation()
    content = content.observe(read, F.count(F.lit(1)).alias("lines"))
    staged = write_table(content.withColumn("status", status), folder + "/lines", partition_by=["status"])
    typed = write_table(staged.where(F.col("status") == "typed").select(*typed_cols), folder + "/typed")
    quarantine = write_table(staged.where(F.col("status") == "quarantine").select(
        "object_name", "line_no", "line", F.col(reason).alias("reason")), folder + "/quarantine")
    n_in, n_typed, n_quarantined = read.get["lines"], typed.count(), quarantine.count()
    if n_in != n_typed + n_quarantined:
        raise LinesLost(f"{n_in} lines in, {n_typed} typed and {n_quarantined} quarantined")
    return quarantine


def readings_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest current readings objects: write the typed table and the quarantine of
    untypeable lines with their reason, check no line was lost, return the quarantine."""
    _, _, content = plan.readings_typed_and_quarantine(tables.csv_lines(spark, tables_dir))
    return _ingest_with_quarantine("readings_ingest", content,
                                   ["object_name", "line_no", *csv_objects.READINGS_COLUMNS], reason="reject")


def incidents_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest current incident objects: write the typed table with parsed times and the
    quarantine (field_count, bad_value, bad_time), check no line was lost, return the
    quarantine."""
    _, _, content = plan.incidents_typed_and_quarantine(tables.csv_lines(spark, tables_dir))
    return _ingest_with_quarantine("incidents_ingest", content,
                                   ["object_name", "line_no", "EventId", "Date", "event_time", "Longitude",
                                    "Latitude"])


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readings delivery: typed lines, lines measured over two days before delivery,
    and the largest lag in hours."""
    out = plan.late_delivery_report(tables.csv_lines(spark, tables_dir))
    return out.withColumn("max_lag_hours", rounded(F.col("max_lag_hours"), REPORT_DIGITS))


def readings_merge_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every readings delivery into a table keyed by RecordId (newest delivery,
    then highest line, wins) and write the merged table. The table on disk also has ``line_no``, by which a later merge breaks ties."""
    merged = plan.merge_readings_by_record(None, tables.csv_lines(spark, tables_dir))
    return publish(merged, "readings_merge_by_record").drop("line_no")
