"""Jobs on feed quality: repeats, incident reduction, time audit, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.jobs.profile import REPORT_DIGITS
from roadcast.jobs.sqlparts import STATION_KEY_SQL, parse_time_sql
from roadcast.plans import quality as plan
from roadcast.sources import tables

DISTINCT_READINGS_SQL = """
SELECT station_name, station_location, date_time, record_id, road_surface_temperature, air_temperature,
       count(*) AS n_copies
FROM station_readings GROUP BY ALL
"""

DISTINCT_INCIDENTS_SQL = """
WITH ranked AS (
  SELECT event_id, event_date, longitude, latitude,
         count(*) OVER (PARTITION BY event_id) AS n_reports,
         row_number() OVER (PARTITION BY event_id ORDER BY event_date NULLS FIRST,
                            longitude NULLS FIRST, latitude NULLS FIRST) AS rn
  FROM traffic_incidents
), variants AS (
  SELECT event_id, count(*) AS n_variants
  FROM (SELECT DISTINCT event_id, event_date, longitude, latitude FROM traffic_incidents) GROUP BY 1
)
SELECT event_id, event_date, longitude, latitude, n_reports, n_variants
FROM ranked JOIN variants USING (event_id) WHERE rn = 1
"""

HOUR_FROM_TEXT_SQL = """
SELECT event_id, event_date,
       try_cast(nullif(regexp_extract(event_date, '^[^ :]* ([0-9]+):', 1), '') AS INTEGER) AS hour_text
FROM traffic_incidents
"""

INCIDENT_TIME_AUDIT_SQL = f"""
SELECT time_class, count(*) AS n_rows, count(DISTINCT event_id) AS n_event_ids
FROM (SELECT event_id,
        CASE WHEN event_date IS NULL OR event_date = '' THEN 'missing'
             WHEN {parse_time_sql("event_date")} IS NOT NULL THEN 'parsed' ELSE 'unparsable' END AS time_class
      FROM traffic_incidents)
GROUP BY 1 ORDER BY 1
"""

_KEY = STATION_KEY_SQL.format(c="station_name")

READING_QUALITY_SUMMARY_SQL = f"""
WITH d AS (
  SELECT {_KEY} AS station_key, record_id, count(*) AS n_copies,
         date_time IS NULL AS nt, road_surface_temperature IS NULL AS nr, air_temperature IS NULL AS na,
         (road_surface_temperature IS NOT NULL AND road_surface_temperature NOT BETWEEN -60.0 AND 160.0)
         OR (air_temperature IS NOT NULL AND air_temperature NOT BETWEEN -60.0 AND 160.0) AS bad
  FROM station_readings
  GROUP BY station_name, station_location, date_time, record_id, road_surface_temperature, air_temperature
), s AS (
  SELECT station_key, CAST(sum(n_copies) AS BIGINT) AS n_rows,
         CAST(sum(n_copies) FILTER (WHERE nt) AS BIGINT) AS n_null_time,
         CAST(sum(n_copies) FILTER (WHERE nr) AS BIGINT) AS n_null_road,
         CAST(sum(n_copies) FILTER (WHERE na) AS BIGINT) AS n_null_air,
         CAST(sum(n_copies) - count(*) AS BIGINT) AS n_repeat_rows,
         CAST(sum(n_copies) FILTER (WHERE bad) AS BIGINT) AS n_implausible
  FROM d GROUP BY 1
), c AS (
  SELECT station_key, count(*) AS n_conflicting_ids
  FROM (SELECT station_key, record_id FROM d WHERE record_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2)
  GROUP BY 1
)
SELECT station_key, n_rows, coalesce(n_null_time, 0) AS n_null_time, coalesce(n_null_road, 0) AS n_null_road,
       coalesce(n_null_air, 0) AS n_null_air, n_repeat_rows, coalesce(n_conflicting_ids, 0) AS n_conflicting_ids,
       coalesce(n_implausible, 0) AS n_implausible
FROM s LEFT JOIN c USING (station_key) ORDER BY 1
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH r AS (
  SELECT record_id, {_KEY} AS station_key, date_time, road_surface_temperature,
         avg(road_surface_temperature) OVER slot AS slot_mean,
         stddev_pop(road_surface_temperature) OVER slot AS slot_std
  FROM station_readings
  WHERE date_time IS NOT NULL AND road_surface_temperature IS NOT NULL
  WINDOW slot AS (PARTITION BY {_KEY}, isodow(date_time), hour(date_time))
)
SELECT record_id, station_key, date_time, road_surface_temperature, CAST(round(CAST(slot_mean AS DECIMAL(38, 10)), 6) AS DOUBLE) AS slot_mean,
       CAST(round(CAST(slot_std AS DECIMAL(38, 10)), 6) AS DOUBLE) AS slot_std, CAST(round(CAST((road_surface_temperature - slot_mean) / slot_std AS DECIMAL(38, 10)), 6) AS DOUBLE) AS z
FROM r WHERE slot_std > 0 AND abs(road_surface_temperature - slot_mean) > 4 * slot_std
"""


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct readings row once, with how many copies arrived."""
    return plan.distinct_readings(tables.readings(spark, tables_dir))


def distinct_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per incident number with its report and variant counts."""
    return plan.distinct_incidents(tables.incidents(spark, tables_dir))


def hour_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident with the hour as written in its time text."""
    return plan.hour_from_text(tables.incidents(spark, tables_dir))


def incident_time_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident rows whose time text is missing, parsed or unparsable."""
    return plan.incident_time_audit(tables.incidents(spark, tables_dir))


def reading_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: missing values, repeats, conflicting record numbers, implausible values."""
    return plan.reading_quality_summary(tables.readings(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings over four standard deviations from their station's weekday-hour mean."""
    return plan.temperature_anomalies(tables.readings(spark, tables_dir), digits=REPORT_DIGITS)
