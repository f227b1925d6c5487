"""Jobs for the weekday-hour profile and its chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.jobs.sqlparts import IN_2017_SQL, PARSED_INCIDENTS_CTE, WEEKDAY_NAME_SQL
from roadcast.plans import profile as plan
from roadcast.sources import tables
from roadcast.storage import publish

# Reported floating-point results are rounded to this many decimal places, so a
# result does not depend on how rows were partitioned when summed.
REPORT_DIGITS = 6

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {PARSED_INCIDENTS_CTE.strip()},
means AS (
  SELECT CAST(isodow(date_time) AS INT) AS dow, CAST(hour(date_time) AS INT) AS hour,
         CAST(round(CAST(avg(road_surface_temperature) AS DECIMAL(38, 10)), 6) AS DOUBLE) AS avg_road_temp,
         CAST(round(CAST(avg(air_temperature) AS DECIMAL(38, 10)), 6) AS DOUBLE) AS avg_air_temp
  FROM station_readings WHERE {IN_2017_SQL.format(c="date_time")}
  GROUP BY 1, 2
), counts AS (
  SELECT CAST(isodow(event_time) AS INT) AS dow, CAST(hour(event_time) AS INT) AS hour,
         count(*) AS incident_count
  FROM parsed_incidents WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT dow, {WEEKDAY_NAME_SQL.format(dow="dow")} AS weekday, hour, avg_road_temp, avg_air_temp,
       incident_count
FROM means FULL JOIN counts USING (dow, hour)
ORDER BY dow, hour
"""

WEEKDAY_HOUR_SERIES_SQL = f"""
WITH profile AS ({WEEKDAY_HOUR_PROFILE_SQL})
SELECT 1 AS panel, 'air_temp' AS measure, dow, weekday, hour, avg_air_temp AS value
FROM profile WHERE avg_air_temp IS NOT NULL
UNION ALL
SELECT 2, 'road_temp', dow, weekday, hour, avg_road_temp FROM profile WHERE avg_road_temp IS NOT NULL
UNION ALL
SELECT 3, 'incidents', dow, weekday, hour, CAST(incident_count AS DOUBLE)
FROM profile WHERE incident_count IS NOT NULL
ORDER BY 1, 3, 5
"""

REPORT_WITH_INCIDENT_RANGE_SQL = WEEKDAY_HOUR_PROFILE_SQL.replace(
    "WHERE event_time IS NOT NULL", "WHERE " + IN_2017_SQL.format(c="event_time"))

WEEKDAY_COVERAGE_SQL = f"""
WITH {PARSED_INCIDENTS_CTE.strip()},
r AS (SELECT CAST(isodow(date_time) AS INT) AS dow, count(*) AS n_readings
      FROM station_readings WHERE {IN_2017_SQL.format(c="date_time")} GROUP BY 1),
i AS (SELECT CAST(isodow(event_time) AS INT) AS dow, count(*) AS n_incidents
      FROM parsed_incidents WHERE event_time IS NOT NULL GROUP BY 1)
SELECT dow, {WEEKDAY_NAME_SQL.format(dow="dow")} AS weekday,
       coalesce(n_readings, 0) AS n_readings, coalesce(n_incidents, 0) AS n_incidents
FROM r FULL JOIN i USING (dow) ORDER BY dow
"""


DEDUPLICATED_WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {PARSED_INCIDENTS_CTE.strip()},
r AS (SELECT DISTINCT * FROM station_readings WHERE {IN_2017_SQL.format(c="date_time")}),
means AS (
  SELECT CAST(isodow(date_time) AS INT) AS dow, CAST(hour(date_time) AS INT) AS hour,
         CAST(round(CAST(avg(road_surface_temperature) AS DECIMAL(38, 10)), 6) AS DOUBLE) AS avg_road_temp,
         CAST(round(CAST(avg(air_temperature) AS DECIMAL(38, 10)), 6) AS DOUBLE) AS avg_air_temp
  FROM r GROUP BY 1, 2
), events AS (
  SELECT CAST(isodow(event_time) AS INT) AS dow, CAST(hour(event_time) AS INT) AS hour,
         count(DISTINCT event_id) AS n_events
  FROM parsed_incidents WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT dow, {WEEKDAY_NAME_SQL.format(dow="dow")} AS weekday, hour, avg_road_temp, avg_air_temp, n_events
FROM means FULL JOIN events USING (dow, hour)
ORDER BY dow, hour
"""


def weekday_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean road and air temperature of 2017 readings and incident counts of every year,
    per ISO weekday and hour, written as a table."""
    profile = plan.weekday_hour_profile(tables.readings(spark, tables_dir),
                                        tables.incidents(spark, tables_dir), digits=REPORT_DIGITS)
    return publish(profile, "weekday_hour_report", order_by=["dow", "hour"])


def weekday_hour_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile as chart points: air (panel 1), road (2) and incident (3) lines per
    weekday, written to a folder with one set of points per panel."""
    profile = plan.weekday_hour_profile(tables.readings(spark, tables_dir),
                                        tables.incidents(spark, tables_dir), digits=REPORT_DIGITS)
    series = plan.to_series(profile)
    return publish(series, "weekday_hour_series", partition_by=["panel"],
                   order_by=["panel", "dow", "hour"])


def report_with_incident_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile with the 2017 bounds applied to incidents as well as readings."""
    return plan.weekday_hour_profile(tables.readings(spark, tables_dir),
                                     tables.incidents(spark, tables_dir), digits=REPORT_DIGITS,
                                     incidents_in_range=True)


def strict_weekday_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile in strict mode: raises ``StrictViolation`` naming the broken rule
    instead of skipping null temperatures, unreadable times or weekdays without readings;
    writes the profile only when every rule holds."""
    profile = plan.strict_weekday_hour_profile(tables.readings(spark, tables_dir),
                                               tables.incidents(spark, tables_dir),
                                               digits=REPORT_DIGITS)
    return publish(profile, "strict_weekday_hour_report", order_by=["dow", "hour"])


STRICT_VIOLATIONS_BY_RULE_SQL = f"""
WITH {PARSED_INCIDENTS_CTE.strip()},
r AS (SELECT * FROM station_readings WHERE {IN_2017_SQL.format(c="date_time")})
SELECT 'null_road_temperature' AS rule, count(*) AS n_rows FROM r WHERE road_surface_temperature IS NULL
UNION ALL SELECT 'null_air_temperature', count(*) FROM r WHERE air_temperature IS NULL
UNION ALL SELECT 'missing_incident_time', count(*) FROM traffic_incidents WHERE coalesce(event_date, '') = ''
UNION ALL SELECT 'unreadable_incident_time', count(*) FROM parsed_incidents WHERE event_date <> '' AND event_time IS NULL
UNION ALL SELECT 'weekday_without_readings', count(*) FROM parsed_incidents
WHERE event_time IS NOT NULL AND isodow(event_time) NOT IN (SELECT isodow(date_time) FROM r)
"""


def strict_weekday_hour_report_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows break each strict rule. Writes the offending rows as a table, or the
    weekday-hour profile if there are none."""
    readings, incidents = tables.readings(spark, tables_dir), tables.incidents(spark, tables_dir)
    violations = publish(plan.strict_rule_violations(readings, incidents), "strict_rule_violations")
    if violations.isEmpty():
        publish(plan.weekday_hour_profile(readings, incidents, digits=REPORT_DIGITS), "strict_weekday_hour_report")
    return plan.count_by_rule(violations)


def deduplicated_weekday_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2017 weekday-hour profile over distinct reading rows, counting each incident
    number once per slot."""
    return plan.deduplicated_weekday_hour_profile(tables.readings(spark, tables_dir),
                                                  tables.incidents(spark, tables_dir), digits=REPORT_DIGITS)


def weekday_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted 2017 readings and parsed incidents per weekday, never paired."""
    return plan.weekday_coverage(tables.readings(spark, tables_dir),
                                 tables.incidents(spark, tables_dir))
