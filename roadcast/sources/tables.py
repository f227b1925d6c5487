"""The stored tables: readings, incidents, the station list and raw CSV lines.

Each table is one Parquet dataset named ``<name>.parquet`` below a tables folder.
Reads name their columns explicitly so that only needed columns are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.schemas import (
    CSV_LINES_SCHEMA,
    ROAD_STATIONS_SCHEMA,
    STATION_READINGS_SCHEMA,
    TRAFFIC_INCIDENTS_SCHEMA,
)

_SCHEMAS = {
    "station_readings": STATION_READINGS_SCHEMA,
    "traffic_incidents": TRAFFIC_INCIDENTS_SCHEMA,
    "road_stations": ROAD_STATIONS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its fixed schema (never inferred)."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "station_readings")


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "traffic_incidents")


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "road_stations")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "csv_lines")
