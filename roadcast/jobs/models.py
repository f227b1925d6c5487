"""Jobs training models on the project's tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadcast.jobs.profile import REPORT_DIGITS
from roadcast.operators.aggregate import rounded
from roadcast.plans import forecast, models as plan
from roadcast.sources import tables
from roadcast.storage import checkpoint, new_run_folder, write_table

_log = logging.getLogger(__name__)


def incident_count_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a Poisson model of incidents per hour on weekday, hour and both network
    mean temperatures, and score every hour with both temperatures."""
    hourly = checkpoint(plan.hourly_training_table(tables.readings(spark, tables_dir),
                                                   tables.incidents(spark, tables_dir)))
    _, scored = plan.train_and_score(hourly)
    return scored.select("hour_start", "dow", "hour",
                         rounded(F.col("avg_road_temp"), REPORT_DIGITS).alias("avg_road_temp"),
                         rounded(F.col("avg_air_temp"), REPORT_DIGITS).alias("avg_air_temp"),
                         F.col("incidents").cast("bigint").alias("incidents"),
                         rounded(F.col("predicted_incidents"), REPORT_DIGITS).alias("predicted_incidents")
                         ).orderBy("hour_start")


def incident_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight k-means clusters of incident locations with centre, size and spread."""
    out = plan.hotspot_clusters(tables.incidents(spark, tables_dir), k=8)
    return out.select("cluster_id", *[rounded(F.col(c), REPORT_DIGITS).alias(c) if c not in ("n_incidents",)
                                      else F.col(c) for c in out.columns[1:]])


def station_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's road temperature forecast three hours ahead for every hour with readings.

    The error over held-out hours, beside that of the last known temperature, is logged and written as a table."""
    folder = new_run_folder(spark, "station_temperature_forecast")
    made = write_table(forecast.forecast_road_temperature(tables.readings(spark, tables_dir), tables.stations(spark, tables_dir)), f"{folder}/forecast")
    errors = write_table(forecast.forecast_errors(made), f"{folder}/errors").first()
    _log.info("held-out error %s over %d hours; last known temperature: %s", errors.forecast_error, errors.n_hours, errors.previous_error)
    return made.select(*[rounded(F.col(c), REPORT_DIGITS).alias(c) if c.endswith("_temp") else F.col(c) for c in made.columns])
