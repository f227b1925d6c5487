"""Hourly network conditions from readings deliveries as an event-time stream.

Delivered readings lines arrive as files; each is typed as the CSV scan types it.
An hour is closed once the watermark (the latest measurement time received, minus
the allowed delay) has reached its end, and rows arriving for a closed hour are dropped.
A batch may take any number of deliveries: each is held against the watermark that the
deliveries before it left, so the hours are those of taking them one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from roadcast.functions.timekeys import hour_start
from roadcast.operators.aggregate import rounded
from roadcast.schemas import CSV_LINES_SCHEMA
from roadcast.sources.csv_objects import READINGS_PREFIX, objects_under, typed_readings_lines
from roadcast.storage import checkpoint
from roadcast.streaming.run_tables import DELIVERIES, RunTables, new_deliveries

DELAY = "30 days"  # how far behind the latest measurement a delivery may report

_TOTALS = {"n_readings": "bigint", "road_sum": "double", "road_n": "bigint", "air_sum": "double", "air_n": "bigint"}
_HOURS = "hour_start timestamp_ntz, " + ", ".join(f"{c} {t}" for c, t in _TOTALS.items())
_CLOCK = DELIVERIES + ", latest timestamp_ntz"


class HourlyConditions:
    """The hours' totals and the deliveries taken, in one folder that runs only append to."""

    def __init__(self, spark: SparkSession, folder: str, delay: str = DELAY):
        self.store, self.delay = RunTables(spark, folder), delay

    def _closed(self, latest: str) -> Column:
        """Whether the hour was closed when ``latest`` was the latest measurement time received."""
        return F.timestamp_add("HOUR", F.lit(1), F.col("hour_start")) <= F.col(latest) - F.expr(f"INTERVAL {self.delay}")

    def extend(self, lines: DataFrame) -> None:
        """Take the deliveries of readings objects in ``lines`` that were not taken before."""
        lines = objects_under(lines, READINGS_PREFIX)
        taken = self.store.read("deliveries", _CLOCK)
        new = new_deliveries(lines, taken.select("object_name", "delivered_at"))
        if new.isEmpty():
            return
        typed = typed_readings_lines(lines).where(F.col("reject").isNull() & F.col("DateTime").isNotNull())
        road, air = "RoadSurfaceTemperature", "AirTemperature"
        hours = typed.groupBy("object_name", "delivered_at", hour_start("DateTime").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("n_readings"), F.sum(road).alias("road_sum"), F.count(road).alias("road_n"),
            F.sum(air).alias("air_sum"), F.count(air).alias("air_n"), F.max("DateTime").alias("latest"))
        hours = checkpoint(hours.join(new.select("object_name", "delivered_at", "n"), ["object_name", "delivered_at"]))
        deliveries = new.join(hours.groupBy("n").agg(F.max("latest").alias("latest")), "n", "left")
        earlier = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, -1)  # one row per delivery
        clock = (deliveries.select("n", "latest")
                 .unionByName(taken.agg(F.max("latest").alias("latest")).withColumn("n", F.lit(0)))
                 .select("n", F.max("latest").over(earlier).alias("before")))
        in_time = hours.join(clock, "n").where(~F.coalesce(self._closed("before"), F.lit(False)))
        self.store.append(hours=in_time.select("hour_start", *_TOTALS), deliveries=deliveries.drop("n"))

    def follow(self, path: str, max_files_per_trigger: int | None = None) -> None:
        """Take all deliveries that have arrived in the table of lines at ``path`` as a stream; a later call, also after a
        stop, continues there. Files of one delivery have to arrive together."""
        reader = self.store.spark.readStream.schema(CSV_LINES_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        query = (reader.parquet(path).writeStream.foreachBatch(lambda batch, _: self.extend(batch))
                 .trigger(availableNow=True).option("checkpointLocation", f"{self.store.folder}/stream").start())
        query.awaitTermination()

    def hours(self, digits: int | None = None) -> DataFrame:
        """The closed hours: ``hour_start, n_readings, avg_road_temp, avg_air_temp``."""
        totals = self.store.read("hours", _HOURS).groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in _TOTALS])
        latest = self.store.read("deliveries", _CLOCK).agg(F.max("latest").alias("latest"))
        mean = lambda of: rounded(F.try_divide(f"{of}_sum", f"{of}_n"), digits).alias(f"avg_{of}_temp")
        return (totals.crossJoin(F.broadcast(latest)).where(self._closed("latest"))
                .select("hour_start", "n_readings", mean("road"), mean("air")).orderBy("hour_start"))


def run_conditions_stream(spark: SparkSession, lines_folder: str, state_folder: str, delay: str = DELAY,
                          max_files_per_trigger: int | None = None, digits: int | None = 6) -> DataFrame:
    """Process all delivered-lines files available now and return the hours closed so far; progress
    and the totals of open hours are kept in ``state_folder``."""
    conditions = HourlyConditions(spark, state_folder, delay)
    conditions.follow(lines_folder, max_files_per_trigger)
    return conditions.hours(digits)
