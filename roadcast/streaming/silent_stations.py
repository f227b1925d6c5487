"""Alarms for stations that have fallen silent, kept up to date while deliveries arrive.

The clock is the latest reading time received from any station, so a feed that stops as a whole raises
nothing. Between two runs only the clock and each station's latest reading time have to be known.
A run may take any number of deliveries: the alarms are those of taking them one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadcast.functions.timekeys import ntz
from roadcast.operators.sequences import asof_latest
from roadcast.operators.stations import attach_station
from roadcast.schemas import CSV_LINES_SCHEMA
from roadcast.sources.csv_objects import READINGS_PREFIX, objects_under, typed_readings_lines
from roadcast.storage import checkpoint
from roadcast.streaming.run_tables import DELIVERIES, RunTables, new_deliveries

_HEARD = "station_id bigint, last_reading_at timestamp_ntz"
_ALARMS = _HEARD + ", raised_at timestamp_ntz, cleared_at timestamp_ntz"


class SilenceWatch:
    """The watch over the stations of a station list, with its state and alarms in one folder."""

    def __init__(self, stations: DataFrame, folder: str, silent_hours: int = 6):
        self.stations, self.silent_hours = stations, silent_hours
        self.store = RunTables(stations.sparkSession, folder)

    def extend(self, lines: DataFrame) -> None:
        """Take the deliveries of readings objects in ``lines`` that were not taken before."""
        lines = objects_under(lines, READINGS_PREFIX)
        taken = self.store.read("deliveries", DELIVERIES + ", latest timestamp_ntz")
        new = new_deliveries(lines, taken.select("object_name", "delivered_at"))
        if new.isEmpty():
            return
        typed = typed_readings_lines(lines).where(F.col("reject").isNull() & F.col("DateTime").isNotNull())
        latest = (typed.groupBy("object_name", "delivered_at", F.col("StationName").alias("station_name"))
                  .agg(F.max("DateTime").alias("latest")).join(new, ["object_name", "delivered_at"]))
        latest = checkpoint(latest)  # one row per delivery and station
        deliveries = new.join(latest.groupBy("n").agg(F.max("latest").alias("latest")), "n", "left")
        periods = self._periods(latest)
        alarms = self._alarms(periods, self._clock(deliveries, taken), new)
        self.store.append(alarms=alarms, deliveries=deliveries.drop("n"),
                          heard=periods.where(F.col("end").isNull() & (F.col("start") > 0)).select("station_id", "last_reading_at"))

    def _periods(self, latest: DataFrame) -> DataFrame:
        """``station_id, last_reading_at, start, end``: from which delivery to before which one a time was a station's
        latest. The state left by earlier runs starts at 0."""
        heard = (attach_station(latest, self.stations).groupBy("station_id", F.col("n").alias("start"))
                 .agg(F.max("latest").alias("last_reading_at")))
        before = self.store.read("heard", _HEARD).groupBy("station_id").agg(F.max("last_reading_at").alias("last_reading_at"))
        order = Window.partitionBy("station_id").orderBy("start")
        peak = F.max("last_reading_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
        rises = heard.unionByName(before.withColumn("start", F.lit(0))).withColumn("peak", peak)
        rises = rises.where(F.col("peak").isNull() | (F.col("last_reading_at") > F.col("peak"))).drop("peak")
        return checkpoint(rises.withColumn("end", F.lead("start").over(order)))

    def _clock(self, deliveries: DataFrame, taken: DataFrame) -> DataFrame:
        """``clock, next``: the delivery that first moved the clock beyond each of its values."""
        values = deliveries.select("n", "latest").unionByName(taken.agg(F.max("latest").alias("latest")).withColumn("n", F.lit(0)))
        values = values.where(F.col("latest").isNotNull()).select("n", F.max("latest").over(Window.orderBy("n")).alias("clock"))
        start = self.store.spark.range(1).select(F.lit(-1).alias("n"), ntz("0001-01-01 00:00:00").alias("clock"))
        rises = values.unionByName(start).groupBy("clock").agg(F.min("n").alias("n"))  # at most one row per delivery
        return rises.select("clock", F.lead("n").over(Window.orderBy("clock")).alias("next"), F.lit(1).alias("all"))

    def _alarms(self, periods: DataFrame, clock: DataFrame, new: DataFrame) -> DataFrame:
        """New alarms, and ends of alarms that an earlier run raised (without ``raised_at``)."""
        due = F.timestamp_add("HOUR", F.lit(self.silent_hours), F.col("last_reading_at"))
        found = asof_latest(periods.withColumn("due", due).withColumn("all", F.lit(1)), clock, "all", "due", "clock", ["next"])
        found = (found.withColumn("raised", F.greatest("start", "next"))
                 .where(F.col("next").isNotNull() & (F.col("end").isNull() | (F.col("raised") < F.col("end"))))
                 .where((F.col("raised") > 0) | F.col("end").isNotNull()))
        at = lambda name: new.select(F.col("n").alias(name), F.col("delivered_at").alias(f"{name}_at"))
        return (found.join(at("raised"), "raised", "left").join(at("end"), "end", "left")
                .select("station_id", "last_reading_at", "raised_at", F.col("end_at").alias("cleared_at")))

    def follow(self, path: str) -> None:
        """Take all deliveries that have arrived in the table of lines at ``path`` as a stream; a later call, also after a
        stop, continues there. Files of one delivery have to arrive together."""
        lines = self.store.spark.readStream.schema(CSV_LINES_SCHEMA).parquet(path)
        query = (lines.writeStream.foreachBatch(lambda batch, _: self.extend(batch)).trigger(availableNow=True)
                 .option("checkpointLocation", f"{self.store.folder}/stream").start())
        query.awaitTermination()

    def alarms(self) -> DataFrame:
        """One row per alarm ever raised: ``station_id, last_reading_at, raised_at, cleared_at``."""
        events = self.store.read("alarms", _ALARMS).groupBy("station_id", "last_reading_at")
        return events.agg(F.max("raised_at").alias("raised_at"), F.max("cleared_at").alias("cleared_at"))
