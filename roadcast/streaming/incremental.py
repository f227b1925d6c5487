"""Incremental, exactly-once ingest of readings deliveries with object replacement.

State lives in one folder:

- ``segments/run=<id>/``: typed rows written by one run, tagged with their
  object and delivery time;
- ``manifest/``: one row per loaded delivery with the run that wrote it, appended
  after the run's segment is complete. The manifest append is the commit.

A run loads the deliveries not yet in the manifest, in delivery order. A crash
before the commit leaves a segment no manifest row points to; it is ignored and
the deliveries are loaded again by the next run under a new run id. The table is
every object's rows from its latest loaded delivery, so a redelivered object
replaces its earlier rows without deleting any file, however the runs were cut.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadcast.sources.csv_objects import READINGS_COLUMNS, READINGS_PREFIX, objects_under, typed_readings_lines
from roadcast.storage import checkpoint


class DeliveryIngest:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def _manifest(self) -> str:
        return self.folder + "/manifest"

    @property
    def _segments(self) -> str:
        return self.folder + "/segments"

    def loaded(self) -> DataFrame | None:
        """Committed deliveries: ``object_name, delivered_at, run``; None before the first run."""
        try:
            return self.spark.read.parquet(self._manifest)
        except Exception as e:  # no manifest yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def pending(self, lines: DataFrame) -> DataFrame:
        """Deliveries of readings objects not yet committed."""
        deliveries = objects_under(lines, READINGS_PREFIX).select("object_name", "delivered_at").distinct()
        done = self.loaded()
        if done is not None:
            deliveries = deliveries.join(done.select("object_name", "delivered_at"),
                                         ["object_name", "delivered_at"], "left_anti")
        return deliveries

    def run_once(self, lines: DataFrame, max_deliveries: int | None = None, commit: bool = True) -> int:
        """Load the next pending deliveries (all, or the first ``max_deliveries`` in
        delivery order) and commit them. Returns how many were loaded."""
        todo = self.pending(lines)
        if max_deliveries is not None:
            todo = todo.orderBy("delivered_at", "object_name").limit(max_deliveries)
        todo = checkpoint(todo)
        n = todo.count()
        if n == 0:
            return 0
        run = "r" + uuid.uuid4().hex
        # Only each object's newest delivery in this batch can contribute rows.
        w = Window.partitionBy("object_name").orderBy(F.desc("delivered_at"))
        newest = todo.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
        rows = (typed_readings_lines(lines.join(newest, ["object_name", "delivered_at"], "left_semi"))
                .where(F.col("reject").isNull())
                .select("object_name", "delivered_at", *READINGS_COLUMNS))
        rows.write.mode("errorifexists").parquet(f"{self._segments}/run={run}")
        if commit:
            todo.withColumn("run", F.lit(run)).write.mode("append").parquet(self._manifest)
        return n

    def run_all(self, lines: DataFrame, max_deliveries: int | None = None) -> int:
        """Run until nothing is pending; returns the number of runs."""
        runs = 0
        while self.run_once(lines, max_deliveries):
            runs += 1
        return runs

    def table(self) -> DataFrame:
        """The current table: each object's rows from its latest committed delivery."""
        done = self.loaded()
        if done is None:
            schema = ("object_name string, StationName string, StationLocation string, DateTime timestamp_ntz, "
                      "RecordId int, RoadSurfaceTemperature double, AirTemperature double")
            return self.spark.createDataFrame([], schema)
        latest = done.groupBy("object_name").agg(F.max_by("run", "delivered_at").alias("run"),
                                                 F.max("delivered_at").alias("delivered_at"))
        segments = self.spark.read.parquet(self._segments)
        current = segments.join(latest, ["object_name", "delivered_at", "run"], "left_semi")
        return current.select("object_name", *READINGS_COLUMNS)
