"""Every version of each delivered reading, with the time for which it was valid.

A redelivered object may correct readings that reports have already used. The history keeps
the old values beside the new ones, so that a report of any day can be worked out again.

It lives in one folder to which runs only append:

- ``versions/``: one row per version that a run opened, tagged with the run;
- ``deliveries/``: the deliveries that a run has taken. This append is the commit: versions of
  a run that is not listed here are left over from a crash and don't count.

Numbers and ends of versions follow from their order and are worked out when the history is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadcast.plans.ingest import readings_by_record
from roadcast.sources.csv_objects import READINGS_PREFIX, objects_under
from roadcast.storage import read_or_empty
from roadcast.streaming.run_tables import new_deliveries

FIELDS = ["StationName", "StationLocation", "DateTime", "RoadSurfaceTemperature", "AirTemperature"]
_VERSIONS = ("RecordId int, object_name string, valid_from timestamp_ntz, StationName string, StationLocation string, "
             "DateTime timestamp_ntz, RoadSurfaceTemperature double, AirTemperature double, run string")
_DELIVERIES = "object_name string, delivered_at timestamp_ntz, run string"


class VersionHistory:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def deliveries(self) -> DataFrame:
        """The deliveries taken so far."""
        return read_or_empty(self.spark, f"{self.folder}/deliveries", _DELIVERIES)

    def _versions(self) -> DataFrame:
        versions = read_or_empty(self.spark, f"{self.folder}/versions", _VERSIONS)
        return versions.join(self.deliveries().select("run").distinct(), "run", "left_semi").drop("run")

    def extend(self, lines: DataFrame) -> int:
        """Take the deliveries of readings objects in ``lines`` that the history lacks; returns how many.

        Deliveries count in the order of ``delivered_at``, then object name, and have to be taken in it. A record
        gets a new version only if a field differs from its current one; one that a delivery lacks keeps its version."""
        lines, taken = objects_under(lines, READINGS_PREFIX), self.deliveries()
        key = ["object_name", "delivered_at"]
        new = new_deliveries(lines, taken.select(*key)).drop("n")
        n = new.count()
        if n == 0:
            return 0
        fields = F.struct(*FIELDS)
        updates = (readings_by_record(lines.join(new, key, "left_semi")).withColumnRenamed("delivered_at", "valid_from")
                   .groupBy("RecordId", "valid_from", "object_name").agg(F.max_by(fields, "line_no").alias("fields"))
                   .withColumn("is_new", F.lit(True)))
        current = (self._versions().groupBy("RecordId")
                   .agg(F.max(F.struct("valid_from", "object_name", fields.alias("fields"))).alias("row"))
                   .select("RecordId", "row.*").withColumn("is_new", F.lit(False)))
        before = F.lag("fields").over(Window.partitionBy("RecordId").orderBy("valid_from", "object_name"))
        opened = (updates.unionByName(current).withColumn("before", before)
                  .where(F.col("is_new") & (F.col("before").isNull() | ~F.col("fields").eqNullSafe(F.col("before")))))
        run = uuid.uuid4().hex
        opened.select("RecordId", "object_name", "valid_from", "fields.*", F.lit(run).alias("run")).write.mode("append").parquet(f"{self.folder}/versions")
        new.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{self.folder}/deliveries")
        return n

    def table(self) -> DataFrame:
        """One row per version, the current one with a null ``valid_to``."""
        order = Window.partitionBy("RecordId").orderBy("valid_from", "object_name")
        return self._versions().select("RecordId", F.row_number().over(order).alias("version_no"), *FIELDS, "object_name", "valid_from",
                                       F.lead("valid_from").over(order).alias("valid_to"))

    def as_of(self, time) -> DataFrame:
        """The readings as they were known at ``time``, for a report on that day's data."""
        at = F.lit(time).cast("timestamp_ntz")
        return self.table().where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
