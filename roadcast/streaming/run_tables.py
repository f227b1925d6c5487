"""Tables that runs only append to, and deliveries taken in order.

A run writes its rows under an id of its own and lists the id in ``runs/`` last. That append is the
commit: rows of a run that is not listed are left over from a crash and don't count, and the next run
does the same work again. Nothing is replaced or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadcast.storage import checkpoint, read_or_empty

DELIVERIES = "object_name string, delivered_at timestamp_ntz"


class OutOfOrder(ValueError):
    """A delivery came after later ones had been taken."""


class RunTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def read(self, name: str, schema: str) -> DataFrame:
        """The rows that finished runs appended to table ``name``."""
        runs = read_or_empty(self.spark, f"{self.folder}/runs", "run string")
        return read_or_empty(self.spark, f"{self.folder}/{name}", schema + ", run string").join(runs, "run", "left_semi").drop("run")

    def append(self, **tables: DataFrame) -> None:
        """Append rows to several tables as one run: readers see all of them or none."""
        run = uuid.uuid4().hex
        for name, rows in tables.items():
            rows.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{self.folder}/{name}")
        self.spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")


def new_deliveries(lines: DataFrame, taken: DataFrame) -> DataFrame:
    """``object_name, delivered_at, n`` of the deliveries in ``lines`` that are not in ``taken``, numbered from 1 in the
    order in which they count: by ``delivered_at``, then object name. They have to be taken in that order."""
    key = ["object_name", "delivered_at"]
    order = Window.orderBy("delivered_at", "object_name")  # one row per delivery
    new = checkpoint(lines.select(*key).distinct().join(taken, key, "left_anti").withColumn("n", F.row_number().over(order)))
    place = F.struct("delivered_at", "object_name")
    first, last = new.agg(F.min(place)).first()[0], taken.agg(F.max(place)).first()[0]
    if first is not None and last is not None and first < last:
        raise OutOfOrder(f"{first.object_name} of {first.delivered_at} comes before {last.object_name} of {last.delivered_at}")
    return new
