"""A log of how each delivery changed the published weekday-hour report.

A delivery changes a slot of the report by what it holds beyond the delivery that it replaces, and by what
it lacks. Only these differences are worked out; added up in the order of deliveries they give the report
after each one, so a run that continues the log reads no delivery again but those that are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from roadcast.functions.timekeys import hour_of, in_range, iso_dow, parse_incident_time
from roadcast.operators.aggregate import rounded
from roadcast.operators.sizing import broadcast_if_small
from roadcast.sources.csv_objects import INCIDENTS_PREFIX, READINGS_PREFIX, objects_under, typed_incidents_lines, typed_readings_lines
from roadcast.streaming.run_tables import DELIVERIES, RunTables, new_deliveries

SLOT = ["dow", "hour"]
VALUES = ["avg_road_temp", "avg_air_temp", "incident_count"]
#: Running totals of a slot. Temperatures are added up as decimals, which leaves no trace of what is taken away again;
#: those too large for that (faults of a sensor) are added up apart.
_TOTALS = {"road_sum": "decimal(38,10)", "road_faults": "double", "road_n": "bigint",
           "air_sum": "decimal(38,10)", "air_faults": "double", "air_n": "bigint", "incidents": "bigint"}
_LOG = (DELIVERIES + ", dow int, hour int, " + ", ".join(f"{c} {t}" for c, t in _TOTALS.items()) + ", "
        + ", ".join(f"{when}_{c} {'bigint' if c == 'incident_count' else 'double'}" for c in VALUES for when in ("old", "new")))
MAX_DELIVERIES = 1_000_000


def _mean(measure: str) -> Column:
    total = F.col(f"{measure}_sum").cast("double") + F.col(f"{measure}_faults")
    return F.when(F.col(f"{measure}_n") > 0, total / F.col(f"{measure}_n"))


class ReportRevisions:
    """The log and the report it leads to, in one folder that runs only append to."""

    def __init__(self, spark: SparkSession, folder: str, digits: int = 6):
        self.store, self.digits = RunTables(spark, folder), digits

    def extend(self, lines: DataFrame) -> None:
        """Log the deliveries in ``lines`` that were not logged before. ``lines`` also has to hold the deliveries
        that they replace, as the table of all deliveries does."""
        lines = objects_under(lines, READINGS_PREFIX).unionByName(objects_under(lines, INCIDENTS_PREFIX))
        taken = self.store.read("deliveries", DELIVERIES)
        new = new_deliveries(lines, taken)
        if new.isEmpty():
            return
        changes = self._changes(lines, taken, new).withColumns({c: F.col(c).cast(t) for c, t in _TOTALS.items()})
        latest = F.max_by(F.struct(*_TOTALS), F.struct("delivered_at", "object_name")).alias("totals")
        before = self.store.read("log", _LOG).groupBy(*SLOT).agg(latest).select(*SLOT, F.lit(0).alias("n"), "totals.*")
        order = Window.partitionBy(*SLOT).orderBy("n")  # one row per delivery
        totals = changes.unionByName(before).select("n", *SLOT, *[F.sum(c).over(order).cast(t).alias(c) for c, t in _TOTALS.items()])
        values = {"avg_road_temp": rounded(_mean("road"), self.digits), "avg_air_temp": rounded(_mean("air"), self.digits),
                  "incident_count": F.when(F.col("incidents") > 0, F.col("incidents"))}
        report = totals.withColumns({f"new_{c}": v for c, v in values.items()})
        report = report.withColumns({f"old_{c}": F.lag(f"new_{c}").over(order) for c in VALUES})
        self.store.append(log=report.join(new, "n").drop("n"), deliveries=new.drop("n"))

    def _changes(self, lines: DataFrame, taken: DataFrame, new: DataFrame) -> DataFrame:
        """``n, dow, hour`` and what delivery ``n`` adds to the slot's totals, for slots whose counted rows differ."""
        versions = taken.withColumn("n", F.lit(0)).unionByName(new)
        replaced = F.lag("delivered_at").over(Window.partitionBy("object_name").orderBy("delivered_at"))
        versions = versions.withColumn("replaced", replaced).where(F.col("n") > 0)
        signed = versions.select("object_name", "delivered_at", "n", F.lit(1).alias("sign")).unionByName(
            versions.where(F.col("replaced").isNotNull()).select("object_name", F.col("replaced").alias("delivered_at"), "n", F.lit(-1).alias("sign")))
        signed = broadcast_if_small(signed, MAX_DELIVERIES)
        key = ["object_name", "delivered_at"]
        readings = typed_readings_lines(lines).where(F.col("reject").isNull() & in_range("DateTime"))
        readings = readings.select(*key, iso_dow("DateTime").alias("dow"), hour_of("DateTime").alias("hour"), F.lit(0).alias("incident"),
                                   F.col("RoadSurfaceTemperature").alias("road"), F.col("AirTemperature").alias("air"))
        incidents = typed_incidents_lines(lines).where(F.col("reject").isNull()).withColumn("at", parse_incident_time("Date", any_year=True))
        incidents = incidents.where(F.col("at").isNotNull()).select(*key, iso_dow("at").alias("dow"), hour_of("at").alias("hour"), F.lit(1).alias("incident"),
                                                                    *[F.lit(None).cast("double").alias(c) for c in ("road", "air")])
        rows = (readings.unionByName(incidents).join(signed, key).groupBy("n", *SLOT, "incident", "road", "air")
                .agg(F.sum("sign").alias("more")).where(F.col("more") != 0))

        def added(measure: str) -> list[Column]:
            exact = F.col(measure).try_cast("decimal(24,10)")
            return [F.coalesce(F.sum(exact * F.col("more").cast("decimal(13,0)")), F.lit(0)).alias(f"{measure}_sum"),
                    F.coalesce(F.sum(F.when(exact.isNull(), F.col(measure) * F.col("more"))), F.lit(0.0)).alias(f"{measure}_faults"),
                    F.coalesce(F.sum(F.when(F.col(measure).isNotNull(), F.col("more"))), F.lit(0)).alias(f"{measure}_n")]

        return rows.groupBy("n", *SLOT).agg(*added("road"), *added("air"), F.sum(F.col("incident") * F.col("more")).alias("incidents"))

    def log(self) -> DataFrame:
        """One row per delivery and slot that it changed, with the slot's values before and after."""
        return self.store.read("log", _LOG).select("object_name", "delivered_at", *SLOT, *[f"{when}_{c}" for c in VALUES for when in ("old", "new")])

    def report(self, after=None) -> DataFrame:
        """``dow, hour`` and the report's values today, or after the deliveries up to the time ``after``."""
        log = self.log()
        if after is not None:
            log = log.where(F.col("delivered_at") <= F.lit(after).cast("timestamp_ntz"))
        latest = F.max_by(F.struct(*[F.col(f"new_{c}").alias(c) for c in VALUES]), F.struct("delivered_at", "object_name")).alias("row")
        return log.groupBy(*SLOT).agg(latest).select(*SLOT, "row.*").dropna("all", subset=VALUES)
