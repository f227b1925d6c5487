"""Feed quality: exact repeats, per-incident reduction, per-station quality counts,
incident time audit, and temperature anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadcast.functions.names import station_key
from roadcast.functions.timekeys import hour_of, iso_dow, parse_incident_time, text_hour
from roadcast.operators.aggregate import rounded
from roadcast.operators.relational import distinct_rows
from roadcast.operators.sizing import broadcast_if_small
from roadcast.storage import checkpoint

# Largest slot-statistics table broadcast to every task.
MAX_SLOTS = 2_000_000

READING_COLUMNS = ["station_name", "station_location", "date_time", "record_id",
                   "road_surface_temperature", "air_temperature"]


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading (all six columns, nulls equal) with ``n_copies``."""
    return distinct_rows(readings.select(*READING_COLUMNS))


def distinct_incidents(incidents: DataFrame) -> DataFrame:
    """One row per event_id: one input row's time text and coordinates (taken together),
    the number of reports and of distinct (time, longitude, latitude) variants.

    Two aggregation levels: per (event, variant) first, then per event, so the
    variant count needs no per-event sets held in memory.
    """
    variants = (incidents.groupBy("event_id", "event_date", "longitude", "latitude")
                .agg(F.count(F.lit(1)).alias("n")))
    pick = F.min_by(F.struct("event_date", "longitude", "latitude"),
                    F.struct("event_date", "longitude", "latitude"))
    per_event = variants.groupBy("event_id").agg(
        pick.alias("v"), F.sum("n").alias("n_reports"), F.count(F.lit(1)).alias("n_variants"))
    return per_event.select("event_id", "v.event_date", "v.longitude", "v.latitude",
                            "n_reports", "n_variants")


def hour_from_text(incidents: DataFrame) -> DataFrame:
    """Each incident with the hour read straight from its time text."""
    return incidents.select("event_id", "event_date", text_hour("event_date").alias("hour_text"))


def incident_time_audit(incidents: DataFrame) -> DataFrame:
    """Incident rows per time class: 'missing', 'parsed' or 'unparsable', with distinct ids."""
    t = F.col("event_date")
    cls = (F.when(t.isNull() | (t == ""), F.lit("missing"))
           .when(parse_incident_time(t, any_year=True).isNotNull(), F.lit("parsed")).otherwise(F.lit("unparsable")))
    keyed = incidents.select(cls.alias("time_class"), "event_id")
    per_id = keyed.groupBy("time_class", "event_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy("time_class")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_event_ids"))
            .orderBy("time_class"))


def reading_quality_summary(readings: DataFrame, low: float = -60.0, high: float = 160.0) -> DataFrame:
    """Per station key: rows, missing times and temperatures, repeated rows, record ids
    that appear in two or more distinct rows, and temperatures outside [low, high].

    Rows are first reduced to distinct rows with counts (partial aggregation), and
    every measure is derived from that reduced table.
    """
    rows = distinct_readings(readings).withColumn("station_key", station_key("station_name"))

    def implausible(c: str):
        return F.col(c).isNotNull() & ~F.col(c).between(low, high)

    per_row = rows.select(
        "station_key", "record_id", "n_copies",
        F.when(F.col("date_time").isNull(), F.col("n_copies")).otherwise(0).alias("null_time"),
        F.when(F.col("road_surface_temperature").isNull(), F.col("n_copies")).otherwise(0).alias("null_road"),
        F.when(F.col("air_temperature").isNull(), F.col("n_copies")).otherwise(0).alias("null_air"),
        F.when(implausible("road_surface_temperature") | implausible("air_temperature"),
               F.col("n_copies")).otherwise(0).alias("implausible"))
    per_station = per_row.groupBy("station_key").agg(
        F.sum("n_copies").alias("n_rows"), F.sum("null_time").alias("n_null_time"),
        F.sum("null_road").alias("n_null_road"), F.sum("null_air").alias("n_null_air"),
        (F.sum("n_copies") - F.count(F.lit(1))).alias("n_repeat_rows"),
        F.sum("implausible").alias("n_implausible"))
    conflicts = (per_row.where(F.col("record_id").isNotNull())
                 .groupBy("station_key", "record_id").agg(F.count(F.lit(1)).alias("n_distinct"))
                 .where(F.col("n_distinct") >= 2)
                 .groupBy("station_key").agg(F.count(F.lit(1)).alias("n_conflicting_ids")))
    out = per_station.join(conflicts, "station_key", "left")
    return out.select("station_key", "n_rows", "n_null_time", "n_null_road", "n_null_air",
                      "n_repeat_rows", F.coalesce("n_conflicting_ids", F.lit(0)).alias("n_conflicting_ids"),
                      "n_implausible").orderBy("station_key")


def temperature_anomalies(readings: DataFrame, threshold: float = 4.0, digits: int | None = None,
                          materialize: bool = True) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their
    station's mean for that ISO weekday and hour.

    Slot statistics are a grouped aggregate (one row per station key, weekday and
    hour, a table bounded by the station count) joined back to the readings. The
    slot table is checkpointed and broadcast when it has at most ``MAX_SLOTS`` rows,
    so the readings are read twice but never shuffled, and a hot station is never
    gathered into one partition.
    """
    r = (readings.where(F.col("date_time").isNotNull() & F.col("road_surface_temperature").isNotNull())
         .select("record_id", station_key("station_name").alias("station_key"), "date_time",
                 "road_surface_temperature")
         .withColumn("dow", iso_dow("date_time")).withColumn("hour", hour_of("date_time")))
    stats = r.groupBy("station_key", "dow", "hour").agg(
        F.avg("road_surface_temperature").alias("slot_mean"),
        F.stddev_pop("road_surface_temperature").alias("slot_std"))
    if materialize:
        # One pass computes the slot table; once written, its size is known and it is
        # broadcast, so the readings are never shuffled for the join.
        stats = broadcast_if_small(checkpoint(stats), MAX_SLOTS)
    joined = r.join(stats, ["station_key", "dow", "hour"])
    dev = F.col("road_surface_temperature") - F.col("slot_mean")
    flagged = joined.where((F.col("slot_std") > 0) & (F.abs(dev) > threshold * F.col("slot_std")))
    return flagged.select("record_id", "station_key", "date_time", "road_surface_temperature",
                          rounded(F.col("slot_mean"), digits).alias("slot_mean"),
                          rounded(F.col("slot_std"), digits).alias("slot_std"),
                          rounded(dev / F.col("slot_std"), digits).alias("z"))
