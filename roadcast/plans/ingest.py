"""Plans over delivered CSV objects: typed scans, quarantine, the delivery manifest,
late deliveries, and the record-keyed merge.

All work is column expressions on lines plus grouped aggregates keyed by
delivery or record; no object is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadcast.functions.csvline import incidents_fields, readings_fields
from roadcast.functions.timekeys import minutes_between, parse_incident_time
from roadcast.sources.csv_objects import (
    INCIDENTS_PREFIX, READINGS_COLUMNS, READINGS_PREFIX, latest_deliveries,
    objects_under, typed_incidents_lines, typed_readings_lines,
)

QUARANTINE_COLUMNS = ["object_name", "line_no", "line", "reason"]


def delivery_manifest(lines: DataFrame) -> DataFrame:
    """One row per delivered object version with its kind, line counts, rejected lines
    and whether it is the object's current (latest) version."""
    kind = F.split("object_name", "/").getItem(0)
    is_content = (F.col("line_no") > 1) & (F.col("line") != "")
    reject = (F.when(kind == "conditions", readings_fields("line").getField("reject"))
              .when(kind == "accidents", incidents_fields("line").getField("reject")))
    per_delivery = (lines.select("object_name", "delivered_at", kind.alias("kind"),
                                 (F.col("line") == "").alias("blank"),
                                 (is_content & reject.isNotNull()).alias("rejected"))
                    .groupBy("object_name", "delivered_at", "kind")
                    .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("blank").alias("n_blank"),
                         F.count_if("rejected").alias("n_rejected")))
    latest = lines.groupBy("object_name").agg(F.max("delivered_at").alias("latest_at"))
    out = per_delivery.join(latest, "object_name")
    return out.select("object_name", "delivered_at", "kind", "n_lines", "n_blank", "n_rejected",
                      (F.col("delivered_at") == F.col("latest_at")).alias("is_latest")
                      ).orderBy("object_name", "delivered_at")


def readings_typed_and_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the current readings content into typed rows and quarantined lines.

    Returns ``(typed, quarantine, content)``; every content line is in exactly one of
    the first two, which a caller can check against ``content``.
    """
    content = typed_readings_lines(latest_deliveries(objects_under(lines, READINGS_PREFIX)))
    typed = content.where(F.col("reject").isNull()).select(
        "object_name", "line_no", *READINGS_COLUMNS)
    quarantine = content.where(F.col("reject").isNotNull()).select(
        "object_name", "line_no", "line", F.col("reject").alias("reason"))
    return typed, quarantine, content


def incidents_typed_and_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the current incidents content into typed rows (with the parsed time) and
    quarantined lines, the reason being ``field_count``, ``bad_value`` or ``bad_time``."""
    content = typed_incidents_lines(latest_deliveries(objects_under(lines, INCIDENTS_PREFIX)))
    content = content.withColumn("event_time", parse_incident_time("Date"))
    reason = F.coalesce(F.col("reject"), F.when(F.col("event_time").isNull(), F.lit("bad_time")))
    content = content.withColumn("reason", reason)
    typed = content.where(F.col("reason").isNull()).select(
        "object_name", "line_no", "EventId", "Date", "event_time", "Longitude", "Latitude")
    quarantine = content.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return typed, quarantine, content


def late_delivery_report(lines: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Per readings delivery: typed lines with a time, how many were measured more than
    ``late_after_hours`` before delivery, and the largest lag in hours."""
    body = objects_under(lines, READINGS_PREFIX)
    typed = typed_readings_lines(body).where(F.col("reject").isNull() & F.col("DateTime").isNotNull())
    lag_hours = minutes_between("DateTime", "delivered_at") / 60.0
    per = (typed.select("object_name", "delivered_at", lag_hours.alias("lag_hours"))
           .groupBy("object_name", "delivered_at")
           .agg(F.count(F.lit(1)).alias("n_typed"),
                F.count_if(F.col("lag_hours") > late_after_hours).alias("n_late"),
                F.max("lag_hours").alias("max_lag_hours")))
    deliveries = body.select("object_name", "delivered_at").distinct()
    out = deliveries.join(per, ["object_name", "delivered_at"], "left")
    return out.select("object_name", "delivered_at",
                      F.coalesce("n_typed", F.lit(0)).alias("n_typed"),
                      F.coalesce("n_late", F.lit(0)).alias("n_late"),
                      "max_lag_hours").orderBy("object_name", "delivered_at")


def upsert_latest(target: DataFrame, updates: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Merge ``updates`` into ``target`` keyed by ``key``: the row with the greatest
    ``order`` tuple wins, so later deliveries replace matched rows and unseen keys are
    inserted. ``max_by`` aggregates partially before the shuffle, so a hot key costs one
    row per task, not one row per update."""
    both = target.unionByName(updates)
    value_cols = [c for c in both.columns if c != key]
    winner = F.max_by(F.struct(*value_cols), F.struct(*order))
    return both.groupBy(key).agg(winner.alias("row")).select(key, "row.*")


def readings_by_record(lines: DataFrame) -> DataFrame:
    """Every typed readings line of every delivery with a RecordId, as merge updates."""
    typed = typed_readings_lines(objects_under(lines, READINGS_PREFIX))
    return typed.where(F.col("reject").isNull() & F.col("RecordId").isNotNull()).select(
        "RecordId", "StationName", "StationLocation", "DateTime", "RoadSurfaceTemperature",
        "AirTemperature", "object_name", "delivered_at", "line_no")


def merge_readings_by_record(target: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Upsert all readings deliveries into ``target`` (or an empty table) by RecordId.

    The newest delivery wins; within a delivery the highest line number wins; an exact
    tie between two objects delivered at the same time goes to the greater object name.
    """
    updates = readings_by_record(lines)
    if target is None:
        target = updates.limit(0)
    merged = upsert_latest(target, updates, "RecordId", ["delivered_at", "line_no", "object_name"])
    return merged
