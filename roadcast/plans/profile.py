"""The weekday-hour profile: mean temperatures of the analysis year's readings and
incident counts per ISO weekday and hour of day, and the reports built on it.

Each input is scanned once and aggregated to at most 168 cells before anything is
joined, so raw readings are never paired with incidents and no raw row reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadcast.functions.timekeys import (
    ANALYSIS_END, ANALYSIS_START, hour_of, iso_dow, parse_incident_time, weekday_name,
)
from roadcast.operators.aggregate import align_profiles, hourly_counts, hourly_means, rounded
from roadcast.operators.relational import distinct_rows, filter_time_range
from roadcast.storage import checkpoint

MEASURES = {"road_surface_temperature": "avg_road_temp", "air_temperature": "avg_air_temp"}

# Series panels in chart order: air means, road means, incident counts.
SERIES_PANELS = ((1, "air_temp", "avg_air_temp"),
                 (2, "road_temp", "avg_road_temp"),
                 (3, "incidents", "incident_count"))


class StrictViolation(ValueError):
    """Strict mode found data the job refuses to guess about; the message names the rule."""


def counted_readings(readings: DataFrame, start: str = ANALYSIS_START,
                     end: str = ANALYSIS_END) -> DataFrame:
    """Readings of the analysis range, narrowed to time and the two temperatures."""
    narrow = readings.select("date_time", *MEASURES)
    return filter_time_range(narrow, "date_time", start, end)


def parsed_incidents(incidents: DataFrame, keep: tuple[str, ...] = (), any_year: bool = False) -> DataFrame:
    """Incidents whose time text parses, with the parsed ``event_time``; see
    ``parse_incident_time`` for ``any_year``."""
    parsed = incidents.select(*keep, parse_incident_time("event_date", any_year).alias("event_time"))
    return parsed.where(F.col("event_time").isNotNull())


def weekday_hour_profile(readings: DataFrame, incidents: DataFrame, start: str = ANALYSIS_START,
                         end: str = ANALYSIS_END, digits: int | None = None,
                         incidents_in_range: bool = False, strict: bool = False) -> DataFrame:
    """The profile ``dow, weekday, hour, avg_road_temp, avg_air_temp, incident_count``.

    Readings count within [start, end]; incidents count from every year unless
    ``incidents_in_range`` applies the same bounds to them. Cells without readings
    have null means, cells without incidents a null count. Sorted by dow, hour.
    ``strict`` validates first (see ``strict_weekday_hour_profile``).
    """
    if strict:
        if incidents_in_range:
            raise ValueError("strict mode counts incidents of every year")
        return strict_weekday_hour_profile(readings, incidents, start, end, digits)
    means = hourly_means(counted_readings(readings, start, end), "date_time", MEASURES, digits)
    inc = parsed_incidents(incidents, any_year=True)
    if incidents_in_range:
        inc = filter_time_range(inc, "event_time", start, end)
    counts = hourly_counts(inc, "event_time")
    return align_profiles(means, counts).orderBy("dow", "hour")


def strict_weekday_hour_profile(readings: DataFrame, incidents: DataFrame,
                                start: str = ANALYSIS_START, end: str = ANALYSIS_END,
                                digits: int | None = None) -> DataFrame:
    """The profile, failing with ``StrictViolation`` where the data would need a guess.

    Rules: every counted reading has both temperatures; every incident time parses;
    every parsed incident falls on a weekday that has counted readings. Each input is
    aggregated once into at most 169 cells (one for unparsable incidents); the cells
    are checkpointed, validated, and then aligned into the profile.
    """
    r = counted_readings(readings, start, end)
    reading_cells = checkpoint(
        r.select(iso_dow("date_time").alias("dow"), hour_of("date_time").alias("hour"), *MEASURES)
        .groupBy("dow", "hour")
        .agg(*[rounded(F.avg(m), digits).alias(n) for m, n in MEASURES.items()],
             F.count_if(F.col("road_surface_temperature").isNull()
                        | F.col("air_temperature").isNull()).alias("n_missing")))
    t = parse_incident_time("event_date", any_year=True)
    incident_cells = checkpoint(incidents.select(iso_dow(t).alias("dow"), hour_of(t).alias("hour"))
                                .groupBy("dow", "hour").agg(F.count(F.lit(1)).alias("incident_count")))

    missing = reading_cells.agg(F.sum("n_missing")).first()[0] or 0
    if missing:
        raise StrictViolation(f"null temperature: {missing} counted readings lack a road or air temperature")
    unparsable = incident_cells.where(F.col("dow").isNull()).agg(F.sum("incident_count")).first()[0] or 0
    if unparsable:
        raise StrictViolation(f"unparsable incident time: {unparsable} incidents have an empty, null "
                              "or unreadable event_date")
    orphan = (incident_cells.where(F.col("dow").isNotNull()).select("dow").distinct()
              .join(reading_cells.select("dow").distinct(), "dow", "left_anti")
              .orderBy("dow").collect())
    if orphan:
        days = ", ".join(str(x.dow) for x in orphan)
        raise StrictViolation(f"incident on a weekday without readings: ISO weekday {days}")

    means = reading_cells.drop("n_missing")
    counts = incident_cells.where(F.col("dow").isNotNull())
    return align_profiles(means, counts).orderBy("dow", "hour")


STRICT_RULES = ("null_road_temperature", "null_air_temperature", "missing_incident_time",
                "unreadable_incident_time", "weekday_without_readings")


def strict_rule_violations(readings: DataFrame, incidents: DataFrame, start: str = ANALYSIS_START,
                           end: str = ANALYSIS_END) -> DataFrame:
    """Every row that strict mode objects to: ``rule``, then the columns of both feeds, of which
    the row fills its own. A row that breaks two rules is listed under both."""
    def listed(rows: DataFrame, broken: dict[str, Column]) -> DataFrame:
        rules = F.filter(F.array(*[F.when(c, F.lit(rule)) for rule, c in broken.items()]), lambda r: r.isNotNull())
        return rows.select(F.explode(rules).alias("rule"), "*")

    counted = filter_time_range(readings, "date_time", start, end)
    days = [r.dow for r in counted.select(iso_dow("date_time").alias("dow")).distinct().collect()]  # at most seven
    missing = F.col("event_date").isNull() | (F.col("event_date") == "")
    time = parse_incident_time("event_date", any_year=True)
    return listed(counted, {
        "null_road_temperature": F.col("road_surface_temperature").isNull(),
        "null_air_temperature": F.col("air_temperature").isNull(),
    }).unionByName(listed(incidents, {
        "missing_incident_time": missing,
        "unreadable_incident_time": ~missing & time.isNull(),
        "weekday_without_readings": time.isNotNull() & ~F.coalesce(iso_dow(time).isin(days), F.lit(False)),
    }), allowMissingColumns=True)


def count_by_rule(violations: DataFrame) -> DataFrame:
    """``rule, n_rows`` for each strict rule, 0 where none is broken."""
    rules = violations.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, STRICT_RULES))).alias("rule"))
    counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("n_rows"))
    return rules.join(counts, "rule", "left").select("rule", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def to_series(profile: DataFrame) -> DataFrame:
    """Chart-ready points ``panel, measure, dow, weekday, hour, value`` from a profile.

    One row per non-null value; panels are air (1), road (2) and incidents (3).
    Sorted by panel, dow, hour, so each weekday's line runs Monday first, by hour.
    """
    parts = [profile.where(F.col(c).isNotNull()).select(
        F.lit(panel).alias("panel"), F.lit(label).alias("measure"), "dow", "weekday", "hour",
        F.col(c).cast("double").alias("value")) for panel, label, c in SERIES_PANELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("panel", "dow", "hour")


def weekday_coverage(readings: DataFrame, incidents: DataFrame, start: str = ANALYSIS_START,
                     end: str = ANALYSIS_END, strict: bool = False) -> DataFrame:
    """Counted readings and parsed incidents per weekday: ``dow, weekday, n_readings, n_incidents``.

    Sides are counted separately and then joined on the weekday, so rows are never
    paired. A weekday with incidents but no readings has ``n_readings = 0``; with
    ``strict`` it raises ``StrictViolation`` instead.
    """
    r = counted_readings(readings, start, end).select(iso_dow("date_time").alias("dow"))
    i = parsed_incidents(incidents, any_year=True).select(iso_dow("event_time").alias("dow"))
    rc = r.groupBy("dow").agg(F.count(F.lit(1)).alias("n_readings"))
    ic = i.groupBy("dow").agg(F.count(F.lit(1)).alias("n_incidents"))
    joined = rc.join(ic, "dow", "full")
    out = joined.select("dow", weekday_name("dow").alias("weekday"),
                        F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
                        F.coalesce("n_incidents", F.lit(0)).alias("n_incidents")).orderBy("dow")
    if strict:
        out = checkpoint(out)
        orphan = [r.dow for r in out.where((F.col("n_readings") == 0) & (F.col("n_incidents") > 0)).collect()]
        if orphan:
            raise StrictViolation(f"incident on a weekday without readings: ISO weekday {orphan}")
    return out


def deduplicated_weekday_hour_profile(readings: DataFrame, incidents: DataFrame, start: str = ANALYSIS_START,
                                      end: str = ANALYSIS_END, digits: int | None = None) -> DataFrame:
    """The profile with repeats removed: ``dow, weekday, hour, avg_road_temp, avg_air_temp, n_events``.

    Means are over distinct reading rows (all six columns, nulls equal) in range;
    ``n_events`` counts distinct incident numbers per slot. Both de-duplications are
    grouped aggregates on full rows or (slot, event) pairs, which spread a hot
    station or a much-repeated incident over many tasks.
    """
    in_range_rows = distinct_rows(filter_time_range(readings, "date_time", start, end).select(
        "station_name", "station_location", "date_time", "record_id", *MEASURES))
    means = hourly_means(in_range_rows, "date_time", MEASURES, digits)
    events = (parsed_incidents(incidents, ("event_id",), any_year=True)
              .select(iso_dow("event_time").alias("dow"), hour_of("event_time").alias("hour"), "event_id")
              .distinct().groupBy("dow", "hour").agg(F.count(F.lit(1)).alias("n_events")))
    return align_profiles(means, events).orderBy("dow", "hour")
