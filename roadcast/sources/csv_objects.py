"""Delivered CSV objects: from a table of lines or from files, to typed readings and incidents.

An object is delivered as lines; a later delivery of the same object replaces the
earlier one. Line 1 is the header and blank lines are skipped. Each remaining line
is typed by position with the fixed schema; a line that does not type gives no
row, and the reason is kept for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadcast.functions.csvline import incidents_fields, readings_fields
from roadcast.schemas import INCIDENTS_CSV_HEADER, READINGS_CSV_HEADER

READINGS_PREFIX = "conditions/"
INCIDENTS_PREFIX = "accidents/"

READINGS_COLUMNS = ["StationName", "StationLocation", "DateTime", "RecordId",
                    "RoadSurfaceTemperature", "AirTemperature"]
INCIDENTS_COLUMNS = ["EventId", "Date", "Longitude", "Latitude"]


class HeaderMismatch(ValueError):
    """An object's first line is not the expected header."""


class MalformedLines(ValueError):
    """Strict scanning found lines that do not type."""


def _raise_on_rejects(typed_lines: DataFrame, what: str) -> None:
    bad = typed_lines.where(F.col("reject").isNotNull()).groupBy("reject").count().collect()
    if bad:
        detail = ", ".join(f"{r['count']} {r['reject']}" for r in bad)
        raise MalformedLines(f"{what} lines that do not type: {detail}")


def objects_under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of objects whose name starts with ``prefix``."""
    return lines.where(F.col("object_name").startswith(prefix))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep each object's lines from its latest delivery only.

    The latest delivery per object is a small aggregate (one row per object) that is
    joined back; no shuffle of raw lines by object, so a huge object cannot skew it.
    """
    latest = lines.groupBy("object_name").agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(latest, ["object_name", "delivered_at"], "left_semi")


def content_lines(lines: DataFrame) -> DataFrame:
    """Drop the header (line 1) and blank lines."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def checked_content_lines(lines: DataFrame, header: str) -> DataFrame:
    """Content lines (no header, no blank line), failing the query if any object's
    line 1 is not ``header``.

    The check runs in the same pass as the scan: one CASE expression raises on a bad
    header and otherwise keeps content lines. Being a single expression, it cannot be
    split or pushed below the check by the optimizer.
    """
    bad_header = (F.col("line_no") == 1) & (F.col("line") != header)
    message = F.concat(F.lit("unexpected header in "), F.col("object_name"), F.lit(f"; expected {header!r}"))
    keep = (F.when(bad_header, F.raise_error(message))
            .otherwise((F.col("line_no") > 1) & (F.col("line") != "")))
    return lines.where(keep)


def check_headers(lines: DataFrame, header: str) -> None:
    """Raise ``HeaderMismatch`` if any object's line 1 differs from ``header``.

    Runs one aggregate over the header lines; only the offending object names
    (at most five) come back to the driver.
    """
    bad = (lines.where(F.col("line_no") == 1).where(F.col("line") != header)
           .select("object_name", "delivered_at").limit(5).collect())
    if bad:
        names = ", ".join(f"{r.object_name}@{r.delivered_at}" for r in bad)
        raise HeaderMismatch(f"unexpected header in {names}; expected {header!r}")


def typed_readings_lines(lines: DataFrame) -> DataFrame:
    """All content lines of readings objects with their typed fields and ``reject`` reason."""
    body = content_lines(objects_under(lines, READINGS_PREFIX))
    return body.withColumn("typed", readings_fields("line")).select(
        "object_name", "delivered_at", "line_no", "line", "typed.*")


def typed_incidents_lines(lines: DataFrame) -> DataFrame:
    """All content lines of incident objects with their typed fields and ``reject`` reason."""
    body = content_lines(objects_under(lines, INCIDENTS_PREFIX))
    return body.withColumn("typed", incidents_fields("line")).select(
        "object_name", "delivered_at", "line_no", "line", "typed.*")


def scan_readings(lines: DataFrame, check_header: bool = True, keep_source: bool = False,
                  strict: bool = False) -> DataFrame:
    """Typed readings from the latest delivery of each readings object; bad lines give no
    row, or raise ``MalformedLines`` when ``strict``."""
    current = latest_deliveries(objects_under(lines, READINGS_PREFIX))
    body = checked_content_lines(current, READINGS_CSV_HEADER) if check_header else content_lines(current)
    typed = body.withColumn("typed", readings_fields("line")).select(
        "object_name", "delivered_at", "line_no", "line", "typed.*")
    if strict:
        _raise_on_rejects(typed, "readings")
    typed = typed.where(F.col("reject").isNull())
    extra = ["object_name", "delivered_at", "line_no"] if keep_source else []
    return typed.select(*extra, *READINGS_COLUMNS)


def scan_incidents(lines: DataFrame, check_header: bool = True, keep_source: bool = False,
                   strict: bool = False) -> DataFrame:
    """Typed incidents from the latest delivery of each incident object; bad lines give no
    row, or raise ``MalformedLines`` when ``strict``."""
    current = latest_deliveries(objects_under(lines, INCIDENTS_PREFIX))
    body = checked_content_lines(current, INCIDENTS_CSV_HEADER) if check_header else content_lines(current)
    typed = body.withColumn("typed", incidents_fields("line")).select(
        "object_name", "delivered_at", "line_no", "line", "typed.*")
    if strict:
        _raise_on_rejects(typed, "incidents")
    typed = typed.where(F.col("reject").isNull())
    extra = ["object_name", "delivered_at", "line_no"] if keep_source else []
    return typed.select(*extra, *INCIDENTS_COLUMNS)


def as_station_readings(typed: DataFrame) -> DataFrame:
    """Rename typed CSV readings to the stored readings table's columns."""
    return typed.select(
        F.col("StationName").alias("station_name"),
        F.col("StationLocation").alias("station_location"),
        F.col("DateTime").alias("date_time"),
        F.col("RecordId").cast("bigint").alias("record_id"),
        F.col("RoadSurfaceTemperature").alias("road_surface_temperature"),
        F.col("AirTemperature").alias("air_temperature"),
    )


def as_traffic_incidents(typed: DataFrame) -> DataFrame:
    """Rename typed CSV incidents to the stored incidents table's columns."""
    return typed.select(
        F.col("EventId").alias("event_id"), F.col("Date").alias("event_date"),
        F.col("Longitude").alias("longitude"), F.col("Latitude").alias("latitude"),
    )


def read_csv_objects(spark: SparkSession, paths: list[str] | str, root: str | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files as delivered lines: ``object_name, delivered_at, line_no, line``.

    Files are read as splittable text, so one large object is spread over many
    tasks. A path may also be a folder of parts, each with the header. ``line_no`` is null; the header is recognised by its text
    instead (a header line never types, so typed rows are the same either way).
    ``object_name`` is the path relative to ``root`` (the full path without one) and
    ``delivered_at`` the file's modification time. Hadoop settings such as
    ``fs.s3a.*`` passed in ``options`` apply to this read only.
    """
    reader = spark.read.options(recursiveFileLookup=True, **(options or {}))
    files = reader.text(paths if isinstance(paths, list) else [paths])
    path = F.col("_metadata.file_path")
    name = path if root is None else F.regexp_replace(
        path, "^" + _regex_quote(root.rstrip("/")) + "/", "")
    return files.select(
        name.alias("object_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def check_file_headers(lines: DataFrame, header: str) -> None:
    """Raise ``HeaderMismatch`` for a file that does not contain the expected header line."""
    bad = (lines.groupBy("object_name").agg(F.max(F.col("line") == header).alias("ok"))
           .where(~F.col("ok")).select("object_name").limit(5).collect())
    if bad:
        names = ", ".join(r.object_name for r in bad)
        raise HeaderMismatch(f"no header {header!r} in {names}")


def scan_readings_files(spark: SparkSession, paths: list[str] | str, root: str | None = None,
                        options: dict[str, str] | None = None, check_header: bool = True,
                        strict: bool = False) -> DataFrame:
    """Typed readings from CSV files; lines that do not type give no row, or raise
    ``MalformedLines`` when ``strict``."""
    lines = read_csv_objects(spark, paths, root, options)
    if check_header:
        check_file_headers(lines, READINGS_CSV_HEADER)
    body = lines.where((F.col("line") != "") & (F.col("line") != READINGS_CSV_HEADER))
    typed = body.select(readings_fields("line").alias("t")).select("t.*")
    if strict:
        _raise_on_rejects(typed, "readings")
    return typed.where(F.col("reject").isNull()).select(*READINGS_COLUMNS)


def scan_incidents_files(spark: SparkSession, paths: list[str] | str, root: str | None = None,
                         options: dict[str, str] | None = None, check_header: bool = True,
                         strict: bool = False) -> DataFrame:
    """Typed incidents from CSV files; lines that do not type give no row, or raise
    ``MalformedLines`` when ``strict``."""
    lines = read_csv_objects(spark, paths, root, options)
    if check_header:
        check_file_headers(lines, INCIDENTS_CSV_HEADER)
    body = lines.where((F.col("line") != "") & (F.col("line") != INCIDENTS_CSV_HEADER))
    typed = body.select(incidents_fields("line").alias("t")).select("t.*")
    if strict:
        _raise_on_rejects(typed, "incidents")
    return typed.where(F.col("reject").isNull()).select(*INCIDENTS_COLUMNS)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
