"""Typing one CSV line at a time with column expressions.

A line splits on commas; a field wrapped in double quotes may hold commas and
loses its quotes. An empty field is null. Splitting and typing are regular
expressions and ``try_cast`` calls, so a whole file of lines is typed in the JVM
without a Python round trip, and bad lines are classified rather than dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from roadcast.functions.timekeys import col

# A field is quoted as a whole, or begins without a quote and runs to the next comma, or is empty.
# Possessive quantifiers keep the match from backtracking, whatever the line's length.
_FIELD = r'(?:"[^"]*+"|[^",][^,]*+|)'
LINE_PATTERN = rf'^{_FIELD}(?:,{_FIELD})*+\z'
# One field with the comma that precedes it; the line is split with a comma put in front,
# so every match consumes its comma and an empty first field is not lost.
FIELD_PATTERN = rf',({_FIELD})'

# Typed field formats.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

READINGS_FIELD_COUNT = 6
INCIDENTS_FIELD_COUNT = 4


def split_fields(line: str | Column) -> Column:
    """The line's fields as an array of strings, quotes removed, empty fields null.

    Null when the line is not well formed, such as one with text behind a closing quote.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), col(line)), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.when(f.startswith('"'), f.substr(F.lit(2), F.length(f) - 2)).otherwise(f)
        return F.when(inner != "", inner)

    return F.when(col(line).rlike(LINE_PATTERN), F.transform(raw, unquote))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split line."""
    return F.get(fields, i)


def as_timestamp(text: Column) -> Column:
    """yyyy-MM-dd, a space or T, HH:mm:ss with an optional fraction; else null."""
    return F.when(text.rlike(DATETIME_PATTERN),
                  F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def as_int(text: Column) -> Column:
    """A 32-bit integer written in decimal digits; else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def as_double(text: Column) -> Column:
    """A decimal number, optionally with an exponent; else null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def typed_ok(text: Column, typed: Column) -> Column:
    """A field types when it is empty (null) or its typed value is non-null."""
    return text.isNull() | typed.isNotNull()


def readings_fields(line: str | Column) -> Column:
    """Type a readings line into a struct with the six readings columns and a ``reject`` reason.

    ``reject`` is null for a typed line, ``'field_count'`` when the line does not split
    into six fields and ``'bad_value'`` when a non-empty field fails its type.
    """
    f = split_fields(line)
    raw = [field(f, i) for i in range(READINGS_FIELD_COUNT)]
    dt, rid, road, air = as_timestamp(raw[2]), as_int(raw[3]), as_double(raw[4]), as_double(raw[5])
    count_ok = f.isNotNull() & (F.size(f) == READINGS_FIELD_COUNT)
    values_ok = (typed_ok(raw[2], dt) & typed_ok(raw[3], rid)
                 & typed_ok(raw[4], road) & typed_ok(raw[5], air))
    reject = F.when(~count_ok, F.lit("field_count")).when(~values_ok, F.lit("bad_value"))
    return F.struct(
        raw[0].alias("StationName"), raw[1].alias("StationLocation"), dt.alias("DateTime"),
        rid.alias("RecordId"), road.alias("RoadSurfaceTemperature"), air.alias("AirTemperature"),
        reject.alias("reject"),
    )


def incidents_fields(line: str | Column) -> Column:
    """Type an incidents line into a struct with the four incident columns and a ``reject`` reason.

    The time stays text. ``reject`` is ``'field_count'`` for a line that does not split into
    four fields and ``'bad_value'`` for a non-empty coordinate that is not a number.
    """
    f = split_fields(line)
    raw = [field(f, i) for i in range(INCIDENTS_FIELD_COUNT)]
    lon, lat = as_double(raw[2]), as_double(raw[3])
    count_ok = f.isNotNull() & (F.size(f) == INCIDENTS_FIELD_COUNT)
    values_ok = typed_ok(raw[2], lon) & typed_ok(raw[3], lat)
    reject = F.when(~count_ok, F.lit("field_count")).when(~values_ok, F.lit("bad_value"))
    return F.struct(
        raw[0].alias("EventId"), raw[1].alias("Date"), lon.alias("Longitude"),
        lat.alias("Latitude"), reject.alias("reject"),
    )
