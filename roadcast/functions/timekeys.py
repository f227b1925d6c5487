"""Time keys: the analysis range, incident time parsing, weekday and hour keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# The analysis year, both ends included; 23:59:59.5 on the last day is outside.
ANALYSIS_START = "2017-01-01 00:00:00"
ANALYSIS_END = "2017-12-31 23:59:59"

# Upper-case English weekday names in ISO order, Monday (1) to Sunday (7).
WEEKDAY_NAMES = ("MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY")

# Incident time text: month/day/year hour:minute. Month, day, hour and minute have one
# or two digits; the year has any number of digits and is read literally (17 is year 17).
INCIDENT_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d+) (\d{1,2}):(\d{1,2})\z"

# The hour as written: the digits between the first space and the first colon.
TEXT_HOUR_PATTERN = r"^[^ :]* ([0-9]+):"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def in_range(ts: str | Column, start: str = ANALYSIS_START, end: str = ANALYSIS_END) -> Column:
    """True when ``ts`` lies from ``start`` through ``end``, both included; null times are out."""
    return col(ts).between(ntz(start), ntz(end))


LAST_YEAR = 294_246  # the last whole year that a timestamp can hold


def parse_incident_time(text: str | Column, any_year: bool = False) -> Column:
    """Parse month/day/year hour:minute text to a wall-clock ``TIMESTAMP_NTZ``.

    Anything else gives null: seconds, AM/PM, a leading space, other separators,
    impossible dates such as 2/30 or 2/29/2017, hour 24, minute 60, empty or null text,
    and years that a timestamp can't hold. With ``any_year`` such a year gives the same
    day in the years 8000 to 8399, where weekdays fall alike, as the calendar repeats every
    400 years: right for weekdays and hours, and in no range of real dates.
    """
    t = col(text)
    month, day, digits, hour, minute = [F.regexp_extract(t, INCIDENT_TIME_PATTERN, i) for i in range(1, 6)]
    month, day, hour, minute = [p.try_cast("int") for p in (month, day, hour, minute)]
    year = digits.try_cast("int")
    year = F.when(year <= LAST_YEAR, year)
    if any_year:
        alike = F.right(digits, F.lit(4)).try_cast("int") % 400 + 8000
        year = F.coalesce(year, alike)
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))


def iso_dow(ts: str | Column) -> Column:
    """ISO weekday of a timestamp or date: 1 = Monday to 7 = Sunday."""
    return (F.weekday(col(ts)) + 1).cast("int")


def weekday_name(dow: str | Column) -> Column:
    """Upper-case English name of an ISO weekday number."""
    d = col(dow).cast("int")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(d.between(1, 7), F.element_at(names, d))


def hour_of(ts: str | Column) -> Column:
    """Hour of the day, 0-23, of a wall-clock timestamp."""
    return F.hour(col(ts)).cast("int")


def date_of(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return col(ts).cast("date")


def hour_start(ts: str | Column) -> Column:
    """The timestamp cut to the whole hour, still wall-clock.

    Built from its fields rather than with ``date_trunc``, which would pass through
    the session time zone and move hours inside a daylight-saving gap.
    """
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hours_since_epoch(ts: str | Column) -> Column:
    """Whole hours from 1970-01-01 00:00 to ``ts``, counted on the wall clock."""
    return F.floor(wall_micros(ts) / F.lit(3_600_000_000)).cast("bigint")


def wall_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts`` on the wall clock.

    Added up from the date and the time of day: differences of timestamps would pass
    through the session time zone, where some hours are missing and some come twice."""
    t = col(ts)
    seconds = F.unix_date(t.cast("date")).cast("bigint") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def week_start(ts: str | Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    d = col(ts).cast("date")
    return F.date_sub(d, F.weekday(d))


def text_hour(text: str | Column) -> Column:
    """The hour as written in time text: the digits after the first space, before the first colon.

    Null when there is no space or colon, the first colon comes before the first space,
    or the characters between them are not all ASCII digits. The date is not checked.
    """
    digits = F.regexp_extract(col(text), TEXT_HOUR_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def with_weekday_hour(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Add ``dow`` and ``hour`` keys of the wall-clock timestamp column ``ts``."""
    return df.withColumn(prefix + "dow", iso_dow(ts)).withColumn(prefix + "hour", hour_of(ts))


def minutes_between(earlier: str | Column, later: str | Column) -> Column:
    """``later - earlier`` in minutes, as a fraction; zone-free for wall-clock timestamps."""
    return (wall_micros(later) - wall_micros(earlier)) / F.lit(60_000_000.0)
