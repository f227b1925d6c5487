"""The hand-worked golden case and its edge cases, from CSV lines to the profile,
in the default and the strict mode, under two session time zones.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from roadcast.plans.profile import StrictViolation, strict_weekday_hour_profile, weekday_hour_profile
from roadcast.schemas import CSV_LINES_SCHEMA
from roadcast.sources.csv_objects import (
    MalformedLines, as_station_readings, as_traffic_incidents, scan_incidents, scan_readings,
)

READINGS = """StationName,StationLocation,DateTime,RecordId,RoadSurfaceTemperature,AirTemperature
North,"(47.6, -122.3)",2016-12-31 23:59:59,1,99.0,99.0
North,"(47.6, -122.3)",2017-01-01 00:00:00,2,30.0,28.0
North,"(47.6, -122.3)",2017-01-02 07:00:00,3,40.0,36.0
North,"(47.6, -122.3)",2017-01-02 07:59:59,4,42.0,38.0
South,"(47.5, -122.2)",2017-01-09 07:30:00,5,50.0,46.0
South,"(47.5, -122.2)",2017-01-03 17:15:00,6,55.5,51.5
South,"(47.5, -122.2)",2017-12-31 23:59:59,7,34.0,31.0
South,"(47.5, -122.2)",2018-01-01 00:00:00,8,99.0,99.0"""

INCIDENTS = """EventId,Date,Longitude,Latitude
E1,1/2/2017 7:05,-122.30,47.60
E1,1/2/2017 7:05,-122.30,47.60
E2,1/9/2017 7:45,-122.31,47.61
E3,1/3/2017 9:00,-122.32,47.62
E4,12/31/2017 23:59,-122.33,47.63
E5,1/1/2018 7:10,-122.34,47.64"""

GOLDEN = [
    (1, "MONDAY", 7, 44.0, 40.0, 4),
    (2, "TUESDAY", 9, None, None, 1),
    (2, "TUESDAY", 17, 55.5, 51.5, None),
    (7, "SUNDAY", 0, 30.0, 28.0, None),
    (7, "SUNDAY", 23, 34.0, 31.0, 1),
]

# (table, added line, changed profile row or None, strict mode raises)
EDGE_CASES = [
    ("readings", "X,x,2017-12-31 23:59:59.5,9,99.0,99.0", None, False),
    ("readings", "X,x,2017-03-12T02:30:00,9,10.0,20.0", (7, "SUNDAY", 2, 10.0, 20.0, None), False),
    ("readings", "X,x,2017-01-02 07:10:00,9,,60.0", (1, "MONDAY", 7, 44.0, 45.0, 4), True),
    ("readings", "X,x,2017-01-02 07:10:00,bad,99.0,99.0", None, True),
    ("readings", "X,x,01/02/2017 07:10:00 AM,9,99.0,99.0", None, True),
    ("incidents", "X,3/12/2017 2:30,0,0", (7, "SUNDAY", 2, None, None, 1), False),
    ("incidents", "X,01/02/2017 07:05,0,0", (1, "MONDAY", 7, 44.0, 40.0, 5), False),
    ("incidents", "X,2/30/2017 1:00,0,0", None, True),
    ("incidents", "X,1/2/2017 24:00,0,0", None, True),
    ("incidents", "X,1/2/17 7:5,0,0", (1, "MONDAY", 7, 44.0, 40.0, 5), False),
    ("incidents", "X,1/2/2017 7:05:30,0,0", None, True),
    ("incidents", "X,1/2/2017 7:05 PM,0,0", None, True),
    ("incidents", "X,,0,0", None, True),
    ("incidents", "X,1/4/2017 8:00,0,0", (3, "WEDNESDAY", 8, None, None, 1), True),
    ("incidents", "X,1/2/2017 7:05,bad,0", None, True),
]


def lines_frame(spark, readings_text: str, incidents_text: str):
    when = dt.datetime(2018, 4, 1, 12, 0)
    rows = []
    for name, text in (("conditions/golden.csv", readings_text), ("accidents/golden.csv", incidents_text)):
        rows += [(name, when, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, CSV_LINES_SCHEMA)


def profile_of(spark, readings_text, incidents_text, strict=False):
    lines = lines_frame(spark, readings_text, incidents_text)
    readings = as_station_readings(scan_readings(lines, strict=strict))
    incidents = as_traffic_incidents(scan_incidents(lines, strict=strict))
    if strict:
        return [tuple(r) for r in strict_weekday_hour_profile(readings, incidents).collect()]
    return [tuple(r) for r in weekday_hour_profile(readings, incidents).collect()]


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_golden_profile(spark, zone):
    assert profile_of(spark, READINGS, INCIDENTS) == GOLDEN


def test_golden_profile_strict(spark, zone):
    assert profile_of(spark, READINGS, INCIDENTS, strict=True) == GOLDEN


@pytest.mark.parametrize("table,line,changed,strict_raises", EDGE_CASES,
                         ids=[f"{c[0]}:{c[1]}" for c in EDGE_CASES])
def test_edge_case(spark, zone, table, line, changed, strict_raises):
    readings = READINGS + "\n" + line if table == "readings" else READINGS
    incidents = INCIDENTS + "\n" + line if table == "incidents" else INCIDENTS
    expected = {(r[0], r[2]): r for r in GOLDEN}
    if changed:
        expected[(changed[0], changed[2])] = changed
    assert profile_of(spark, readings, incidents) == [expected[k] for k in sorted(expected)]
    if strict_raises:
        with pytest.raises((StrictViolation, MalformedLines)):
            profile_of(spark, readings, incidents, strict=True)
    else:
        assert profile_of(spark, readings, incidents, strict=True) == [expected[k] for k in sorted(expected)]


def test_empty_inputs_give_empty_profile(spark):
    header_only_r = READINGS.split("\n")[0]
    header_only_i = INCIDENTS.split("\n")[0]
    assert profile_of(spark, header_only_r, header_only_i) == []


def test_weekday_coverage_strict(spark):
    from roadcast.plans.profile import weekday_coverage
    lines = lines_frame(spark, READINGS, INCIDENTS + "\nX,1/4/2017 8:00,0,0")
    readings = as_station_readings(scan_readings(lines))
    incidents = as_traffic_incidents(scan_incidents(lines))
    rows = [tuple(r) for r in weekday_coverage(readings, incidents).collect()]
    assert (3, "WEDNESDAY", 0, 1) in rows
    with pytest.raises(StrictViolation):
        weekday_coverage(readings, incidents, strict=True)
