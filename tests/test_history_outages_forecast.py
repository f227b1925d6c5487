"""Version history however its runs are cut, outages with incidents, and the temperature forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from roadcast.plans.outages import incidents_during_outages
from roadcast.storage import new_run_folder
from roadcast.streaming.run_tables import OutOfOrder
from roadcast.streaming.version_history import VersionHistory

LINES = "object_name string, delivered_at timestamp_ntz, line_no bigint, line string"


def deliveries(spark):
    day = lambda n: dt.datetime(2017, 5, n)
    bodies = [("a", 1, ["A,,2017-01-01 00:00:00,1,30,", "A,,2017-01-01 01:00:00,2,31,"]), ("b", 2, ["A,,2017-01-01 00:00:00,1,30,"]),
              ("a", 3, ["A,,2017-01-01 00:00:00,1,99,", "A,,2017-01-01 00:00:00,1,35,"]), ("a", 4, ["bad"]),
              ("a", 5, ["A,,2017-01-01 00:00:00,1,30,", "A,,2017-01-01 00:00:00,,1,"])]
    rows = [(f"conditions/{name}", day(n), i, line) for name, n, body in bodies for i, line in enumerate(["header", *body], 1)]
    return spark.createDataFrame(rows, LINES), day


@pytest.mark.parametrize("cuts", [[6], [2, 4, 6], [2, 3, 4, 5, 6]])
def test_history_is_the_same_however_runs_are_cut(spark, cuts):
    lines, day = deliveries(spark)
    history = VersionHistory(spark, new_run_folder(spark, "history"))
    taken = [history.extend(lines.where(F.col("delivered_at") < F.lit(day(cut)))) for cut in cuts]
    assert sum(taken) == 5 and history.extend(lines) == 0
    got = sorted((r.RecordId, r.version_no, r.RoadSurfaceTemperature, r.object_name, r.valid_from, r.valid_to) for r in history.table().collect())
    assert got == [(1, 1, 30.0, "conditions/a", day(1), day(3)), (1, 2, 35.0, "conditions/a", day(3), day(5)),
                   (1, 3, 30.0, "conditions/a", day(5), None), (2, 1, 31.0, "conditions/a", day(1), None)]
    assert {(r.RecordId, r.RoadSurfaceTemperature) for r in history.as_of(day(4)).collect()} == {(1, 35.0), (2, 31.0)}


def test_history_refuses_a_delivery_out_of_order(spark):
    lines, day = deliveries(spark)
    history = VersionHistory(spark, new_run_folder(spark, "history"))
    history.extend(lines.where(F.col("delivered_at") == F.lit(day(3))))
    with pytest.raises(OutOfOrder):
        history.extend(lines)


def test_incidents_count_strictly_inside_an_outage_and_near_it(spark):
    at = lambda hour, minute=0: dt.datetime(2017, 3, 1 + hour // 24, hour % 24, minute)
    stations = spark.createDataFrame([(1, "North Gate", 40.0, -90.0), (2, "South Gate", 40.01, -90.0)], "station_id bigint, station_name string, latitude double, longitude double")
    readings = [("north  gate ", at(h)) for h in (0, 1, 2, 3, 30, 31)] + [("South Gate", at(h)) for h in (0, 1, 2, 20, 21, 22, 60)] + [("South Gate", None)]
    readings = spark.createDataFrame(readings, "station_name string, date_time timestamp_ntz")
    incidents = [("start", "3/1/2017 3:00", 40.0, -90.0), ("both", "3/1/2017 12:00", 40.0, -90.0), ("both", "3/1/2017 12:30", 40.0, -90.0),
                 ("next day", "3/2/2017 2:00", 40.0, -90.0), ("far", "3/1/2017 12:00", 41.0, -90.0), ("nowhere", "3/1/2017 12:00", None, -90.0), ("no time", None, 40.0, -90.0)]
    incidents = spark.createDataFrame(incidents, "event_id string, event_date string, latitude double, longitude double")
    got = sorted(map(tuple, incidents_during_outages(readings, incidents, stations).collect()))
    assert got == [(1, at(3), at(30), 2), (2, at(2), at(20), 2), (2, at(22), at(60), 1)]
