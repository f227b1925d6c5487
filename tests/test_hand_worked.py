"""Jobs over readings, incidents and deliveries on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from roadcast.plans.ingest import delivery_manifest, late_delivery_report
from roadcast.plans.quality import temperature_anomalies

READINGS = "station_name string, date_time timestamp_ntz, record_id bigint, road_surface_temperature double"
INCIDENTS = "event_id string, event_date string, latitude double, longitude double"
LINES = "object_name string, delivered_at timestamp_ntz, line_no bigint, line string"


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2017, 1, day, hour, minute)


def test_temperature_anomalies(spark):
    usual = [("A", at(2, 7) + dt.timedelta(weeks=i % 50), i, 30.0 + i % 2) for i in range(100)]
    rows = usual + [(" a ", at(2, 7, 30), 900, 90.0), ("B", at(2, 7), 901, 90.0), ("A", at(2, 8), 902, 90.0), ("A", None, 903, 90.0)]
    got = temperature_anomalies(spark.createDataFrame(rows, READINGS)).collect()
    assert [(r.record_id, r.station_key) for r in got] == [(900, "a")]
    values = [r[3] for r in usual] + [90.0]
    mean = sum(values) / 101
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / 101)
    assert (got[0].slot_mean, got[0].slot_std, got[0].z) == pytest.approx((mean, std, (90 - mean) / std))


def test_deliveries(spark):
    name, bad = "conditions/a.csv", "A,,2017-01-01 00:00:00,x,30,"
    first = ["header", "A,,2017-01-01 00:00:00,1,30,", "", bad, "A,,,2,30,"]
    second = ["header", "A,,2017-01-01 00:00:00,1,30,", "A,,2017-01-03 12:00:00,3,30,"]
    rows = [(name, at(3, 0), i, line) for i, line in enumerate(first, 1)] + [(name, at(4, 0), i, line) for i, line in enumerate(second, 1)]
    rows += [("accidents/b.csv", at(3, 0), 1, "header"), ("accidents/b.csv", at(3, 0), 2, "E1,1/2/2017 7:00,bad,40.0")]
    lines = spark.createDataFrame(rows, LINES)
    assert [tuple(r) for r in delivery_manifest(lines).collect()] == [
        ("accidents/b.csv", at(3, 0), "accidents", 2, 0, 1, True), (name, at(3, 0), "conditions", 5, 1, 1, False), (name, at(4, 0), "conditions", 3, 0, 0, True)]
    assert [tuple(r) for r in late_delivery_report(lines).collect()] == [(name, at(3, 0), 1, 0, 48.0), (name, at(4, 0), 2, 1, 72.0)]
