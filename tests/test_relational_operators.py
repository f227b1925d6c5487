"""The profile's building blocks on a few hand-worked rows with nulls, ties and boundaries."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from roadcast.jobs import operators
from roadcast.operators.relational import distinct_rows

READINGS = [  # 2017-01-01 was a Sunday
    (dt.datetime(2016, 12, 31, 23, 59, 59), 1.0, 2.0), (dt.datetime(2017, 1, 1), 10.0, 20.0), (dt.datetime(2017, 1, 1, 0, 30), 20.0, None),
    (dt.datetime(2017, 1, 2, 5), None, 7.0), (dt.datetime(2017, 1, 2, 5), None, 7.0), (dt.datetime(2017, 12, 31, 23, 59, 59), 5.0, 6.0),
    (dt.datetime(2017, 12, 31, 23, 59, 59, 500_000), 100.0, 100.0), (dt.datetime(2018, 1, 1), 100.0, 100.0), (None, 3.0, 4.0)]
INCIDENTS = ["1/1/2017 0:15", "1/8/2017 0:59", "1/3/2017 7:00", "2/30/2017 7:00", None]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    readings = [("A", "(1.0, 2.0)", t, i, road, air) for i, (t, road, air) in enumerate(READINGS)]
    spark.createDataFrame(readings, "station_name string, station_location string, date_time timestamp_ntz, record_id bigint, "
                                    "road_surface_temperature double, air_temperature double").write.parquet(f"{out}/station_readings.parquet")
    incidents = [(f"E{i}", text, 1.0, 2.0) for i, text in enumerate(INCIDENTS)]
    spark.createDataFrame(incidents, "event_id string, event_date string, longitude double, latitude double").write.parquet(f"{out}/traffic_incidents.parquet")
    return out


def test_year_of_readings_by_sql_and_its_measures(spark, folder):
    inside = READINGS[1:6]
    got = operators.sql_over_view(spark, folder).collect()
    assert sorted(r.date_time for r in got) == [r[0] for r in inside]
    measures = operators.project_measures(spark, folder)
    assert [c for c, kind in measures.dtypes] == ["date_time", "road_surface_temperature", "air_temperature"]
    assert sorted(map(tuple, measures.collect()), key=str) == sorted(READINGS, key=str)


def test_dates_and_weekdays(spark, folder):
    dates = [r[-1] for r in operators.derive_date(spark, folder).collect()]
    assert sorted(map(str, dates)) == sorted(str(t and t.date()) for t, _, _ in READINGS)
    assert sorted(tuple(r)[0::len(r) - 1] for r in operators.bucket_by_weekday(spark, folder).collect()) == [(1, 2), (7, 3)]


def test_series_are_in_order_and_skip_missing_values(spark, folder):
    got = [tuple(r) for r in operators.ordered_series(spark, folder).collect()]
    assert len(got) == len({r[:-1] for r in got})
    values = sorted(r[-1] for r in got)
    assert values == sorted([20.0, 6.0, 7.0, 15.0, 5.0, 2.0, 1.0])  # air, road and incidents


def test_distinct_rows_of_a_large_table_are_dealt_by_its_rows(spark, monkeypatch):
    """More rows mean more partitions, not larger ones; a row with very many copies does not fill one."""
    rows = [(f"s{i % 700}", None if i % 3 else i % 5, [0.0, -0.0, float("nan")][i % 3]) for i in range(4000)] + [("often", 1, None)] * 2000
    df = spark.createDataFrame(rows, "name string, n bigint, v double").repartition(4)
    monkeypatch.setattr("roadcast.operators.sizing.ROWS_PER_TASK", 300)
    got = distinct_rows(df)
    plan = got._jdf.queryExecution().executedPlan().toString()
    dealt, rest = plan.split("Union")[1].split("Exchange hashpartitioning", 1)
    assert re.match(r"\(name#\d+, n#\d+L, v#\d+, 20\), REPARTITION_BY_NUM", rest) and dealt.count("HashAggregate") == 2
    expected = Counter((name, n, str(v).lstrip("-")) for name, n, v in rows)
    assert {(r.name, r.n, str(r.v).lstrip("-")): r.n_copies for r in got.collect()} == expected
    assert got.count() == len(expected)
