"""Streaming and incremental jobs: results independent of batch sizes and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from roadcast.plans.profile import weekday_hour_profile
from roadcast.schemas import CSV_LINES_SCHEMA
from roadcast.sources import tables
from roadcast.sources.csv_objects import scan_readings
from roadcast.streaming.conditions_stream import run_conditions_stream
from roadcast.streaming.incremental import DeliveryIngest
from roadcast.streaming.profile_stream import run_incident_count_stream, run_profile_stream
from tests.conftest import same_rows


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet folders; returns their paths."""
    pieces = df.withColumn("_p", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for p in range(parts):
        path = f"{folder}/part-{p:03d}"
        pieces.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_profile_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    readings, incidents = tables.readings(spark, sf001), tables.incidents(spark, sf001)
    r_parts = split_into_files(readings, work + "/r_all", 4)
    i_parts = split_into_files(incidents, work + "/i_all", 3)
    os.makedirs(work + "/r_in"), os.makedirs(work + "/i_in")
    state = work + "/state"
    # First run sees half the files, one file per micro-batch.
    for p in r_parts[:2]:
        os.rename(p, work + "/r_in/" + os.path.basename(p))
    os.rename(i_parts[0], work + "/i_in/" + os.path.basename(i_parts[0]))
    run_profile_stream(spark, work + "/r_in/*", work + "/i_in/*", state, max_files_per_trigger=1, digits=6)
    # Restart with the rest arriving.
    for p in r_parts[2:]:
        os.rename(p, work + "/r_in/" + os.path.basename(p))
    for p in i_parts[1:]:
        os.rename(p, work + "/i_in/" + os.path.basename(p))
    streamed = run_profile_stream(spark, work + "/r_in/*", work + "/i_in/*", state, digits=6).collect()
    batch = weekday_hour_profile(readings, incidents, digits=6).collect()
    same_rows(streamed, batch, ordered=True)


def test_incident_count_stream_counts_each_row_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    incidents = tables.incidents(spark, sf001)
    parts = split_into_files(incidents, work + "/all", 3)
    os.makedirs(work + "/in")
    state = work + "/state"
    for p in parts:
        os.rename(p, work + "/in/" + os.path.basename(p))
        out = run_incident_count_stream(spark, work + "/in/*", state)
    again = run_incident_count_stream(spark, work + "/in/*", state)  # nothing new: no double counting
    expected = weekday_hour_profile(tables.readings(spark, sf001).limit(0), incidents).select(
        "dow", "weekday", "hour", "incident_count").collect()
    same_rows(out.collect(), expected, ordered=True)
    same_rows(again.collect(), expected, ordered=True)


def test_incremental_ingest_resumes_after_crash(spark, sf001):
    lines = tables.csv_lines(spark, sf001)
    expected = scan_readings(lines, keep_source=True).drop("delivered_at", "line_no").collect()
    folder = tempfile.mkdtemp(prefix="ingest-")
    ingest = DeliveryIngest(spark, folder)
    assert ingest.run_once(lines, max_deliveries=1) == 1
    ingest.run_once(lines, max_deliveries=1, commit=False)  # crash before the commit
    ingest.run_all(lines, max_deliveries=1)
    same_rows(ingest.table().collect(), expected)
    assert ingest.run_once(lines) == 0


def test_incremental_ingest_replaces_redelivered_object(spark):
    t1, t2 = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)
    header = "StationName,StationLocation,DateTime,RecordId,RoadSurfaceTemperature,AirTemperature"
    # Made-up deliveries: the second replaces the first version of the object.
    rows = [("conditions/a.csv", t1, 1, header), ("conditions/a.csv", t1, 2, "S,x,2017-01-01 00:00:00,1,1.0,1.0"),
            ("conditions/a.csv", t1, 3, "S,x,2017-01-01 01:00:00,2,2.0,2.0"),
            ("conditions/a.csv", t2, 1, header), ("conditions/a.csv", t2, 2, "S,x,2017-01-01 00:00:00,1,9.0,1.0")]
    lines = spark.createDataFrame(rows, CSV_LINES_SCHEMA)
    ingest = DeliveryIngest(spark, tempfile.mkdtemp(prefix="ingest-"))
    ingest.run_all(lines, max_deliveries=1)
    got = [(r.RecordId, r.RoadSurfaceTemperature) for r in ingest.table().collect()]
    assert got == [(1, 9.0)]


def test_conditions_stream_drops_rows_behind_the_watermark(spark):
    work = tempfile.mkdtemp(prefix="wm-")
    header = "StationName,StationLocation,DateTime,RecordId,RoadSurfaceTemperature,AirTemperature"

    def delivery(i, when, readings):
        rows = [("conditions/a.csv", when, 1, header)] + [
            ("conditions/a.csv", when, j + 2, f"S,x,{t},{j},{v},{v}") for j, (t, v) in enumerate(readings)]
        spark.createDataFrame(rows, CSV_LINES_SCHEMA).coalesce(1).write.parquet(f"{work}/in/d{i}")

    # Made-up deliveries. The second closes hour 01:00, so the readings of that hour in the
    # third and fourth are dropped.
    delivery(0, dt.datetime(2017, 1, 1, 2), [("2017-01-01 01:10:00", 10.0), ("2017-01-01 01:20:00", 20.0)])
    delivery(1, dt.datetime(2017, 1, 1, 12), [("2017-01-01 11:00:00", 5.0)])
    delivery(2, dt.datetime(2017, 1, 1, 13), [("2017-01-01 01:30:00", 99.0), ("2017-01-01 12:10:00", 7.0)])
    delivery(3, dt.datetime(2017, 1, 1, 15), [("2017-01-01 01:45:00", 50.0), ("2017-01-01 14:30:00", 8.0)])
    out = run_conditions_stream(spark, work + "/in/*", work + "/state", delay="1 hour").collect()
    first = [r for r in out if r.hour_start == dt.datetime(2017, 1, 1, 1)]
    assert len(first) == 1 and first[0].n_readings == 2 and first[0].avg_road_temp == 15.0
    assert [r.hour_start.hour for r in out] == [1, 11, 12]


def test_conditions_stream_takes_many_deliveries_in_one_batch(spark):
    start, header = dt.datetime(2017, 1, 1), "StationName,StationLocation,DateTime,RecordId,RoadSurfaceTemperature,AirTemperature"
    # Made-up deliveries: each reports a new hour, the hour before, which is still open, and one closed long ago.
    lines = []
    for i in range(40):
        times = [start + dt.timedelta(hours=h, minutes=5) for h in (i, max(i - 1, 0), max(i - 9, 0))]
        lines += [(f"conditions/{i:02d}.csv", start + dt.timedelta(days=1, hours=i), 1, header)]
        lines += [(f"conditions/{i:02d}.csv", start + dt.timedelta(days=1, hours=i), j + 2, f"S,x,{t},{j},{i},")
                  for j, t in enumerate(times)]
    table = spark.createDataFrame(lines, CSV_LINES_SCHEMA)
    expected, latest = {}, start
    for i in range(40):
        for h in (i, max(i - 1, 0), max(i - 9, 0)):
            if start + dt.timedelta(hours=h + 1) > latest - dt.timedelta(hours=2):
                expected.setdefault(h, []).append(i)
        latest = start + dt.timedelta(hours=i, minutes=5)
    expected = [(start + dt.timedelta(hours=h), len(v), sum(v) / len(v), None) for h, v in expected.items()
                if start + dt.timedelta(hours=h + 1) <= latest - dt.timedelta(hours=2)]
    work = tempfile.mkdtemp(prefix="wm-")
    for part, some in enumerate(("object_name < 'conditions/25'", "object_name >= 'conditions/25'")):  # with a stop between
        table.where(some).repartition(3).write.parquet(f"{work}/in/part-{part}")
        out = run_conditions_stream(spark, work + "/in/*", work + "/state", delay="2 hours").collect()
        run_conditions_stream(spark, work + "/in/*", work + "/state", delay="2 hours")  # nothing new
        batches = [f for f in os.listdir(work + "/state/stream/commits") if f.isdigit()]
        assert len(batches) == part + 1
    same_rows(out, expected)
