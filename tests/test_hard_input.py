"""Input that once broke a job or changed its result: long lines, far years, clock changes,
out-of-range coordinates, folder tables and tables without rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from roadcast.functions.csvline import split_fields
from roadcast.functions.timekeys import hour_of, iso_dow, parse_incident_time
from roadcast.jobs import streams
from roadcast.operators.sizing import broadcast_if_small
from roadcast.plans.ingest import merge_readings_by_record
from roadcast.storage import new_run_folder, write_table


def test_lines_of_any_length_and_inner_quotes(spark):
    lines = ["," * 200_000, 'I-80 "East",x,2017-01-02 07:00:00,3,40.0,36.0', '"a,b",c', '"a"b,c', "a,b\n", ""]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r[0] for r in rows.orderBy("i").select(split_fields("line")).collect()]
    assert got[0] == [None] * 200_001
    assert got[1] == ['I-80 "East"', "x", "2017-01-02 07:00:00", "3", "40.0", "36.0"]
    assert got[2:] == [["a,b", "c"], None, ["a", "b\n"], [None]]


def test_far_years_count_in_their_slot(spark):
    texts = ["1/2/300000 7:05", "1/2/9999999999 7:05", "2/29/300000 1:00", "2/29/300001 1:00", "1/2/2017 7:05\n", "1/2/2017 7:05"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, t string").orderBy("i")
    time = parse_incident_time("t", any_year=True)
    got = [tuple(r) for r in rows.select(iso_dow(time), hour_of(time)).collect()]
    alike = [dt.date(2000, 1, 2), dt.date(2399, 1, 2), dt.date(2000, 2, 29)]  # 400-year cycle
    assert got == [(alike[0].isoweekday(), 7), (alike[1].isoweekday(), 7), (alike[2].isoweekday(), 1),
                   (None, None), (None, None), (1, 7)]
    assert [r[0] is None for r in rows.select(parse_incident_time("t")).collect()] == [True] * 5 + [False]


def test_few_but_long_rows_are_not_broadcast(spark):
    rows = spark.range(3).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString()
    assert hinted(broadcast_if_small(rows, 3)) and not hinted(broadcast_if_small(rows, 2))
    assert not hinted(broadcast_if_small(rows, 3, max_bytes=2_000))


def test_streams_read_folder_tables_and_empty_ones(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("station_readings", "traffic_incidents"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.streaming_incident_counts, streams.streaming_weekday_hour_profile):
        assert job(spark, folder).collect() == job(spark, sf001).collect()
    empty = tempfile.mkdtemp(prefix="tables-")
    for name in ("station_readings", "traffic_incidents"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert streams.streaming_incident_counts(spark, empty).count() == 0
    assert streams.streaming_weekday_hour_profile(spark, empty).count() == 0


def test_tables_without_rows_keep_their_columns(spark):
    rows = spark.range(3).withColumn("status", F.lit("x")).limit(0)
    assert write_table(rows, new_run_folder(spark, "empty") + "/t", ["status"]).schema.names == ["id", "status"]


def test_a_published_merge_can_be_merged_again(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/csv_lines.parquet")
    once = write_table(merge_readings_by_record(None, lines), new_run_folder(spark, "merge") + "/t")
    again = merge_readings_by_record(once, lines)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
