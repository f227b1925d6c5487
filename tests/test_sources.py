"""Reading CSV files and objects by bucket and name; header checks; store options."""

from __future__ import annotations

import os
import tempfile

import pytest

from roadcast.schemas import READINGS_CSV_HEADER
from roadcast.sources.csv_objects import HeaderMismatch, scan_incidents_files, scan_readings_files
from roadcast.sources.object_store import ObjectStore
from roadcast.storage import publish, shared_folder

# Made-up lines, including broken ones that must give no row.
READINGS_LINES = [
    READINGS_CSV_HEADER,
    'North,"(47.6, -122.3)",2017-01-02 07:00:00,3,40.0,36.0',
    "South,,2017-01-03T17:15:00,6,55.5,",
    "",
    "South,(1, 2)",
    "South,x,2017-01-03 17:15:00,n/a,1,2",
]


def write_bucket(objects: dict[str, list[str]]) -> str:
    root = tempfile.mkdtemp(prefix="bucket-")
    for name, lines in objects.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def test_scan_readings_files(spark):
    root = write_bucket({"conditions/a.csv": READINGS_LINES, "conditions/b.csv": READINGS_LINES[:2]})
    store = ObjectStore(bucket=root, scheme="file")
    rows = store.read_readings(spark, ["conditions/a.csv", "conditions/b.csv"]).collect()
    assert sorted((r.StationName, r.RecordId, r.AirTemperature) for r in rows) == [
        ("North", 3, 36.0), ("North", 3, 36.0), ("South", 6, None)]


def test_missing_header_is_reported(spark):
    root = write_bucket({"conditions/bad.csv": READINGS_LINES[1:]})
    with pytest.raises(HeaderMismatch):
        scan_readings_files(spark, [f"file://{root}/conditions/bad.csv"], root=f"file://{root}").collect()


def test_scan_incidents_files_keeps_time_text(spark):
    root = write_bucket({"accidents/a.csv": ["EventId,Date,Longitude,Latitude", "E1, 1/2/2017 7:05,-96.1,41.2",
                                             "E2,1/2/2017 7:05,bad,41.2"]})
    rows = scan_incidents_files(spark, [f"file://{root}/accidents/a.csv"], root=f"file://{root}").collect()
    assert [(r.EventId, r.Date) for r in rows] == [("E1", " 1/2/2017 7:05")]


def test_object_store_options():
    # Made-up endpoint and keys.
    store = ObjectStore(bucket="weather", endpoint="store.example:9000", access_key="AK", secret_key="SK",
                        tls=False)
    opts = store.options()
    assert store.root == "s3a://weather"
    assert store.locate(["conditions/a.csv"]) == ["s3a://weather/conditions/a.csv"]
    assert opts["fs.s3a.endpoint"] == "store.example:9000"
    assert opts["fs.s3a.connection.ssl.enabled"] == "false"
    assert opts["fs.s3a.access.key"] == "AK" and opts["fs.s3a.secret.key"] == "SK"
    assert "fs.s3a.access.key" not in ObjectStore(bucket="weather").options()


def test_publish_writes_new_folders_only(spark):
    df = spark.range(3)
    first = publish(df, "test_publish")
    second = publish(df, "test_publish")
    assert sorted(r.id for r in first.collect()) == [0, 1, 2] == sorted(r.id for r in second.collect())
    assert shared_folder(spark)


def test_bad_header_in_lines_fails_the_scan(spark):
    import datetime as dt

    from roadcast.schemas import CSV_LINES_SCHEMA
    from roadcast.sources.csv_objects import scan_readings
    when = dt.datetime(2018, 1, 1)
    # Made-up object whose first line is not the readings header.
    lines = spark.createDataFrame([("conditions/x.csv", when, 1, "Name,Where,When,Id,Road,Air"),
                                   ("conditions/x.csv", when, 2, READINGS_LINES[1])], CSV_LINES_SCHEMA)
    with pytest.raises(Exception, match="unexpected header"):
        scan_readings(lines).collect()
    assert scan_readings(lines, check_header=False).count() == 1


def test_report_from_store_matches_report_from_lines(spark, sf001):
    from roadcast.jobs.ingest import weekday_hour_report_from_lines, weekday_hour_report_from_store
    from roadcast.sources import tables
    from roadcast.sources.csv_objects import latest_deliveries
    lines = tables.csv_lines(spark, sf001)
    current = latest_deliveries(lines).orderBy("object_name", "line_no").collect()
    objects: dict[str, list[str]] = {}
    for r in current:
        objects.setdefault(r.object_name, []).append(r.line)
    root = write_bucket(objects)
    store = ObjectStore(bucket=root, scheme="file")
    names = sorted(objects)
    from_store = weekday_hour_report_from_store(
        spark, store, [n for n in names if n.startswith("conditions/")],
        [n for n in names if n.startswith("accidents/")]).collect()
    from_lines = weekday_hour_report_from_lines(lines).collect()
    assert from_store == from_lines and len(from_lines) > 0


def test_command_runs_on_two_stores_with_buckets_of_one_name(spark, capsys, monkeypatch):
    from roadcast.report_from_store import main, parse_stores
    one = write_bucket({"roads/conditions/a.csv": READINGS_LINES})
    two = write_bucket({"roads/accidents/a.csv": ["EventId,Date,Longitude,Latitude", "E1,1/2/2017 7:05,-96.1,41.2"]})
    main(["--scheme", "file", "--readings-bucket", one + "/roads", "--readings", "conditions/a.csv",
          "--incidents-bucket", two + "/roads", "--incidents", "accidents/a.csv"])
    assert "MONDAY" in capsys.readouterr().out
    monkeypatch.setenv("READINGS_ACCESS_KEY", "made-up-key")  # made up for this test
    monkeypatch.setenv("READINGS_SECRET_KEY", "made-up-secret")
    _, stores = parse_stores(["--readings-bucket", "roads", "--readings", "a", "--incidents-bucket", "roads",
                              "--incidents", "b", "--readings-endpoint", "https://one", "--no-incidents-tls"])
    first, second = stores["readings"].options(), stores["incidents"].options()
    assert first["fs.s3a.endpoint"] == "https://one" and first["fs.s3a.access.key"] == "made-up-key"
    assert "fs.s3a.access.key" not in second and second["fs.s3a.connection.ssl.enabled"] == "false"
    assert first["fs.s3a.impl.disable.cache"] == "true"
