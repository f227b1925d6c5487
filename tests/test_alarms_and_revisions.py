"""Silent-station alarms and the report's revisions against plain loops over the deliveries, however runs are cut.

The deliveries are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadcast.jobs import ingest, streams
from roadcast.sources import tables
from roadcast.storage import new_run_folder
from roadcast.streaming.report_revisions import ReportRevisions
from roadcast.streaming.run_tables import OutOfOrder
from roadcast.streaming.silent_stations import SilenceWatch

LINES = "object_name string, delivered_at timestamp_ntz, line_no bigint, line string"
START = dt.datetime(2017, 5, 1)
STATIONS = [(1, "North Gate"), (2, "South Gate"), (3, "Never Heard")]


def made_up_deliveries(seed: int, n: int = 14) -> list[tuple]:
    """``(object_name, delivered_at, rows)``: late, repeated, unreadable and empty deliveries included."""
    rng, found = random.Random(seed), []
    for i in range(n):
        at, rows = START + dt.timedelta(hours=3 * (i - i % 2)), []  # two at a time
        if rng.random() < 0.3:
            name = f"accidents/{i % 2}-{rng.randrange(2)}"
            rows = [("e", f"5/{rng.randint(1, 3)}/{rng.choice([2017, 2017, 999999])} {rng.randrange(2)}:10", None, None) for _ in range(rng.randrange(4))]
        else:
            name = f"conditions/{i % 2}-{rng.randrange(3)}"
            for _ in range(rng.randrange(5)):
                when = at - dt.timedelta(hours=rng.choice([0, 0, 1, 7, 30]))
                rows.append((rng.choice(["north  gate", "South Gate ", "Elsewhere"]), None, when, 1, rng.choice([30.1, 0.2, 1e30, None]), rng.choice([25.5, None])))
        found.append((name, at, rows))
    return sorted(found, key=lambda d: (d[1], d[0]))


def as_lines(spark, deliveries):
    text = lambda row: ",".join("" if v is None else str(v) for v in row)
    rows = [(name, at, i, line) for name, at, body in deliveries for i, line in enumerate(["header", *map(text, body), "bad"], 1)]
    return spark.createDataFrame(rows, LINES)


def plain_alarms(deliveries):
    last, clock, alarms = {}, None, {}
    for name, at, rows in deliveries:
        if not name.startswith("conditions/"):
            continue
        for station, _, when, *_ in rows:
            clock = max(clock or when, when)
            key = {"north gate": 1, "south gate": 2}.get(" ".join(station.split()).lower())
            if key and when > last.get(key, dt.datetime.min):
                if (key, last.get(key)) in alarms and alarms[key, last[key]][1] is None:
                    alarms[key, last[key]][1] = at
                last[key] = when
        for key, when in last.items():
            if clock > when + dt.timedelta(hours=6):
                alarms.setdefault((key, when), [at, None])
    return sorted(((*k, *v) for k, v in alarms.items()), key=str)


def plain_revisions(deliveries):
    objects, report, log = {}, {}, []
    for name, at, rows in deliveries:
        content = {}
        for row in rows:
            if name.startswith("accidents/"):
                day, year, hour = row[1].split("/")[1], int(row[1].split("/")[2].split()[0]), int(row[1].split()[1].split(":")[0])
                slot, value = (dt.date(2000 + (year - 2000) % 400, 5, int(day)).isoweekday(), hour), "incident"
            else:
                slot, value = (row[2].isoweekday(), row[2].hour), row[4:]
            content.setdefault(slot, Counter())[value] += 1
        before = objects.get(name, {})
        objects[name] = content
        for slot in sorted(set(before) | set(content)):
            if before.get(slot, Counter()) != content.get(slot, Counter()):
                counted = [v for o in objects.values() for v in o.get(slot, Counter()).elements()]
                mean = lambda i: (lambda v: sum(v) / len(v) if v else None)([c[i] for c in counted if c != "incident" and c[i] is not None])
                new = (mean(0), mean(1), counted.count("incident") or None)
                log.append((name, at, *slot, report.get(slot, (None,) * 3), new))
                report[slot] = new
    return log


def close(a, b):
    return a == b or (a is not None and b is not None and a == pytest.approx(b, abs=2e-6, rel=1e-9))


@pytest.mark.parametrize("seed,cuts", [(1, [99]), (1, [6, 18, 99]), (2, [12, 99]), (3, [99])])
def test_alarms_and_revisions_equal_plain_loops(spark, seed, cuts):
    deliveries = made_up_deliveries(seed)
    deliveries = list({d[:2]: d for d in deliveries}.values())
    lines = as_lines(spark, deliveries)
    stations = spark.createDataFrame(STATIONS, "station_id bigint, station_name string")
    watch = SilenceWatch(stations, new_run_folder(spark, "silence"))
    revisions = ReportRevisions(spark, new_run_folder(spark, "revisions"))
    for hours in cuts:
        part = lines.where(F.col("delivered_at") < F.lit(START + dt.timedelta(hours=hours)))
        watch.extend(part)
        revisions.extend(part)
    assert sorted(map(tuple, watch.alarms().collect()), key=str) == plain_alarms(deliveries)
    expected = plain_revisions(deliveries)
    got = sorted(revisions.log().collect(), key=lambda r: (r.delivered_at, r.object_name, r.dow, r.hour))
    assert [tuple(r[:4]) for r in got] == [e[:4] for e in expected]
    for r, (*_, old, new) in zip(got, expected):
        assert all(map(close, r[4:], [v for pair in zip(old, new) for v in pair])), (r, old, new)


def test_deliveries_are_taken_in_order(spark):
    deliveries = [("conditions/a", START + dt.timedelta(days=d), []) for d in (0, 1)]
    revisions = ReportRevisions(spark, new_run_folder(spark, "revisions"))
    revisions.extend(as_lines(spark, deliveries[1:]))
    with pytest.raises(OutOfOrder):
        revisions.extend(as_lines(spark, deliveries))


def test_last_revision_is_the_report_and_the_stream_continues(spark, sf001):
    lines = tables.csv_lines(spark, sf001)
    revisions = ReportRevisions(spark, new_run_folder(spark, "revisions"))
    revisions.extend(lines)
    report = {(r.dow, r.hour): (r.avg_road_temp, r.avg_air_temp, r.incident_count) for r in revisions.report().collect()}
    expected = {(r.dow, r.hour): (r.avg_road_temp, r.avg_air_temp, r.incident_count) for r in ingest.csv_weekday_hour_report(spark, sf001).collect()}
    assert report.keys() == expected.keys() and all(all(map(close, report[k], expected[k])) for k in report)
    watch = SilenceWatch(tables.stations(spark, sf001), new_run_folder(spark, "silence"))
    folder = new_run_folder(spark, "lines")
    times = sorted(r[0] for r in lines.where("object_name LIKE 'conditions/%'").select("delivered_at").distinct().collect())
    for time in times:
        lines.where(F.col("delivered_at") == F.lit(time)).coalesce(1).write.mode("append").parquet(folder)
        watch.follow(folder)
    assert sorted(watch.alarms().collect()) == sorted(streams.silent_station_alarms(spark, sf001).collect())
