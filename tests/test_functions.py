"""Column expressions on hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadcast.functions.csvline import incidents_fields, readings_fields
from roadcast.functions.names import station_key
from roadcast.functions.timekeys import hour_start, parse_incident_time, text_hour, week_start, weekday_name


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize("text,expected", [
    ("1/2/2017 7:05", dt.datetime(2017, 1, 2, 7, 5)),
    ("01/02/2017 07:05", dt.datetime(2017, 1, 2, 7, 5)),
    ("1/2/17 7:5", dt.datetime(17, 1, 2, 7, 5)),
    ("2/29/2016 0:00", dt.datetime(2016, 2, 29, 0, 0)),
    ("2/29/2017 0:00", None), ("2/30/2017 1:00", None), ("1/2/2017 24:00", None), ("1/2/2017 7:60", None),
    ("1/2/2017 7:05:30", None), ("1/2/2017 7:05 PM", None), (" 1/2/2017 7:05", None),
    ("2017-01-02 07:05", None), ("", None), (None, None),
])
def test_parse_incident_time(spark, text, expected):
    assert one(spark, text, parse_incident_time) == expected


@pytest.mark.parametrize("text,expected", [
    ("1/2/2017 7:05", 7), ("1/2/2017 07:05", 7), ("1/2/2017 24:00", 24), ("1/2/2017 7:05 PM", 7),
    ("1/2/2017 7:05:30", 7), (" 1/2/2017 7:05", None), ("1/2/2017", None), ("7:05 1/2/2017", None),
    ("1/2/2017 :05", None), ("1/2/2017 x7:05", None), (None, None),
])
def test_text_hour(spark, text, expected):
    assert one(spark, text, text_hour) == expected


def test_station_key(spark):
    assert one(spark, "  Cañada   Verde\tRAMP ", station_key) == "cañada verde ramp"
    assert one(spark, "CAÑADA VERDE RAMP", station_key) == one(spark, "Cañada Verde Ramp", station_key)


def test_weekday_name(spark):
    names = [one(spark, d, weekday_name, "v int") for d in (1, 7, 0, 8, None)]
    assert names == ["MONDAY", "SUNDAY", None, None, None]


def test_hour_start_is_wall_clock_in_any_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = one(spark, dt.datetime(2017, 3, 12, 2, 30, 45), hour_start, "v timestamp_ntz")
            assert got == dt.datetime(2017, 3, 12, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_week_start(spark):
    assert one(spark, dt.datetime(2017, 1, 8, 23, 0), week_start, "v timestamp_ntz") == dt.date(2017, 1, 2)
    assert one(spark, dt.datetime(2017, 1, 9, 0, 0), week_start, "v timestamp_ntz") == dt.date(2017, 1, 9)


# Lines below are made up for the test, including the broken ones.
@pytest.mark.parametrize("line,reject,fields", [
    ('A,"(1, 2)",2017-01-01 01:02:03,5,1.5,2', None, ("A", "(1, 2)", dt.datetime(2017, 1, 1, 1, 2, 3), 5, 1.5, 2.0)),
    ("A,,2017-01-01T01:02:03.5,,,", None, ("A", None, dt.datetime(2017, 1, 1, 1, 2, 3, 500000), None, None, None)),
    ("A,b,2017-01-01 01:02:03,n/a,1,2", "bad_value", None),
    ("A,b,01/01/2017 01:02:03 AM,1,1,2", "bad_value", None),
    ("A,b,2017-02-30 01:02:03,1,1,2", "bad_value", None),
    ("A,b,2017-01-01 01:02:03,99999999999,1,2", "bad_value", None),
    ("A,b,2017-01-01 01:02:03,1,1.5d,2", "bad_value", None),
    ("A,(1, 2)", "field_count", None),
    ('A,"(1, 2),2017-01-01 01:02:03,1,1,2', "field_count", None),
    ("A,b,2017-01-01 01:02:03,1,1,2,extra", "field_count", None),
])
def test_readings_line_typing(spark, line, reject, fields):
    row = spark.createDataFrame([(line,)], "line string").select(readings_fields("line").alias("t")).first().t
    assert row.reject == reject
    if fields:
        assert tuple(row)[:6] == fields


@pytest.mark.parametrize("line,reject", [
    ("E1,1/2/2017 7:05,-96.1,41.2", None), ("E1,,,", None), ("E1,1/2/2017 7:05,bad,41.2", "bad_value"),
    ("E1,1/2/2017 7:05", "field_count"), ('E1,"1/2/2017, 7:05",-96.1,41.2', None),
])
def test_incident_line_typing(spark, line, reject):
    row = spark.createDataFrame([(line,)], "line string").select(incidents_fields("line").alias("t")).first().t
    assert row.reject == reject


def test_rounding_is_half_away_from_zero_on_exact_halves(spark):
    from roadcast.operators.aggregate import rounded
    df = spark.createDataFrame([(65.3903125,), (-0.0000005,), (1.0000004,), (float("nan"),), (1e30,), (None,)],
                               "v double")
    got = [r.x for r in df.select(rounded(F.col("v"), 6).alias("x")).collect()]
    assert got[:3] == [65.390313, -0.000001, 1.0]
    assert got[3] != got[3]  # NaN passes through
    assert got[4:] == [1e30, None]


def _python_parse(text):
    """Plain-Python statement of the incident time format, for comparison."""
    import re
    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d+) (\d{1,2}):(\d{1,2})", text, flags=re.ASCII)
    if not m:
        return None
    mo, d, y, h, mi = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


def test_parse_incident_time_matches_python_on_generated_text(spark):
    import random
    rnd = random.Random(11)
    pieces = ["1", "01", "2", "12", "13", "29", "30", "31", "0", "00", "23", "24", "59", "60", "7", "5"]
    years = ["2016", "2017", "17", "0017", "2000", "1900", "2024", "9999"]
    texts = []
    for _ in range(3000):
        t = f"{rnd.choice(pieces)}/{rnd.choice(pieces)}/{rnd.choice(years)} {rnd.choice(pieces)}:{rnd.choice(pieces)}"
        if rnd.random() < 0.1:
            t = rnd.choice([" " + t, t + ":00", t + " PM", t.replace("/", "-"), t.replace(" ", "  ")])
        texts.append(t)
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.x for r in df.select(parse_incident_time("v").alias("x")).collect()]
    assert got == [_python_parse(t) for t in texts]


def _python_split(line: str):
    """Char-by-char split of a CSV line: fields are fully quoted (no quote inside) or
    free of quotes and commas; returns None for any other line."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = line.find('"', i + 1)
            if j < 0:
                return None
            fields.append(line[i + 1:j])
            i = j + 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j])
            i = j
        if i == n:
            return [f if f != "" else None for f in fields]
        if line[i] != ",":
            return None
        i += 1


def _python_type_reading(line: str):
    import re
    f = _python_split(line)
    if f is None or len(f) != 6:
        return "field_count"
    ok = True
    if f[2] is not None:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?", f[2], flags=re.ASCII)
        try:
            ok &= bool(m) and dt.datetime(*(int(g) for g in m.groups()[:6])) is not None
        except ValueError:
            ok = False
    if f[3] is not None:
        ok &= bool(re.fullmatch(r"[+-]?\d+", f[3], flags=re.ASCII)) and -2**31 <= int(f[3]) < 2**31
    for v in f[4:6]:
        if v is not None:
            ok &= bool(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v, flags=re.ASCII))
    return None if ok else "bad_value"


def test_readings_line_typing_matches_python_on_generated_lines(spark):
    import random
    rnd = random.Random(5)
    names = ["North", "", '"Cañada, Verde"', "x y", '"a"b', '"open']
    places = ['"(41.3, -96.1)"', "(41.3", "", '""', "note"]
    times = ["2017-01-02 07:00:00", "2017-01-02T07:00:00.25", "2017-02-30 01:00:00", "01/02/2017 07:00:00 AM",
             "", "2017-1-2 07:00:00", "2017-01-02 24:00:00", "2017-01-02 07:00"]
    ids = ["1", "-5", "+7", "2147483647", "2147483648", "n/a", "", "1.0"]
    temps = ["40.5", "-9999.0", ".5", "5.", "1e3", "abc", "", "1.5d", "NaN"]
    lines = []
    for _ in range(2500):
        parts = [rnd.choice(names), rnd.choice(places), rnd.choice(times), rnd.choice(ids),
                 rnd.choice(temps), rnd.choice(temps)]
        k = rnd.random()
        if k < 0.05:
            parts = parts[:rnd.randint(1, 5)]
        elif k < 0.08:
            parts.append("extra")
        lines.append(",".join(parts))
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.reject for r in df.select(readings_fields("line").getField("reject").alias("reject")).collect()]
    assert got == [_python_type_reading(x) for x in lines]


def _python_text_hour(text):
    if text is None:
        return None
    space, colon = text.find(" "), text.find(":")
    if space < 0 or colon < 0 or colon < space:
        return None
    digits = text[space + 1:colon]
    if digits == "" or not all(c in "0123456789" for c in digits):
        return None
    return int(digits)


def test_text_hour_matches_python_on_generated_text(spark):
    import random
    rnd = random.Random(9)
    alphabet = ["1", "7", "07", "24", "/", " ", ":", "05", "PM", "x", "2017", "-", "T"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.x for r in df.select(text_hour("v").alias("x")).collect()]
    assert got == [_python_text_hour(t) for t in texts]


def test_station_key_matches_python_on_generated_names(spark):
    import random
    import re
    rnd = random.Random(13)
    pieces = ["Alder", "RIDGE", "cut", "Cañada", " ", "  ", "\t", "\n", "-", "Ñ"]
    names = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 6))) for _ in range(2000)]
    ws = "[ \t\n\x0b\f\r]"

    def python_key(s):
        return re.sub(ws + "+", " ", re.sub(f"^{ws}+|{ws}+$", "", s)).lower()

    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r.x for r in df.select(station_key("v").alias("x")).collect()]
    assert got == [python_key(n) for n in names]


def test_incident_line_typing_matches_python_on_generated_lines(spark):
    import random
    import re
    rnd = random.Random(17)
    ids = ["E1", "", '"E,2"', '"E3', "E 4"]
    dates = ["1/2/2017 7:05", "", " 1/2/2017 7:05", '"1/2/2017, 7:05"', "2/30/2017 1:00"]
    coords = ["-96.1", "41.2", "", "bad", "0.0", "1e2", ".5", "-"]
    lines = []
    for _ in range(2000):
        parts = [rnd.choice(ids), rnd.choice(dates), rnd.choice(coords), rnd.choice(coords)]
        if rnd.random() < 0.08:
            parts = parts[:rnd.randint(1, 3)] if rnd.random() < 0.5 else parts + ["x"]
        lines.append(",".join(parts))

    def python_reject(line):
        f = _python_split(line)
        if f is None or len(f) != 4:
            return "field_count"
        num = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        if any(v is not None and not re.fullmatch(num, v, flags=re.ASCII) for v in f[2:]):
            return "bad_value"
        return None

    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.reject for r in df.select(incidents_fields("line").getField("reject").alias("reject")).collect()]
    assert got == [python_reject(x) for x in lines]
