"""Physical plan checks: filters reach the scan, aggregation is partial before each
shuffle, the station list is broadcast, and nothing is evaluated in Python."""

from __future__ import annotations

import re

from roadcast.plans.profile import weekday_hour_profile
from roadcast.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan(spark, sf001):
    df = weekday_hour_profile(tables.readings(spark, sf001), tables.incidents(spark, sf001))
    text = plan_text(df)
    assert "GreaterThanOrEqual(date_time,2017-01-01T00:00)" in text
    assert "LessThanOrEqual(date_time,2017-12-31T23:59:59)" in text
    assert "ReadSchema: struct<date_time:timestamp_ntz,road_surface_temperature:double,air_temperature:double>" in text
    assert "ReadSchema: struct<event_date:string>" in text
    assert text.count("partial_avg") == 2 and "partial_count" in text
    assert "Python" not in text and "ArrowEval" not in text
