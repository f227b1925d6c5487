"""Properties of the profile over the whole odd table set."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadcast.functions.timekeys import hour_of, parse_incident_time, text_hour
from roadcast.plans.profile import weekday_hour_profile
from roadcast.sources import tables


def test_text_hour_agrees_with_parsed_hour(spark, odd):
    inc = tables.incidents(spark, odd)
    t = parse_incident_time("event_date")
    disagree = inc.where(t.isNotNull() & (text_hour("event_date") != hour_of(t))).count()
    assert disagree == 0


def test_counts_sum_to_parsable_incidents_and_cells_are_bounded(spark, odd):
    readings, incidents = tables.readings(spark, odd), tables.incidents(spark, odd)
    profile = weekday_hour_profile(readings, incidents).collect()
    parsable = incidents.where(parse_incident_time("event_date").isNotNull()).count()
    assert sum(r.incident_count or 0 for r in profile) == parsable
    assert len(profile) <= 168
    assert len({(r.dow, r.hour) for r in profile}) == len(profile)


def test_profile_independent_of_partitioning_and_order(spark, odd):
    readings, incidents = tables.readings(spark, odd), tables.incidents(spark, odd)
    base = weekday_hour_profile(readings, incidents, digits=6).collect()
    shuffled_r = readings.repartition(13).orderBy(F.rand(7))
    shuffled_i = incidents.repartition(5).orderBy(F.rand(8))
    again = weekday_hour_profile(shuffled_r, shuffled_i, digits=6).collect()
    assert base == again
