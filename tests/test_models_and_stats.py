"""Models and approximate statistics: held-out accuracy, cluster properties, rank error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from roadcast.functions.timekeys import ntz
from roadcast.plans.models import hotspot_clusters, hourly_training_table, poisson_deviance, train_and_score
from roadcast.sources import tables


def test_incident_model_beats_constant_rate_on_held_out_hours(spark, sf01):
    hourly = hourly_training_table(tables.readings(spark, sf01), tables.incidents(spark, sf01)).cache()
    cutoff = ntz("2017-10-01 00:00:00")
    train, test = hourly.where(F.col("hour_start") < cutoff), hourly.where(F.col("hour_start") >= cutoff)
    _, scored = train_and_score(test, train)
    rate = train.agg(F.avg("incidents")).first()[0]
    baseline = test.withColumn("predicted_incidents", F.lit(rate))
    assert poisson_deviance(scored) < poisson_deviance(baseline)


def test_every_hour_is_scored(spark, sf001):
    hourly = hourly_training_table(tables.readings(spark, sf001), tables.incidents(spark, sf001))
    _, scored = train_and_score(hourly)
    assert scored.count() == hourly.count()
    assert scored.where(F.col("predicted_incidents").isNull() | (F.col("predicted_incidents") < 0)).count() == 0


def test_clusters_cover_all_located_incidents(spark, sf001):
    inc = tables.incidents(spark, sf001)
    out = hotspot_clusters(inc, k=5).collect()
    located = inc.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    assert sum(r.n_incidents for r in out) == located.count()
    placed = located.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0))).count()
    assert sum(r.n_incidents for r in hotspot_clusters(inc, k=5, drop_null_island=True).collect()) == placed
    assert len(out) == 5
    assert all(r.max_distance_km >= r.mean_distance_km >= 0 for r in out)
