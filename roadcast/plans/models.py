"""Models on Spark ML: an hourly incident-count model and incident hotspot clusters.

Both train with Spark ML estimators whose passes are distributed aggregations
(iteratively reweighted least squares for the Poisson model, Lloyd iterations
for k-means); only model coefficients and centres, a few dozen numbers, reach
the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window, functions as F

from roadcast.functions.geo import great_circle_km
from roadcast.functions.timekeys import hour_of, hour_start, iso_dow
from roadcast.plans.profile import parsed_incidents

FEATURES = ["dow", "hour", "avg_road_temp", "avg_air_temp"]


def hourly_training_table(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per calendar hour with both network mean temperatures: ``hour_start,
    dow, hour, avg_road_temp, avg_air_temp, incidents`` (parsed incidents written in
    that hour, 0 if none). An hour lacking one mean takes the other, and one lacking both the
    average of its hour of day."""
    any_hour = Window.partitionBy(F.hour("hour_start"))
    x = (readings.where(F.col("date_time").isNotNull())
         .select(hour_start("date_time").alias("hour_start"), "road_surface_temperature", "air_temperature")
         .groupBy("hour_start").agg(F.avg("road_surface_temperature").alias("avg_road_temp"),
                                     F.avg("air_temperature").alias("avg_air_temp"))
         .select("hour_start", F.coalesce("avg_road_temp", "avg_air_temp", F.avg("avg_road_temp").over(any_hour), F.lit(0.0)).alias("avg_road_temp"),
                 F.coalesce("avg_air_temp", "avg_road_temp", F.avg("avg_air_temp").over(any_hour), F.lit(0.0)).alias("avg_air_temp")))
    y = (parsed_incidents(incidents).select(hour_start("event_time").alias("hour_start"))
         .groupBy("hour_start").agg(F.count(F.lit(1)).alias("incidents")))
    table = x.join(y, "hour_start", "left").withColumn("incidents", F.coalesce("incidents", F.lit(0)))
    return table.select("hour_start", iso_dow("hour_start").alias("dow"), hour_of("hour_start").alias("hour"),
                        "avg_road_temp", "avg_air_temp", F.col("incidents").cast("double"))


def incident_model_pipeline(reg_param: float = 1e-3, max_iter: int = 50) -> Pipeline:
    """Poisson regression of incidents per hour on one-hot weekday and hour plus both temperatures."""
    onehot = OneHotEncoder(inputCols=["dow", "hour"], outputCols=["dow_vec", "hour_vec"], dropLast=True)
    assemble = VectorAssembler(inputCols=["dow_vec", "hour_vec", "avg_road_temp", "avg_air_temp"],
                               outputCol="features")
    glm = GeneralizedLinearRegression(family="poisson", link="log", labelCol="incidents",
                                      featuresCol="features", predictionCol="predicted_incidents",
                                      regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[onehot, assemble, glm])


def train_and_score(hourly: DataFrame, train: DataFrame | None = None, reg_param: float = 1e-3):
    """Fit the model on ``train`` (all of ``hourly`` by default) and score every hour.

    Returns ``(model, scored)``; ``scored`` has the training columns plus
    ``predicted_incidents``.
    """
    model = incident_model_pipeline(reg_param).fit(train if train is not None else hourly)
    scored = model.transform(hourly).select(
        "hour_start", "dow", "hour", "avg_road_temp", "avg_air_temp", "incidents", "predicted_incidents")
    return model, scored


def poisson_deviance(scored: DataFrame, prediction: str = "predicted_incidents") -> float:
    """Mean Poisson deviance of predictions against ``incidents`` (lower is better)."""
    y, mu = F.col("incidents"), F.col(prediction)
    term = F.when(y > 0, y * F.log(y / mu)).otherwise(0.0) - (y - mu)
    return scored.agg(F.avg(2 * term)).first()[0]


def hotspot_clusters(incidents: DataFrame, k: int = 8, seed: int = 7, drop_null_island: bool = False,
                     max_iter: int = 40) -> DataFrame:
    """Cluster incident locations with k-means and report each cluster's centre and size.

    Coordinates are projected so that a degree of longitude and of latitude weigh
    the same distance at the data's mean latitude. Rows without coordinates are
    left out; the (0.0, 0.0) placeholder is a place like any other, unless
    ``drop_null_island`` is set. Columns: ``cluster_id, center_latitude, center_longitude, n_incidents,
    mean_distance_km, max_distance_km``.
    """
    pts = incidents.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if drop_null_island:
        pts = pts.where(~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    mean_lat = pts.agg(F.avg("latitude")).first()[0]
    if mean_lat is None:
        return pts.sparkSession.createDataFrame(
            [], "cluster_id int, center_latitude double, center_longitude double, n_incidents bigint, "
                "mean_distance_km double, max_distance_km double")
    scale = math.cos(math.radians(mean_lat))
    projected = pts.select("latitude", "longitude", (F.col("longitude") * scale).alias("x"),
                           F.col("latitude").alias("y"))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(projected)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster_id").fit(vec)
    assigned = model.transform(vec)
    centers = assigned.groupBy("cluster_id").agg(
        F.avg("latitude").alias("center_latitude"), F.avg("longitude").alias("center_longitude"),
        F.count(F.lit(1)).alias("n_incidents"))
    with_center = assigned.join(F.broadcast(centers), "cluster_id")
    dist = great_circle_km("latitude", "longitude", "center_latitude", "center_longitude")
    spread = with_center.groupBy("cluster_id").agg(F.avg(dist).alias("mean_distance_km"),
                                                   F.max(dist).alias("max_distance_km"))
    return (centers.join(spread, "cluster_id")
            .select(F.col("cluster_id").cast("int"), "center_latitude", "center_longitude", "n_incidents",
                    "mean_distance_km", "max_distance_km").orderBy(F.desc("n_incidents"), "cluster_id"))
