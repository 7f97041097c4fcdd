"""Devices grouped by where they report from, with Spark ML's distributed k-means.

Each device is one point: the mean latitude and longitude of its readings whose coordinates
read as numbers within range. k-means (k-means|| start) iterates until no centre moves more
than ``tol``; every round is a distributed pass. Devices without such a reading have no cluster.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import materialize


def device_locations(readings: DataFrame) -> DataFrame:
    """Mean reported position per device, from readings with valid coordinates; NULL without any."""
    lat = F.col("latitude").try_cast("double")
    lon = F.col("longitude").try_cast("double")
    valid = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return (readings.groupBy("deviceID")
            .agg(F.avg(F.when(valid, lat)).alias("latitude"), F.avg(F.when(valid, lon)).alias("longitude"),
                 F.count(F.when(valid, 1)).alias("readings")))


def cluster_devices(points: DataFrame, k: int = 4, tol: float = 1e-4, seed: int = 7) -> DataFrame:
    """``points`` plus ``cluster`` and its centre (``center_latitude``, ``center_longitude``)."""
    points = materialize(points, "device-positions")
    placed = points.where("latitude IS NOT NULL")
    nowhere = points.where("latitude IS NULL").selectExpr(
        "*", "CAST(NULL AS int) cluster", "CAST(NULL AS double) center_latitude", "CAST(NULL AS double) center_longitude")
    positions = placed.select("latitude", "longitude").distinct().count()
    if positions < 2:  # k-means needs two; a single position is its own centre
        return placed.selectExpr("*", "0 cluster", "latitude center_latitude", "longitude center_longitude").unionByName(nowhere)
    assembled = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(placed)
    model = KMeans(k=max(2, min(k, positions)), maxIter=2**31 - 1, tol=tol, seed=seed,
                   featuresCol="features", predictionCol="cluster").fit(assembled)
    centres = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_latitude double, center_longitude double")
    labelled = model.transform(assembled).drop("features")
    return labelled.join(F.broadcast(centres), "cluster").select(
        *points.columns, "cluster", "center_latitude", "center_longitude").unionByName(nowhere)
