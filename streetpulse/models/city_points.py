"""Reference points fitted to traffic density, which cover it more efficiently than a uniform grid."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.pings import pings_in_cells
from streetpulse.plans.scratch import materialize
from streetpulse.spatial.nearest import find_nearest_place

DEFAULT_POINTS = 400

_PATCH_M = 60

# k-means runs until no centroid moves further than this in one iteration.
_CONVERGENCE_TOLERANCE_M = 1.0
_UNLIMITED_ITERATIONS = 2**31 - 1


def learn_city_points(
    pings: DataFrame, max_points: int = DEFAULT_POINTS, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Fit up to ``max_points`` points, numbered south to north, each with its ping count and RMS distance ``rms_m``.

    k-means runs on the weighted mean positions of small patches, whose number is bounded by the city's area.
    The pings are scanned twice: once to aggregate the patches and once to compute exact fit statistics.
    """
    pings = pings_in_cells(pings, grid)
    centroids = materialize(_fit_kmeans_centroids(pings, max_points, grid))
    stats = (
        find_nearest_place(pings, centroids, tie_m=1e-6)
        .groupBy("place_id")
        .agg(F.count("*").alias("pings"), F.expr("sqrt(avg(metres * metres)) AS rms_m"))
    )
    point_no = F.row_number().over(Window.orderBy("lat", "lng")) - 1
    return stats.join(centroids, "place_id").select(
        point_no.alias("point_no"), "lat", "lng", "pings", "rms_m"
    )


def as_places(points: DataFrame) -> DataFrame:
    """Convert learned points to the schema ``find_nearest_place`` expects, for use in place of the grid."""
    return points.selectExpr("bigint(point_no) AS place_id", "lat", "lng")


def _fit_kmeans_centroids(pings: DataFrame, max_points: int, grid: Grid) -> DataFrame:
    plane = grid.plane
    patches = materialize(
        pings.groupBy(
            F.floor(plane.x() / _PATCH_M).alias("col"),
            F.floor(plane.y() / _PATCH_M).alias("row"),
        ).agg(
            F.avg(plane.x()).alias("x"),
            F.avg(plane.y()).alias("y"),
            F.count("*").alias("weight"),
        )
    )
    n_patches, mean_weight = patches.agg(F.count("*"), F.avg("weight")).first()
    if n_patches > max_points:
        # Spark ignores weights when initializing centroids, so split high-weight patches into low-weight replicas.
        n_replicas = F.ceil(2 * F.col("weight") / mean_weight).cast("int")
        train_df = patches.select(
            array_to_vector(F.array("x", "y")).alias("features"),
            F.explode(F.array_repeat(F.col("weight") / n_replicas, n_replicas)).alias(
                "weight"
            ),
        )
        model = KMeans(
            k=max_points,
            weightCol="weight",
            maxIter=_UNLIMITED_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE_M,
            seed=0,
        ).fit(train_df)
        x, y = np.array(model.clusterCenters()).T
        patches = pings.sparkSession.createDataFrame(pa.table({"x": x, "y": y}))
    return patches.select(
        F.xxhash64("x", "y").alias("place_id"),
        plane.lat_at("y").alias("lat"),
        plane.lng_at("x").alias("lng"),
    )
