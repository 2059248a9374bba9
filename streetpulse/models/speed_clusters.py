"""Clustering of city blocks by their daily speed profile."""

import itertools

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.operators.flows import KMH_PER_MPS, block_movement
from streetpulse.operators.tracks import Tracks
from streetpulse.plans.scratch import materialize

# The hours of the day aggregated into each speed column of a profile.
DAY_PARTS = {
    "night_kmh": (*range(7), *range(20, 24)),
    "morning_kmh": (*range(7, 10),),
    "midday_kmh": (*range(10, 16),),
    "evening_kmh": (*range(16, 20),),
}

# Iterate until cluster assignments stop changing.
_CONVERGENCE_PARAMS = {"tol": 1e-9, "maxIter": 10_000}


def cluster_speed_profiles(tracks: Tracks, n_clusters: int = 4) -> DataFrame:
    """Return each block's four mean speeds and its k-means ``cluster``, numbered from slowest to fastest."""
    speeds = (_mean_speed(hours).alias(name) for name, hours in DAY_PARTS.items())
    profiles = materialize(
        block_movement(tracks)
        .groupBy("block")
        .agg(*speeds)
        .sortWithinPartitions("block")
    )
    n_clusters = min(n_clusters, profiles.select(*DAY_PARTS).distinct().count())
    if n_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    train_df = profiles.withColumn("features", array_to_vector(F.array(*DAY_PARTS)))
    model = _fit_without_empty_clusters(train_df, n_clusters)
    ranks = np.sum(model.clusterCenters(), axis=1).argsort().argsort().tolist()
    return model.transform(train_df).select(
        *profiles.columns, F.get(F.lit(ranks), "prediction").alias("cluster")
    )


def _mean_speed(hours: tuple[int, ...]) -> Column:
    """Compute a block's mean speed during ``hours``, falling back to its overall mean if they have no movement."""
    filter_sql = f"FILTER (WHERE week_hour % 24 IN {hours})"
    return KMH_PER_MPS * F.expr(
        f"coalesce(sum(metres) {filter_sql} / sum(seconds) {filter_sql}, sum(metres) / sum(seconds))"
    )


def _fit_without_empty_clusters(train_df: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed whenever the initialization results in an empty cluster."""
    models = (
        KMeans(k=n_clusters, seed=seed, **_CONVERGENCE_PARAMS).fit(train_df)
        for seed in itertools.count()
    )
    return next(
        model
        for model in models
        if np.count_nonzero(model.summary.clusterSizes) == n_clusters
    )
