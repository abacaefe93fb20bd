"""K-means clustering of playing styles by goals scored, goals conceded and draw rate."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    stddev_pop,
    struct,
)

from pitchlake.analytics.sides import get_team_results
from pitchlake.session import materialize

_FEATURE_COLUMNS = ("scored_mean", "conceded_mean", "draw_share")
_TEAMS_PER_PARTITION = 250_000


def cluster_team_styles(
    silver: DataFrame, num_clusters: int = 4, min_results: int = 10
) -> DataFrame:
    """Return the averages and ``cluster`` of each team with at least ``min_results`` results.

    Clusters are numbered from 0 in ascending order of mean goals scored.
    """
    profiles = materialize(
        get_team_results(silver)
        .groupBy("team")
        .agg(
            count("*").alias("played"),
            expr("sum(goals_for) / count(*) AS scored_mean"),
            expr("sum(goals_against) / count(*) AS conceded_mean"),
            expr("count_if(outcome = 'D') / count(*) AS draw_share"),
        )
        .where(col("played") >= min_results)
    )
    num_teams, features = _standardize_features(profiles)
    if not num_teams:
        return profiles.withColumn("cluster", lit(0))

    # K-means initialisation samples each partition, so partition and sort deterministically.
    points = materialize(
        profiles.groupBy(*_FEATURE_COLUMNS)
        .count()
        .repartition(math.ceil(num_teams / _TEAMS_PER_PARTITION), *_FEATURE_COLUMNS)
        .sortWithinPartitions(*_FEATURE_COLUMNS)
        .withColumn("features", features)
    )
    model = _fit_kmeans(points, num_clusters)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(profiles.withColumn("features", features)).select(
        *profiles.columns, get(cluster_ids, "prediction").alias("cluster")
    )


def _standardize_features(profiles: DataFrame) -> tuple[int, Column]:
    """Return the team count and a feature vector column scaled to zero mean and unit variance."""
    # Round off floating-point noise that depends on summation order.
    moments = (
        struct(F.round(avg(c), 10), F.round(stddev_pop(c), 10))
        for c in _FEATURE_COLUMNS
    )
    num_teams, *feature_stats = profiles.agg(count("*"), *moments).first()
    scaled_features = (
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    )
    return num_teams, array_to_vector(array(*scaled_features))


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, falling back to random initialisation if too few clusters are populated.

    On very small inputs k-means|| can miss a centroid, which random initialisation never does.
    """
    kmeans = KMeans(k=num_clusters, weightCol="count", seed=0, maxIter=100, tol=0.01)
    model = kmeans.fit(points)
    if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
        return model
    return kmeans.setInitMode("random").fit(points)
