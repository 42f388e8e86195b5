"""Cluster room conditions with k-means on the four measurements, excluding motion."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    struct,
)

from roomtide.functions.numbers import all_finite
from roomtide.models.features import standardise_features
from roomtide.schema import FEATURES, SEED
from roomtide.session import cached, repartition_evenly

CLUSTERS = 6


def cluster_conditions(
    wide_df: DataFrame, num_clusters: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Filter to rows with four finite measurements and assign each a ``cluster_id``."""
    valid_df = wide_df.filter(all_finite(FEATURES)).select(*FEATURES, "time", "room")
    row_count = valid_df.count()
    if not row_count:
        return valid_df.withColumn("cluster_id", lit(0))
    points = valid_df.withColumn("point", array(*standardise_features(valid_df)))
    kmeans = KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=100, tol=2e-3)
    with cached(repartition_evenly(points.select("point"), row_count)) as training_df:
        model = kmeans.fit(
            training_df.select(array_to_vector("point").alias("features"))
        )
        sizes = model.summary.clusterSizes
        centres = [
            centre.tolist()
            for centre, size in zip(model.clusterCenters(), sizes)
            if size
        ]
        centres = _add_missing_centres(training_df, centres, num_clusters)
    distances = _squared_distances(centres)
    nearest = (array_position(distances, array_min(distances)) - 1).cast("int")
    return points.withColumn("cluster_id", nearest).drop("point")


def cluster_centres(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size and its centre in the original sensor units."""
    means = [avg(feature).alias(feature) for feature in FEATURES]
    return clustered_df.groupBy("cluster_id").agg(count("*").alias("row_count"), *means)


def _squared_distances(centres: list[list[float]]) -> Column:
    """Return the squared distance from ``point`` to each centre."""

    def squared_distance(centre: list[float]) -> Column:
        deltas = [
            col("point")[axis] - coordinate for axis, coordinate in enumerate(centre)
        ]
        return sum(delta * delta for delta in deltas)

    return array(*map(squared_distance, centres))


def _add_missing_centres(
    points: DataFrame, centres: list, num_clusters: int
) -> list[list[float]]:
    """Add the farthest points as centres; k-means finds too few when most rows are duplicates."""
    while len(centres) < num_clusters:
        nearest_distance = array_min(_squared_distances(centres))
        max_distance, farthest = points.agg(
            F.max(struct(nearest_distance, "point"))
        ).first()[0]
        if max_distance < 1e-20:
            break
        centres = [*centres, farthest]
    return centres
