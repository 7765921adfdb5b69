"""Segment shoppers with k-means on each user's log-scaled activity counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    is_cart,
    is_favourite,
    is_purchase,
    is_view,
    all_not_null,
)
from shoptrail.storage import materialize

COUNT_COLUMNS = ("views", "carts", "favs", "purchases")


def segment_shoppers(
    events: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each user's activity counts and ``segment``, numbered from 0 for the least active.

    Users with identical counts are clustered as one weighted point, so the iterations run over far
    fewer rows than there are users.
    """
    conditions = (is_view(), is_cart(), is_favourite(), is_purchase())
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in zip(COUNT_COLUMNS, conditions)
    )
    users = materialize(
        events.filter(all_not_null("user_id")).groupBy("user_id").agg(*counts)
    )
    centroids = sorted(
        _fit_centroids(
            materialize(users.groupBy(*COUNT_COLUMNS).count()), num_segments, seed
        ),
        key=sum,
    )
    distances = F.array(*map(_squared_distance, centroids))
    return users.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    coordinates = F.array(*map(F.log1p, COUNT_COLUMNS))
    sample_points = [
        point for (point,) in points.select(coordinates).take(num_segments + 1)
    ]
    if len(sample_points) <= num_segments:
        return sample_points or [[0.0] * len(COUNT_COLUMNS)]
    k_means = KMeans(k=num_segments, weightCol="count", seed=seed, maxIter=60, tol=5e-3)
    model = k_means.fit(
        points.select(array_to_vector(coordinates).alias("features"), "count")
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (F.log1p(name) - coordinate) ** 2
        for name, coordinate in zip(COUNT_COLUMNS, centre)
    )
