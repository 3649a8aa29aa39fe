"""K-means initialized from existing cluster assignments.

MLlib's DataFrame estimator only supports randomized initialization, so its result may be worse
than a known clustering. Lloyd's iterations never increase the cost.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, lit, struct

Centre = list[float]


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    label_col: str,
    num_clusters: int,
    *,
    tolerance: float = 0.002,
) -> DataFrame:
    """Refine the cluster assignments in ``label_col``, numbered 0 to ``num_clusters - 1``.

    Stops when an iteration's relative cost reduction falls below ``tolerance``. An empty cluster
    is reseeded at the point farthest from its assigned centre, so all clusters are used given
    enough distinct points. Each iteration is one aggregation that returns one row per cluster.
    """
    means = array(*map(avg, features)).alias("mean")
    centres = [
        row.mean for row in sorted(points.groupBy(label_col).agg(means).collect())
    ]
    if not centres:
        return points
    # Rounding can make the cost oscillate indefinitely, so only a new minimum counts as progress.
    best_cost = cost = float("inf")
    while True:
        assigned = points.withColumn("_nearest", _nearest_centre(features, centres))
        assigned = assigned.withColumn(label_col, col("_nearest.index"))
        clusters = sorted(
            assigned.groupBy(label_col)
            .agg(
                means,
                F.sum("_nearest.distance").alias("cost"),
                F.max(struct("_nearest.distance", *features)).alias("farthest"),
            )
            .collect()
        )
        best_cost = min(best_cost, cost)
        cost = sum(cluster.cost for cluster in clusters)
        distance, *outlier = max(cluster.farthest for cluster in clusters)
        if len(clusters) < num_clusters and distance > 0 and outlier not in centres:
            centres = [*_get_active_centres(centres, clusters), outlier]
        elif cost < best_cost * (1 - tolerance):
            centres = [cluster.mean for cluster in clusters]
        else:
            return assigned.drop("_nearest")


def _get_active_centres(
    centres: Sequence[Centre], clusters: Sequence[Row]
) -> list[Centre]:
    return [centres[cluster[0]] for cluster in clusters]


def _nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its ``index``."""

    def squared_distance(centre: Centre) -> Column:
        diffs = [col(feature) - value for feature, value in zip(features, centre)]
        return reduce(operator.add, (diff * diff for diff in diffs))

    candidates = [
        struct(squared_distance(centre).alias("distance"), lit(index).alias("index"))
        for index, centre in enumerate(centres)
    ]
    return array_min(array(*candidates))
