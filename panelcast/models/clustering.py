"""K-means clustering that runs to convergence with no empty clusters."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.statistics import array_sum
from panelcast.sources.workspace import checkpoint

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 500


def fit_stable_clusters(
    df: DataFrame, key: str, vector_column: str, k: int, seed: int = 10
) -> DataFrame:
    """Add ``cluster_id`` and the ``distance`` from the array in ``vector_column`` to its cluster's centroid.

    Produces ``k`` clusters, or fewer if there are fewer distinct vectors, numbered from 0 in order of their
    smallest ``key``. Every point is assigned to its nearest centroid.
    """
    df = checkpoint(df)
    centroids = [row[0] for row in df.select(vector_column).distinct().take(k + 1)]
    if len(centroids) > k > 1:
        features_df = df.select(array_to_vector(F.col(vector_column)).alias("features"))
        model = KMeans(k=k, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS).fit(
            features_df
        )
        return refine_clusters(
            df,
            key,
            vector_column,
            k,
            [centroid.tolist() for centroid in model.clusterCenters()],
        )
    return refine_clusters(df, key, vector_column, len(centroids[:k]), centroids[:k])


def refine_clusters(
    df: DataFrame, key: str, vector_column: str, k: int, centroids: list[list[float]]
) -> DataFrame:
    """Run Lloyd's algorithm from ``centroids`` until it converges with ``k`` non-empty clusters.

    MLlib may finish with an empty cluster, which is reseeded here with the point farthest from its centroid. Starting
    from a converged model takes a single pass. ``df`` must have at least ``k`` distinct vectors.
    """
    if not centroids:
        return df.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    mean = F.array(
        *(F.avg(F.get(vector_column, dim)) for dim in range(len(centroids[0])))
    )
    for _ in range(_MAX_ITERATIONS):
        assigned_df = _assign_clusters(df, vector_column, centroids)
        clusters = sorted(
            assigned_df.groupBy("cluster_id").agg(F.min(key), mean).collect(),
            key=lambda row: row[1],
        )
        if len(clusters) == k and all(
            math.dist(centroids[i], updated) <= _TOLERANCE for i, _, updated in clusters
        ):
            old_ids = F.lit([cluster.cluster_id for cluster in clusters])
            return assigned_df.withColumn(
                "cluster_id",
                (F.array_position(old_ids, F.col("cluster_id")) - 1).cast("int"),
            )
        centroids = [updated for _, _, updated in clusters]
        if len(centroids) < k:
            centroids.append(
                _assign_clusters(df, vector_column, centroids)
                .orderBy(F.desc("distance"), key)
                .first()[vector_column]
            )
    raise RuntimeError(f"The clusters were still moving after {_MAX_ITERATIONS} steps.")


def _assign_clusters(
    df: DataFrame, vector_column: str, centroids: list[list[float]]
) -> DataFrame:
    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        distance = F.sqrt(
            array_sum(
                F.zip_with(vector_column, centroid, lambda a, b: (a - b) * (a - b))
            )
        )
        return F.struct(distance.alias("distance"), cluster_id.alias("cluster_id"))

    nearest_df = df.withColumn(
        "_nearest", F.array_min(F.transform(F.lit(centroids), build_candidate))
    )
    return nearest_df.select(*df.columns, "_nearest.cluster_id", "_nearest.distance")
