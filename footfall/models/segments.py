"""Behavioural user segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    when,
)

from footfall.sources.storage import Staged

FEATURE_COLUMNS = (
    "total_sessions",
    "avg_duration",
    "total_views",
    "total_atc",
    "total_purchases",
)


def segment_users(
    user_totals: DataFrame,
    k: int = 5,
    tolerance: float = 0.02,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign each user a ``segment`` from 0 to ``k - 1`` using k-means on log-transformed, standardised totals.

    The log transform keeps a crawler from forming its own cluster. Training stops when no centroid moves by more than
    ``tolerance`` standard deviations. Segments are numbered from least to most active.
    """
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    users = Staged(
        user_totals.select("user_id", *FEATURE_COLUMNS),
        means=array(*[avg(feature) for feature in log_features]),
        spreads=array(
            *[
                when(F.min(feature) < F.max(feature), stddev_pop(feature))
                for feature in log_features
            ]
        ),
    )
    if not users.count:
        return users.rows.withColumn("segment", lit(0))

    feature_stats = zip(
        log_features, users.measures["means"], users.measures["spreads"]
    )
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in feature_stats
    ]
    user_vectors = users.rows.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=k, tol=tolerance, maxIter=max_iterations, initSteps=3, seed=0).fit(
        user_vectors
    )

    activity_scores = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(activity_scores)), key=activity_scores.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")) - 1
    return model.transform(user_vectors).select(
        "user_id", *FEATURE_COLUMNS, segment.cast("int").alias("segment")
    )
