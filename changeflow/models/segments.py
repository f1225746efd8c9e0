"""Cluster users into behavior segments with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.operators.filters import filter_named_users
from changeflow.scratch import Scratch

_SEED = 7


def user_behavior(events: DataFrame) -> DataFrame:
    """Return each named user's event and wiki counts, and shares of bot, minor and edit events."""
    conditions = {
        "bot": F.col("bot"),
        "minor": F.col("minor"),
        "edit": F.col("type") == "edit",
    }
    return (
        filter_named_users(events)
        .groupBy("user")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("wiki").alias("wikis"),
            *(
                (F.count_if(v) / F.count("*")).alias(f"{k}_share")
                for k, v in conditions.items()
            ),
        )
    )


def _nearest_centroid(
    features: list[Column], centroids: list[tuple[float, ...]]
) -> Column:
    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def user_behavior_segments(events: DataFrame, segments: int = 5) -> DataFrame:
    """Return `user_behavior` with a `segment` column, numbered from least to most active.

    Event and wiki counts are log-transformed, and all five features are standardized so that
    none of them dominates the distance.
    """
    users = Scratch(events.sparkSession, "user-segments").save(user_behavior(events))
    features = [F.log("events"), F.log1p("wikis"), *map(F.col, users.columns[-3:])]
    stats = users.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    scaled_features = [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]
    if not scaled_features:
        return users.withColumn("segment", F.lit(0))
    vectors = users.select(array_to_vector(F.array(*scaled_features)).alias("features"))
    model = KMeans(k=segments, maxIter=100, tol=1e-3, seed=_SEED).fit(vectors)
    centroids = sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())
    return users.withColumn("segment", _nearest_centroid(scaled_features, centroids))
