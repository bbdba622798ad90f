"""Cluster senders by behaviour using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from portcullis.functions.policies import is_accepted
from portcullis.models.features import SEED, repartition_deterministically
from portcullis.sources.scratch import cached, materialize

_COUNT_FEATURES = ("packets", "ports", "active_days")
_FEATURE_COLUMNS = (*_COUNT_FEATURES, "accepted_share")
# Round for reproducibility: the last digits of floating-point sums depend on task completion order.
_ROUNDING_DIGITS = 9


def _build_sender_features(packets: DataFrame) -> DataFrame:
    traffic_stats = packets.groupBy("source").agg(
        count("*").alias("packets"),
        count_distinct("dpt").alias("ports"),
        (count_if(is_accepted()) / count("*")).alias("accepted_share"),
    )
    active_days = packets.groupBy("source").agg(
        count_distinct("event_date").alias("active_days")
    )
    return traffic_stats.join(active_days, "source").select("source", *_FEATURE_COLUMNS)


def _standardize_features(senders: DataFrame) -> Column:
    """Return a feature vector standardized to mean 0 and variance 1 over all ``senders``."""
    features = [*map(log1p, _COUNT_FEATURES), col("accepted_share")]
    stats = senders.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = []
    for feature, feature_stats in zip(features, stats):
        mean, stddev = (round(value, _ROUNDING_DIGITS) for value in feature_stats)
        scaled.append((feature - mean) / stddev if stddev else lit(0.0))
    return array_to_vector(array(*scaled))


def cluster_senders(packets: DataFrame, k: int = 6, num_runs: int = 2) -> DataFrame:
    """Return each sender's four features and its ``cluster_no`` from the lowest-cost k-means run.

    Most senders share their feature values with others, so training uses the distinct points
    weighted by frequency.
    """
    senders = materialize(_build_sender_features(packets), "senders")
    distinct_points = senders.groupBy(*_FEATURE_COLUMNS).agg(count("*").alias("weight"))
    num_points = distinct_points.count()
    if num_points <= 1:
        return senders.withColumn("cluster_no", lit(0))
    features = _standardize_features(senders).alias("features")
    k_means = KMeans(
        k=k, weightCol="weight", predictionCol="cluster_no", maxIter=50, tol=0.005
    )
    with cached(
        repartition_deterministically(
            distinct_points, num_points, *_FEATURE_COLUMNS
        ).select(features, "weight")
    ) as points:
        models = [k_means.setSeed(SEED + run).fit(points) for run in range(num_runs)]
    best_model = min(
        models,
        key=lambda model: round(
            model.summary.trainingCost / num_points, _ROUNDING_DIGITS
        ),
    )
    return best_model.transform(senders.select("*", features)).drop("features")
