"""Supervised classification of senders, trained on analyst verdicts."""

import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    lit,
    log1p,
    zeroifnull,
)

from portcullis.models.features import (
    SEED,
    build_behaviour_features,
    repartition_deterministically,
)
from portcullis.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

_COUNT_FEATURES = (
    "packets",
    "ports",
    "active_hours",
    "hours_spanned",
    "in_peak_hour",
    "on_top_port",
)
_RATIO_FEATURES = (
    "accepted",
    "tcp",
    "unfragmented",
    "logins",
    "portless",
    "ports",
    "on_top_port",
)


def _build_feature_vector() -> Column:
    ratios = (col(name) / col("packets") for name in _RATIO_FEATURES)
    return array_to_vector(array(*map(log1p, _COUNT_FEATURES), *ratios))


def _fit_predict(senders: DataFrame, num_trees: int, max_depth: int) -> DataFrame:
    train_df = senders.filter(col("verdict").isNotNull() & ~col("held_out"))
    class_counts = dict(sorted(train_df.groupBy("verdict").count().collect()))
    if not class_counts:
        null_col = lit(None)
        return senders.withColumns(
            {
                "predicted": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    classes = lit(list(class_counts))
    label = (array_position(classes, col("verdict")) - 1).cast("int")
    # Balance the classes with integer weights, whose sum does not depend on summation order.
    class_weights = lit(
        [round(max(class_counts.values()) / count) for count in class_counts.values()]
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(2, len(class_counts))}
    }
    examples = repartition_deterministically(
        train_df, sum(class_counts.values()), "source"
    ).select(
        _build_feature_vector().alias("features"),
        label.alias("label", metadata=label_metadata),
        class_weights[label].alias("weight"),
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, weightCol="weight", seed=SEED
    )
    with cached(examples):
        model = classifier.fit(examples)
    return model.transform(
        senders.withColumn("features", _build_feature_vector())
    ).withColumns(
        {
            "predicted": classes[col("prediction").cast("int")],
            "confidence": array_max(vector_to_array(col("probability"))),
        }
    )


def classify_senders(
    packets: DataFrame, verdicts: DataFrame, num_trees: int = 30, max_depth: int = 7
) -> DataFrame:
    """Predict a verdict for every sender and log the holdout accuracy.

    Trains a random forest on the verdicts that are not held out. If there are none, ``predicted``
    and ``confidence`` are null.
    """
    senders = materialize(
        build_behaviour_features(packets).join(verdicts, "source", "left"), "senders"
    )
    predictions = _fit_predict(senders, num_trees, max_depth).select(
        "source", "verdict", "held_out", "predicted", "confidence"
    )
    log.info(
        "held-out accuracy: %s", compute_holdout_accuracy(predictions).first().asDict()
    )
    return predictions


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout size, accuracy and balanced accuracy."""
    return (
        predictions.filter(col("held_out") & col("verdict").isNotNull())
        .groupBy("verdict")
        .agg(
            F.count("*").alias("tested"),
            count_if(col("predicted") == col("verdict")).alias("correct"),
        )
        .agg(
            zeroifnull(F.sum("tested")).alias("tested"),
            (F.sum("correct") / F.sum("tested")).alias("accuracy"),
            avg(col("correct") / col("tested")).alias("balanced_accuracy"),
        )
    )
