"""Sender features for the models, and deterministic partitioning for reproducible training."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trim

from portcullis.functions import clock
from portcullis.functions.policies import is_accepted, is_blocked
from portcullis.operators.detection import LOGIN_PORTS

SEED = 7
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 100_000
BEHAVIOUR_INPUT_COLUMNS = ("event_ts", "policy", "protocol", "dpt", "do_not_fragment")


def build_behaviour_features(
    packets: DataFrame, keys: Sequence[str] = ("source",)
) -> DataFrame:
    """Aggregate traffic volume, packet types, port spread and activity duration by ``keys``."""
    conditions = {
        "accepted": is_accepted(),
        "blocked": is_blocked(),
        "tcp": trim("protocol") == "TCP",
        "unfragmented": col("do_not_fragment"),
        "logins": col("dpt").isin(*LOGIN_PORTS),
        "portless": col("dpt").isNull(),
    }
    port_features = (
        packets.groupBy(*keys, "dpt")
        .agg(
            count("*").alias("packets"),
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("packets", *conditions)),
            count("dpt").alias("ports"),
            F.max("packets").alias("on_top_port"),
        )
    )
    hourly_features = (
        packets.groupBy(*keys, clock.slot(col("event_ts"), clock.HOUR).alias("hour"))
        .count()
        .groupBy(*keys)
        .agg(
            count("*").alias("active_hours"),
            (F.max("hour") - F.min("hour")).alias("hours_spanned"),
            F.max("count").alias("in_peak_hour"),
        )
    )
    return port_features.join(hourly_features, list(keys))


def repartition_deterministically(
    df: DataFrame, row_count: int, *key_columns: str
) -> DataFrame:
    """Repartition and sort ``df`` by ``key_columns``, which must uniquely identify each row.

    MLlib draws random numbers per partition and row, so a seed only reproduces a model if the
    partitioning and row order are independent of the input files and the cluster size.
    """
    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *key_columns).sortWithinPartitions(
        *key_columns
    )
