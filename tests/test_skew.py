"""Tests for operators that split skewed keys, with thresholds low enough to split small inputs."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, desc, expr, floor, spark_partition_id

from portcullis.operators import history, ranking, skew
from tests.support import activity, assert_rows_equal, packet


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(shuffling, how):
    key_expr = (
        "if(id < 900, 'heavy', if(id < 950, 'lone', if(id < 990, string(id), NULL)))"
    )
    fact_df = shuffling.range(1000).withColumn("key", expr(key_expr))
    dimension_df = shuffling.createDataFrame(
        [("heavy", 1), ("960", 2), ("idle", 3)], ["key", "value"]
    )
    joined_df = skew.salted_join(fact_df, dimension_df, ["key"], how, rows_per_shard=10)
    assert_rows_equal(joined_df, fact_df.join(dimension_df, "key", how))
    assert get_max_partition_size(joined_df) < 300


def test_running_aggregates_carry_across_chunks(shuffling):
    rng = Random(5)
    values = [rng.randrange(-50, 50) for _ in range(80)]
    positions = sorted(rng.sample(range(300), len(values)))
    rows = [(key, *pair) for key in "ab" for pair in zip(positions, values)]
    rows = shuffling.createDataFrame(rows, ["key", "position", "value"])
    window_args = (col("value"), ["key"], "position", floor(col("position") / 10))
    result_df = skew.with_running_sum(
        skew.with_previous_max(rows, "max", *window_args), "sum", *window_args
    )
    expected = list(
        zip(positions, [None, *accumulate(values, max)], accumulate(values))
    )
    assert_rows_equal(result_df.select("position", "max", "sum"), expected * 2)


def test_explode_range_distributes_long_range_across_partitions(shuffling):
    ranges = [
        ("none", 3, 2),
        ("one", 1, 1),
        ("full", 1, 10),
        ("over", 1, 11),
        ("long", 5, 1000),
    ]
    ranges_df = shuffling.createDataFrame(ranges, ["name", "first", "last"])
    exploded_df = skew.explode_range(
        ranges_df, "n", col("first"), col("last"), rows_per_shard=10
    )
    expected = [
        (name, n) for name, first, last in ranges for n in range(first, last + 1)
    ]
    assert_rows_equal(exploded_df.select("name", "n"), expected)
    assert get_max_partition_size(exploded_df) < 600


def test_row_numbers_match_sort_order_across_range_partitions(shuffling):
    df = shuffling.range(500).select((col("id") % 3).alias("group"), "id")
    numbered_df = ranking.add_row_numbers(df, [desc("id")], ["group"])
    assert_rows_equal(numbered_df, [((499 - n) // 3 + 1, n % 3, n) for n in range(500)])


def test_row_ids_are_unique_and_independent_of_partitioning(spark):
    similar_packets = [
        packet(),
        packet(),
        packet(hostname=""),
        packet(policy=None, hostname="x"),
    ]
    packets_df = activity(
        spark, [*similar_packets, packet(policy="x", hostname=None)]
    ).drop("id")
    keyed_df = history.with_row_ids(packets_df)
    assert keyed_df.select("row_id").distinct().count() == 5
    assert_rows_equal(keyed_df.drop("row_id"), packets_df)
    assert_rows_equal(history.with_row_ids(packets_df.repartition(5)), keyed_df)
