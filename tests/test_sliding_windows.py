"""Tests for sliding windows over low-volume and high-volume time buckets."""

from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from portcullis.functions import clock
from portcullis.operators import detection, timeline
from tests.plans import get_node_input_columns, get_formatted_plan
from tests.support import ACCEPT, activity, assert_rows_equal, at, packet


def steady(spark, source, count, per_minute):
    start = expr("TIMESTAMP_NTZ '2024-03-10 00:00:00'")
    return spark.range(count).select(
        "id",
        when(col("id") >= 0, source).alias(
            "source"
        ),  # A literal key would be constant-folded.
        (start + lit(clock.MINUTE / per_minute) * col("id")).alias("event_ts"),
        lit(1).alias("packets"),
        lit(per_minute).alias("per_minute"),
    )


def test_low_volume_buckets_are_shuffled_once(spark):
    lookback_df = timeline.look_back(
        steady(spark, "a", 50, 10), ["source"], clock.MINUTE, ["id"]
    )
    assert len(get_node_input_columns("Exchange", get_formatted_plan(lookback_df))) == 1


def test_windows_span_high_and_low_volume_buckets(spark):
    events_df = steady(spark, "a", 40_000, 15_000).union(steady(spark, "b", 50, 10))
    lookback_df = timeline.look_back(events_df, ["source"], clock.MINUTE, ["id"])
    is_correct = expr(
        "packets_before = least(id, per_minute) AND last_id <=> nullif(id, 0) - 1"
    )
    assert tuple(lookback_df.agg(F.count("*"), count_if(is_correct)).first()) == (
        40_050,
        40_050,
    )


def test_blocked_packets_far_from_accepted_packets_are_filtered_before_sort(spark):
    matching_packets = [
        packet("a", at(minutes=30)),
        packet("a", at(minutes=90), policy=ACCEPT),
    ]
    unrelated_packets = [packet("a", at(hours=n)) for n in range(2, 50)] + [
        packet("b", at(minutes=80))
    ]
    with patch.object(timeline, "look_back", wraps=timeline.look_back) as look_back_spy:
        detections_df = detection.detect_accepted_after_blocked(
            activity(spark, matching_packets + unrelated_packets)
        )
    assert look_back_spy.call_args.args[0].count() == 2
    assert_rows_equal(
        detections_df, [(2, "a", at(minutes=90), 22, 1, 1, at(minutes=30))]
    )
