"""Tests for traffic aggregations against hand-computed results."""

from portcullis.operators import traffic
from tests.support import (
    ACCEPT,
    DROP,
    activity,
    assert_rows_equal,
    at,
    day,
    create_df,
    packet,
)

A, B, C = "192.0.2.1", "192.0.2.2", "198.51.100.3"


def lookup(spark):
    return create_df(spark, "source_lookup", [(A, "Namibia"), (B, None)])


def test_rollup_distinguishes_null_groups_from_subtotals(spark):
    packets = [
        packet(A, protocol="TCP ", do_not_fragment=True),
        packet(B),
        packet(A, policy=None, protocol=" "),
    ]
    assert_rows_equal(
        traffic.build_daily_rollup(activity(spark, packets)),
        [
            ("protocol", day(), DROP, "TCP", 2, 2, 1),
            ("protocol", day(), None, None, 1, 1, 0),
            ("policy", day(), DROP, None, 2, 2, 1),
            ("policy", day(), None, None, 1, 1, 0),
            ("day", day(), None, None, 3, 2, 1),
            ("all", None, None, None, 3, 2, 1),
        ],
    )


def test_weekday_hour_mean_includes_days_without_traffic(spark):
    sunday_packets = [
        packet(A, at(hours=2), dow="Friday"),
        packet(A, at(hours=2), policy=None),
    ]
    profile_df = traffic.build_weekday_hour_profile(
        activity(spark, [*sunday_packets, packet(B, at(days=15))])
    )
    assert_rows_equal(
        profile_df.filter("packets > 0"),
        [(7, 2, 2, 1, 1, 2 / 3), (1, 0, 1, 1, 1, 1 / 3)],
    )
    means_df = (
        traffic.build_weekday_hour_profile(activity(spark, sunday_packets))
        .groupBy("mean_packets")
        .count()
    )
    assert_rows_equal(means_df, [(2.0, 1), (0.0, 23), (None, 144)])


def test_source_profile_breaks_ties_by_lowest_port_and_latest_row(spark):
    packets = [
        packet(A, dpt=80, hostname="z.test"),
        packet(A, dpt=9, hostname=" a.test ", policy=ACCEPT),
        packet(A, at(days=2), dpt=None, hostname=" "),
        packet("bad", dpt=None),
    ]
    assert_rows_equal(
        traffic.build_source_profiles(activity(spark, packets), lookup(spark)),
        [
            (A, at(), at(days=2), 3, 2, 2, 2, 9, "a.test", "Namibia"),
            ("bad", at(), at(), 1, 1, 1, 0, None, None, None),
        ],
    )


def test_port_share_denominator_includes_ports_outside_top_k(spark):
    hits = [(B, 100), (C, 100), (C, 9), (C, 9), (C, 7), (C, None), (A, 1)]
    packets_df = activity(spark, [packet(source, dpt=port) for source, port in hits])
    assert_rows_equal(
        traffic.rank_ports_by_country(packets_df, lookup(spark), k=2),
        [
            (None, 1, 9, 2, 1, 0.4),
            (None, 2, 100, 2, 2, 0.4),
            ("Namibia", 1, 1, 1, 1, 1.0),
        ],
    )


def test_action_requires_exact_policy_suffix_match(spark):
    packets = [
        packet(B, policy=policy)
        for policy in ("x-A", "x-A", "x-R", "x-a", "x-D ", None)
    ]
    action_mix_df = traffic.country_action_mix(
        activity(spark, [*packets, packet(C)]), lookup(spark)
    )
    assert_rows_equal(action_mix_df, [(None, 2, 1, 1, 3, 2, 1)])


def test_weekly_trend_emits_zero_row_for_first_inactive_week(spark):
    packets = [
        packet(A),
        packet(B),
        packet(A, at(days=1)),
        packet(A, at(days=22), dpt=80),
    ]
    assert_rows_equal(
        traffic.compute_weekly_port_trend(activity(spark, packets)),
        [
            (day(-6), 22, 2, 2, 0, 0, None),
            (day(1), 22, 1, 1, 2, 2, 0.5),
            (day(8), 22, 0, 0, 1, 1, 0.0),
            (day(22), 80, 1, 1, 0, 0, None),
        ],
    )


def test_source_is_new_on_first_seen_date_regardless_of_load_order(spark):
    packets = [packet(A, at(days=3)), packet(B, at(days=3)), packet(A), packet(A)]
    assert_rows_equal(
        traffic.count_new_and_returning_sources(
            activity(spark, [*packets, packet(B, at(days=4))])
        ),
        [(day(), 1, 0, 1, 2), (day(3), 1, 1, 2, 1), (day(4), 0, 1, 2, 0)],
    )


def test_asn_lookup_uses_longest_prefix_then_latest_allocation(spark):
    cidr_blocks = [
        (9, "192.0.0.0/8", 1),
        (1, "192.0.2.0/24", 2),
        (2, "192.0.2.0/24", 3),
    ]
    allocations_df = create_df(spark, "allocations", cidr_blocks)
    packets = [
        packet(B),
        packet(A, policy=ACCEPT),
        packet(C),
        packet("bad"),
        packet("bad"),
    ]
    assert_rows_equal(
        traffic.aggregate_traffic_by_asn(activity(spark, packets), allocations_df),
        [(3, 2, 1, 2, A, 1), (None, 3, 3, 2, "bad", 2)],
    )


def test_domain_normalizes_case_whitespace_and_one_trailing_dot(spark):
    hostnames = [" A.Ü.test. ", "a.ü.test", "ü.test", "gw", "x.y..", ".", "", None]
    assert_rows_equal(
        traffic.aggregate_traffic_by_domain(
            activity(spark, [packet(hostname=name) for name in hostnames])
        ),
        [("ü.test", 3, 2, 1), ("gw", 1, 1, 1), ("y.", 1, 1, 1)],
    )
