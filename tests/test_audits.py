"""Tests for audits and firewall rule analysis against hand-computed results."""

import pytest

from portcullis.operators import audits, rules
from portcullis.operators.parsing import parse_packets
from tests.support import (
    ACCEPT,
    DROP,
    activity,
    assert_rows_equal,
    at,
    day,
    create_export_df,
    create_df,
    log_line,
    packet,
)

A, B, C = "192.0.2.1", "192.0.2.2", "198.51.100.3"


@pytest.fixture
def codes(spark):
    rows = [("NA", "Namibia"), ("GB", "Britain"), ("UK", "Britain"), ("XX", "")]
    return create_df(spark, "country_codes", rows)


def test_export_quality_counts_each_issue_type_across_chunks(spark):
    lines = [log_line(ts=at(minutes=n)) for n in (5, 5, 1, 4)]
    lines += [log_line(ts=at(minutes=5), hostname="h" * n) for n in (120, 121)]
    lines += ["junk", log_line("", at(days=9)), log_line("::1"), log_line("1.2.3.256")]
    assert_rows_equal(
        audits.audit_export_quality(
            create_export_df(spark, lines, "a.csv").union(
                create_export_df(spark, [""], "b.csv")
            ),
            2,
        ),
        [
            ("a.csv", 10, 6, 1, 1, 1, 1, 1, 2, 1, at(minutes=1), at(minutes=5)),
            ("b.csv", 1, 0, 1, 0, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_time_coverage_splits_on_gaps_over_one_wall_clock_hour(spark):
    resumed_ts = at(hours=3, microseconds=1)
    packets = [
        packet(ts=ts) for ts in (resumed_ts, at(hours=2), at(hours=1), at(hours=1))
    ]
    assert_rows_equal(
        audits.compute_time_coverage(activity(spark, packets)),
        [
            (at(hours=1), at(hours=2), 3, 3_600_000_001),
            (resumed_ts, resumed_ts, 1, None),
        ],
    )


def test_lookup_integrity_reports_multiple_issues_per_source(spark):
    packets_df = activity(spark, [packet(A), packet("1.2.3"), packet("1.2.3")])
    assert_rows_equal(
        audits.check_lookup_integrity(
            packets_df, create_df(spark, "source_lookup", [(A, None), (B, "x")])
        ),
        [
            ("1.2.3", "invalid_address", 2),
            ("1.2.3", "not_registered", 2),
            (B, "no_packets", 0),
        ],
    )


def test_only_pending_addresses_and_transient_errors_are_due_for_lookup(spark, codes):
    labels = [None, "Britain", "", "unknown", "XX", "http timeout", "refused"]
    lookup_df = create_df(
        spark, "source_lookup", [(str(n), label) for n, label in enumerate(labels)]
    )
    packets_df = activity(spark, [packet("1"), packet("1"), packet()])
    assert_rows_equal(
        audits.summarize_lookup_progress(lookup_df, codes, packets_df),
        [
            ("pending", 1, 1, 0),
            ("resolved", 1, 0, 2),
            ("unknown", 2, 0, 0),
            ("unmapped", 1, 0, 0),
            ("error", 2, 1, 0),
        ],
    )


def test_country_is_stale_only_if_lookup_and_allocation_resolve_to_different_names(
    spark, codes
):
    lookup_rows = [(A, "Namibia"), (B, "Britain"), ("192.0.2.3", "ZZ"), (C, "Namibia")]
    lookup_df = create_df(
        spark, "source_lookup", [*lookup_rows, ("192.0.2.4", "Namibia")]
    )
    allocations_df = create_df(
        spark, "allocations", [(1, "192.0.2.0/24", 1, "uk"), (2, f"{C}/32", 1, "XX")]
    )
    stale_df = audits.find_stale_countries(
        lookup_df, allocations_df, codes, activity(spark, [packet(A)] * 3)
    )
    assert_rows_equal(stale_df, [("Namibia", "Britain", 2, 3)])


def test_resolution_outcomes_deduplicate_responses_and_prefer_error_over_code(
    spark, codes
):
    results = [(code, None) for code in ("na", "Na", "", "XX", " NA")] + [
        ("na", "refused")
    ]
    responses = [(n, A, at(), *result) for n, result in enumerate(results)]
    assert_rows_equal(
        audits.summarize_resolution_outcomes(
            create_df(spark, "registry_responses", responses * 2), codes
        ),
        [
            ("resolved", 2, 1, 1),
            ("error", 1, 1, 1),
            ("unknown", 1, 1, 0),
            ("unmapped", 2, 1, 0),
        ],
    )


def test_exposed_services_count_only_accepted_packets(spark):
    lines = [
        log_line(source, at(hours=n), policy=ACCEPT)
        for n, source in enumerate([A, A, B])
    ]
    lines += [
        log_line(C, at(days=1)),
        log_line(A, policy=ACCEPT, protocol="ICMP", dpt=None),
    ]
    assert_rows_equal(
        rules.find_exposed_services(parse_packets(create_export_df(spark, lines))),
        [
            ("198.18.0.1", "TCP", 22, ACCEPT, 3, 2, at(hours=2)),
            ("198.18.0.1", "ICMP", None, ACCEPT, 1, 1, at()),
        ],
    )


def test_unroutable_sources_respect_cidr_boundaries(spark):
    lines = [
        log_line(source) for source in ("172.15.255.255", "172.16.0.0", "172.32.0.0")
    ]
    lines.append(log_line("172.31.255.255", at(hours=1), policy=ACCEPT))
    assert_rows_equal(
        rules.find_unroutable_sources(parse_packets(create_export_df(spark, lines))),
        [("eth0", "172.16.0.0/12", 2, 2, at(hours=1), 1)],
    )


def test_policy_lifecycle_ignores_far_future_packets(spark):
    ages = {"old": [20, 14], "steady": [14, 13], "fresh": [13, 0], DROP: [-400]}
    packets = [
        packet(ts=at(days=-age), policy=rule) for rule in ages for age in ages[rule]
    ]
    assert_rows_equal(
        rules.classify_policy_lifecycle(activity(spark, packets)),
        [
            ("old", 2, day(-20), day(-14), "silent"),
            ("steady", 2, day(-14), day(-13), "active"),
            ("fresh", 2, day(-13), day(), "new"),
        ],
    )
    next_day_df = rules.classify_policy_lifecycle(
        activity(spark, packets), as_of=day(1)
    ).select("policy", "state")
    assert_rows_equal(
        next_day_df, [("old", "silent"), ("steady", "silent"), ("fresh", "active")]
    )


def test_blocklist_backtest_excludes_packets_from_training_period(spark):
    after_cutoff = at(microseconds=1)
    lines = [
        log_line(A),
        log_line(B, at(days=-1)),
        log_line(A, after_cutoff),
        log_line(C, after_cutoff),
    ]
    new_packets_df = parse_packets(
        create_export_df(
            spark, [*lines, log_line(A, after_cutoff, policy=ACCEPT)], "W.csv"
        )
    )
    backtest_df = rules.backtest_blocklist(
        activity(spark, [packet(A), packet(B)] * 5), new_packets_df
    )
    assert backtest_df.first().asDict() == {
        "period": "W",
        "blocked": 2,
        "caught": 1,
        "accepted": 1,
        "collateral": 1,
        "listed_sources": 1,
        "unscored": 2,
    }
