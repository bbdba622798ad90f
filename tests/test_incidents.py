from portcullis.operators import incidents
from tests.support import ACCEPT, activity, assert_rows_equal, at, packet


def test_findings_merge_when_overlapping_or_at_most_one_hour_apart(spark):
    intervals = [
        ("a", at(), at(hours=5), "scans"),
        ("a", at(minutes=1), at(minutes=2), "breaches"),
        ("a", at(minutes=1), at(minutes=2), "breaches"),
        ("a", at(hours=4), at(hours=4, minutes=5), "bursts"),
        ("a", at(hours=6), at(hours=7), "scans"),
        ("a", at(hours=8, microseconds=1), at(hours=9), "scans"),
        ("b", at(), at(), "scans"),
    ]
    raw_df = spark.createDataFrame(
        [tuple(map(str, interval)) for interval in intervals], list("abcd")
    )
    findings_df = raw_df.selectExpr(
        "a source", "b::timestamp_ntz start_ts", "c::timestamp_ntz end_ts", "d kind"
    )
    assert_rows_equal(
        incidents.merge_findings(findings_df),
        [
            ("a", at(), at(hours=7), 2, 1, 2),
            ("a", at(hours=8, microseconds=1), at(hours=9), 1, 0, 0),
            ("b", at(), at(), 1, 0, 0),
        ],
    )


def test_incident_counts_source_packets_within_inclusive_bounds(spark):
    burst_packets = [packet("a", at(minutes=58))] * 20
    accepted_packets = [packet("a", at(minutes=70), policy=ACCEPT, dpt=443)] * 2
    timestamps = [
        at(minutes=58, microseconds=-1),
        at(minutes=65),
        at(minutes=70, microseconds=1),
    ]
    other_packets = [
        packet(source, ts, policy=None, dpt=None)
        for source in "ab"
        for ts in timestamps
    ]
    incidents_df = incidents.incidents(
        activity(spark, burst_packets + accepted_packets + other_packets)
    )
    assert_rows_equal(
        incidents_df, [("a", at(minutes=58), at(minutes=70), 0, 1, 2, 23)]
    )
