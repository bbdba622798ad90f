"""Tests that compare each approximate query with its exact result."""

import math

import pytest

from portcullis.operators import sketches
from portcullis.queries import estimates
from portcullis.sources.tables import Tables
from tests.support import assert_rows_equal, sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def near(exact, scale=None):
    return pytest.approx(
        exact, abs=max(2, 0.05 * (scale or exact)) if scale or exact else 0
    )


def test_sources_per_port(spark, data_dir):
    query = "SELECT dpt, count(*), count(DISTINCT source) FROM activity WHERE dpt >= 0 GROUP BY dpt"
    actual = estimates.approx_sources_per_port(spark, data_dir).collect()
    assert {port: (packets, sources) for port, packets, sources in actual} == {
        port: (packets, near(sources))
        for port, packets, sources in sql(data_dir, query).fetchall()
    }


def test_sources_per_port_is_unaffected_by_duplicate_rows(spark, large_dir):
    packets_df = (
        Tables(spark, large_dir)
        .activity.filter("dpt < 30")
        .selectExpr("dpt", "id AS source")
    )
    actual_df = sketches.estimate_sources_per_port(
        packets_df.union(packets_df).repartition(5)
    )
    assert_rows_equal(
        actual_df.drop("packets"),
        sketches.estimate_sources_per_port(packets_df).drop("packets"),
    )


def test_rolling_sources(spark, data_dir):
    query = """
        SELECT day::DATE, count(DISTINCT source) FILTER (event_date = day),
               count(DISTINCT source) FILTER (event_date + 6 >= day), count(DISTINCT source)
        FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))
              FROM activity) calendar(day)
        JOIN (SELECT DISTINCT event_date, source FROM activity) ON event_date <= day GROUP BY day"""
    actual = estimates.approx_rolling_sources(spark, data_dir).collect()
    assert {day: counts for day, *counts in actual} == {
        day: list(map(near, counts)) for day, *counts in sql(data_dir, query).fetchall()
    }


def test_frequent_hostnames(spark, data_dir):
    query = "SELECT trim(hostname, ' ') AS h, count(*) FROM activity WHERE h <> '' GROUP BY h"
    exact = dict(sql(data_dir, query).fetchall())
    total = sum(exact.values())
    actual = estimates.approx_frequent_hostnames(spark, data_dir).collect()
    assert {row.hostname for row in actual} >= {
        h for h, n in exact.items() if n >= 0.002 * total
    }
    for hostname, hits, named_packets in actual:
        assert exact[hostname] >= 0.001 * total
        assert hits == pytest.approx(exact[hostname], abs=0.001 * total)
        assert named_packets == total


def test_source_rate_quantiles(spark, data_dir):
    query = """
        SELECT policy, list(rate ORDER BY rate)
        FROM (SELECT policy, count(*) AS rate FROM activity
              GROUP BY policy, source, date_trunc('minute', event_ts))
        GROUP BY policy"""
    exact = dict(sql(data_dir, query).fetchall())
    actual = estimates.approx_source_rate_quantiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for row in actual:
        rates = exact[row.policy]
        assert (row.source_minutes, row.max_rate) == (len(rates), rates[-1])
        for name, q in sketches.RATE_QUANTILES.items():
            min_rank = math.floor((q - 0.002) * len(rates))
            max_rank = math.ceil((q + 0.002) * len(rates))
            assert row[name] in rates[max(min_rank, 1) - 1 : max_rank]


def test_period_overlap(spark, data_dir):
    query = "SELECT period, list(DISTINCT source) FROM activity GROUP BY period"
    sources_by_period = {
        period: set(sources) for period, sources in sql(data_dir, query).fetchall()
    }
    actual = estimates.approx_period_overlap(spark, data_dir).collect()
    assert_rows_equal(
        (row[:2] for row in actual),
        [(a, b) for a in sources_by_period for b in sources_by_period if a < b],
    )
    for a, b, union_size, intersection_size in actual:
        assert union_size == near(len(sources_by_period[a] | sources_by_period[b]))
        assert intersection_size == near(
            len(sources_by_period[a] & sources_by_period[b]),
            scale=len(sources_by_period[a] | sources_by_period[b]),
        )
        assert 0 <= intersection_size <= union_size
