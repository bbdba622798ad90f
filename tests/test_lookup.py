from ipaddress import IPv4Address, IPv4Network
from random import Random

import pytest

from portcullis.operators import lookup as lookups
from portcullis.operators import reports
from portcullis.operators.allocations import with_allocation
from portcullis.plans import lookup_upkeep
from portcullis.sources.warehouse import Warehouse
from tests.awkward import COUNTRY_CODES
from tests.support import activity, assert_rows_equal, at, create_df, packet


@pytest.fixture
def codes(spark):
    return create_df(spark, "country_codes", COUNTRY_CODES)


@pytest.fixture
def lookup(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).lookup


def responses(spark, rows):
    """Build a responses DataFrame from ``(source, hour, code, error)`` rows with sequential IDs."""
    rows_with_ids = [
        (n, source, at(hours=hour), *rest)
        for n, (source, hour, *rest) in enumerate(rows)
    ]
    return create_df(spark, "registry_responses", rows_with_ids)


def test_classify_responses_assigns_label_and_status_for_each_outcome(spark, codes):
    cases = [
        ("US", None, "United States", "resolved", False),
        ("us", None, "United States", "resolved", False),
        ("CI", None, "Côte d'Ivoire", "resolved", False),
        ("zz", None, "ZZ", "unmapped", False),
        ("EM", None, "EM", "unmapped", False),
        ("", None, "unknown", "unknown", False),
        (None, None, "unknown", "unknown", False),
        ("US", "HTTP failure at http://r.example/1", "HTTP failure at", "error", True),
        (None, "See https://r.example", "See https://r.example", "error", True),
        (None, "Gone, see http://r.example", "Gone, see", "error", False),
        ("US", "", "", "error", False),
    ]
    classified_df = lookups.classify_responses(
        responses(spark, [("a", 0, *case[:2]) for case in cases]), codes
    )
    assert_rows_equal(
        classified_df.select("asn_country_code", "error", "country", "status", "retry"),
        cases,
    )


def test_refresh_updates_only_addresses_due_for_lookup(spark, codes, lookup):
    lookup_rows = [
        ("new", None),
        ("retry", "Bad http status"),
        ("settled", "unknown"),
        ("mute", None),
    ]
    lookup.replace(create_df(spark, "source_lookup", lookup_rows))
    response_rows = [
        ("new", 2, "US", None),
        ("new", 2, "NA", None),
        ("new", 1, "CI", None),
    ]
    response_rows += [
        (source, 0, "CI", None) for source in ("retry", "settled", "unlisted")
    ]
    expected = {
        "new": "Namibia",
        "retry": "Côte d'Ivoire",
        "settled": "unknown",
        "mute": None,
    }
    for _ in range(2):
        lookup_upkeep.refresh(
            lookup,
            lookup_upkeep.make_registry_resolver(
                responses(spark, response_rows), codes
            ),
        )
        assert_rows_equal(lookup.read().select("source", "country"), expected.items())


def test_register_sources_creates_lookup_and_preserves_existing_rows(spark, lookup):
    assert (
        lookup_upkeep.register_sources(lookup, activity(spark, map(packet, "aab"))) == 2
    )
    lookup.upsert(create_df(spark, "source_lookup", [("a", "Namibia")]))
    assert (
        lookup_upkeep.register_sources(lookup, activity(spark, map(packet, "abc"))) == 2
    )
    lookup_df = lookup.read().select("source", "country")
    assert_rows_equal(lookup_df, [("a", "Namibia"), ("b", None), ("c", None)])


def test_retries_stop_at_first_non_retryable_response(spark, codes):
    lookup_df = create_df(
        spark, "source_lookup", [("a", None), ("b", "HTTP 500"), ("c", "Namibia")]
    )
    response_rows = [
        ("a", 1, None, "HTTP 429"),
        ("a", 2, "US", None),
        ("a", 3, "NA", None),
    ]
    response_rows += [
        ("b", 1, None, "HTTP 429"),
        ("b", 5, None, "HTTP 503"),
        ("c", 1, "US", None),
    ]
    duplicated_df = responses(spark, response_rows).union(
        responses(spark, response_rows)
    )
    assert_rows_equal(
        lookups.replay_retries(lookup_df, duplicated_df, codes),
        [("a", "United States", 2, at(hours=2)), ("b", "HTTP 503", 2, at(hours=5))],
    )


def test_reverting_to_previous_country_creates_new_version(spark, codes):
    response_rows = [
        ("a", hour, code, None)
        for hour, code in enumerate(["US", "u2", "", "NA", "US"])
    ]
    assert_rows_equal(
        lookups.country_versions(responses(spark, response_rows), codes),
        [
            ("a", 1, "United States", at(hours=0), at(hours=3), 2),
            ("a", 2, "Namibia", at(hours=3), at(hours=4), 1),
            ("a", 3, "United States", at(hours=4), None, 1),
        ],
    )


def test_batch_reports_count_packets_and_history_reports_count_addresses(spark):
    lookup_rows = zip("abcde", ["HTTP 500", "Bad HTTP status", "ZZ", "ZZ", "No ASN"])
    lookup_df = create_df(spark, "source_lookup", lookup_rows)
    packets_df = activity(spark, map(packet, "aaabcef"))
    assert_rows_equal(
        reports.count_unresolved_packets(packets_df, lookup_df),
        [("HTTP 500", 3), ("ZZ", 1)],
    )
    assert_rows_equal(
        reports.count_unresolved_addresses(lookup_df),
        [("HTTP 500", 1), ("Bad HTTP status", 1), ("ZZ", 2)],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_longest_prefix_match_agrees_with_brute_force(spark, broadcast_rows):
    rng = Random(3)
    hosts = list({IPv4Address(rng.getrandbits(32) & 0xC0818183) for _ in range(150)})
    cidrs = [
        "9.9.9.9/0",
        *(f"{rng.choice(hosts)}/{rng.randint(2, 32)}" for _ in range(60)),
    ]
    blocks = [IPv4Network(cidr, strict=False) for cidr in cidrs]
    allocations_df = create_df(
        spark, "allocations", [(n, cidr, n, "US") for n, cidr in enumerate(cidrs)]
    )
    sources_df = activity(
        spark, [packet(str(host)) for host in [*hosts, "bad"]]
    ).select("source")
    expected = [
        (
            str(host),
            *max(
                (block.prefixlen, n) for n, block in enumerate(blocks) if host in block
            ),
        )
        for host in hosts
    ]
    matched_df = with_allocation(sources_df, allocations_df, broadcast_rows)
    matched_df = matched_df.select("source", "prefix_length", "allocation_id")
    assert_rows_equal(matched_df, [*expected, ("bad", None, None)])
