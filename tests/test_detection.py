from collections import defaultdict
from ipaddress import IPv4Address, collapse_addresses
from itertools import accumulate, combinations
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, sequence, spark_partition_id

from portcullis.functions import addresses, clock
from portcullis.operators import (
    detection,
    groups,
    port_sets,
    prefixes,
    similarity,
    timeline,
)
from portcullis.queries.detection import similar_scanners
from tests.support import (
    ACCEPT,
    DROP,
    activity,
    assert_rows_equal,
    at,
    to_multiset,
    day,
    packet,
    sql,
)


def probes(ports_by_source):
    return [
        packet(source, dpt=p)
        for source, ports in ports_by_source.items()
        for p in ports
    ]


def test_port_scan_session_continues_across_gap_equal_to_limit(spark):
    timestamps = [at(), at(minutes=10), at(minutes=20), at(minutes=30, microseconds=1)]
    packets = [packet("a", ts, dpt=n) for n, ts in enumerate(timestamps)]
    packets += [
        packet("a", dpt=0, policy=ACCEPT),
        packet("a", at(minutes=25), dpt=None),
    ]
    scans_df = detection.detect_port_scans(activity(spark, packets), min_ports=3)
    assert_rows_equal(scans_df, [("a", at(), at(minutes=20), 3, 4, 1)])


def test_burst_window_includes_start_and_excludes_end(spark):
    packets = [packet("a", at(minutes=m)) for m in (0, 4, 4, 5, 8, 9, 9)]
    bursts_df = detection.detect_login_bursts(activity(spark, packets), min_packets=4)
    assert_rows_equal(bursts_df, [("a", 22, at(minutes=4), 4, 7)])


def test_blocked_packet_lookback_includes_start_and_excludes_end(spark):
    blocked_timestamps = [
        at(minutes=30, microseconds=-1),
        at(minutes=30),
        at(minutes=30),
        at(minutes=90),
    ]
    packets = [packet("a", ts) for ts in blocked_timestamps] + [
        packet("a", at(minutes=90), policy=ACCEPT)
    ]
    flagged_df = detection.detect_accepted_after_blocked(activity(spark, packets))
    assert_rows_equal(flagged_df, [(5, "a", at(minutes=90), 22, 2, 3, at(minutes=30))])


def test_lookahead_count_distributes_skewed_slot_across_partitions(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", False)
    start_ts = expr("TIMESTAMP_NTZ '2024-03-10 00:00:00'")
    skewed_df = spark.range(100_000).select(
        "id",
        lit("a").alias("source"),
        (start_ts + lit(2_700 * clock.MICROSECOND) * col("id")).alias("event_ts"),
        lit(1).alias("packets"),
    )
    chunk_sizes_df = (
        timeline._replicate_to_adjacent_slot(skewed_df, 5 * clock.MINUTE)
        .groupBy("slot", "chunk")
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 30
    lookahead_df = timeline.with_lookahead_count(
        skewed_df, ["source"], 5 * clock.MINUTE
    )
    correct_count = count_if(col("packets_ahead") == 100_000 - col("id"))
    counts_by_partition = dict(
        lookahead_df.groupBy(spark_partition_id()).agg(correct_count).collect()
    )
    assert (
        sum(counts_by_partition.values())
        == 100_000
        > 6 * max(counts_by_partition.values())
    )


def test_sweep_requires_five_sources_in_same_subnet_and_day(spark):
    sources = [
        "10.0.1.1",
        "10.0.1.1",
        "10.0.1.2",
        "10.0.1.255",
        "010.0.01.1",
        "10.0.1.0",
    ]
    packets = [packet(source, at(hours=n)) for n, source in enumerate(sources)]
    packets += [
        packet(source, dpt=80) for source in [*sources[:5], "10.0.2.0", "10.0.1.256"]
    ]
    packets += [packet("10.0.1.9", at(days=1), dpt=80)]
    sweeps_df = detection.detect_subnet_sweeps(activity(spark, packets))
    assert_rows_equal(sweeps_df, [("10.0.1.0/24", day(), 22, 5, 6, at(), at(hours=5))])


def test_beacon_thresholds_are_inclusive(spark):
    gaps = {
        "at the limits": [1, 27, *[30] * 6, 33, 34],
        "unsteady": [1, 26, *[30] * 6, 33, 34],
        "too fast": [29] * 10,
        "too few": [60] * 9,
    }
    packets = [
        packet(s, at(seconds=t)) for s in gaps for t in accumulate(gaps[s], initial=0)
    ]
    beacons_df = detection.periodic_sources(activity(spark, packets * 2))
    assert_rows_equal(beacons_df, [("at the limits", 10, 30_000_000, 8)])


def test_longest_streak_tie_is_broken_by_earliest_start(spark):
    packets = [packet("a", at(days=n)) for n in (4, 5, 6, 0, 1, 1, 2, 9)]
    packets += [
        packet("a", at(days=3), policy=ACCEPT),
        packet("b"),
        packet("b", at(days=1)),
    ]
    streaks_df = detection.detect_persistent_sources(activity(spark, packets))
    assert_rows_equal(streaks_df, [("a", day(), day(2), 3, 4, 7)])


def test_surge_requires_full_baseline_window(spark):
    source_counts_by_hour = {0: 3, 168: 3, 169: 49, 170: 3}
    packets = [
        packet(str(n), at(hours=h))
        for h, k in source_counts_by_hour.items()
        for n in range(k)
    ]
    assert_rows_equal(
        detection.detect_port_surges(activity(spark, packets)),
        [(22, at(hours=168), 3, 3 / 168), (22, at(hours=169), 49, 3 / 168)],
    )


def test_cidr_aggregation_merges_blocks_larger_than_slash_16(spark):
    first_ip = int(IPv4Address("10.1.255.249"))
    last_ip = int(IPv4Address("10.5.0.4"))
    packets_df = spark.range(first_ip, last_ip + 1).select(
        addresses.long_to_ip(col("id")).alias("source"), lit(DROP).alias("policy")
    )
    blocks = collapse_addresses(map(IPv4Address, range(first_ip, last_ip + 1)))
    expected = [
        (str(block), block.num_addresses, block.num_addresses) for block in blocks
    ]
    assert_rows_equal(
        prefixes.aggregate_blocklist_cidrs(packets_df, min_blocked=1), expected
    )


def test_heavy_hitter_prefix_discounts_heavy_hitter_descendants(spark):
    counts = {
        "10.0.0.1": 4,
        "10.0.0.2": 2,
        "10.0.0.4": 1,
        "20.0.0.1": 2,
        "200.0.0.1": 1,
        "bad": 9,
    }
    packets_df = activity(
        spark, [packet(source) for source, n in counts.items() for _ in range(n)]
    )
    assert_rows_equal(
        prefixes.find_heavy_hitter_prefixes(packets_df, percent=30),
        [("10.0.0.1/32", 4, 4), ("10.0.0.0/29", 3, 7), ("0.0.0.0/0", 3, 10)],
    )


def test_frequent_port_sets_match_brute_force(spark):
    rng = Random(2)
    ports_by_source = {
        str(n): set(rng.sample(range(5, 15), rng.randint(1, 7))) for n in range(100)
    }
    candidates = [*combinations(range(5, 15), 2), *combinations(range(5, 15), 3)]
    support_counts = {
        c: sum(ports.issuperset(c) for ports in ports_by_source.values())
        for c in candidates
    }
    expected = [
        (",".join(map(str, c)), len(c), n, n / 100)
        for c, n in support_counts.items()
        if n >= 14
    ]
    assert {size for _, size, *_ in expected} == {2, 3}
    assert_rows_equal(
        port_sets.find_frequent_port_sets(
            activity(spark, probes(ports_by_source)), percent=14
        ),
        expected,
    )


def test_pair_generation_for_large_port_set_is_distributed_across_partitions(spark):
    large_set_df = spark.range(1).select(sequence(lit(1), lit(600)).alias("ports"))
    by_partition = port_sets._build_single_port_patterns(large_set_df).groupBy(
        spark_partition_id()
    )
    pairs_per_partition = dict(
        by_partition.agg(F.sum(F.size("ports"))).collect()
    ).values()
    assert sum(pairs_per_partition) == 600 * 599 / 2 > 3 * max(pairs_per_partition)


def test_scanners_sampling_same_port_list_yield_few_candidate_pairs(spark):
    rng = Random(3)
    rows = [(n, rng.sample(range(100), 60)) for n in range(200)]
    port_sets_df = spark.createDataFrame(rows, "set_id int, ports array<int>")
    assert (
        similarity._find_candidate_pairs(port_sets_df, similarity.ROWS_PER_TILE).count()
        < 0.1 * 200 * 199 / 2
    )


def find_similar_pairs(ports_by_source):
    scanners = sorted(
        source for source, ports in ports_by_source.items() if len(ports) >= 20
    )
    for a, b in combinations(scanners, 2):
        intersection_size = len(ports_by_source[a] & ports_by_source[b])
        union_size = len(ports_by_source[a] | ports_by_source[b])
        if intersection_size * 10 >= union_size * 7:
            yield a, b, intersection_size, intersection_size / union_size


def test_similar_scanners_match_brute_force_with_small_tiles(spark):
    ports_by_source = {f"same{n}": set(range(100, 125)) for n in range(9)}
    ports_by_source |= {f"shifted{n}": set(range(n, n + 34)) for n in range(12)}
    ports_by_source |= {
        "small1": set(range(19)),
        "small2": set(range(19)),
        "near": set(range(101, 126)),
    }
    actual_df = similarity.find_similar_scanners(
        activity(spark, probes(ports_by_source) * 2), tile_rows=2
    )
    assert_rows_equal(actual_df, find_similar_pairs(ports_by_source))


def test_similar_scanners_have_no_false_positives_and_high_recall(spark, sample_dir):
    ports_by_source = defaultdict(set)
    source_ports = sql(
        sample_dir, "SELECT source, dpt FROM activity WHERE dpt IS NOT NULL"
    )
    for source, port in source_ports.fetchall():
        ports_by_source[source].add(port)
    actual = to_multiset(similar_scanners(spark, sample_dir))
    expected = to_multiset(find_similar_pairs(ports_by_source))
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


def test_hostname_groups_handle_long_chain_and_large_star_graphs(spark):
    chain = [
        packet(f"c{n:03}", hostname=f"h{n + d}.test")
        for n in range(200)
        for d in (0, 1)
    ]
    star = [
        packet(f"s{n:03}", hostname=["Ü.test", " ü.TEST "][n % 2]) for n in range(300)
    ]
    isolated = [
        packet(source, hostname=name)
        for source, name in zip("xyz", ["gw", "gw", "z.test"])
    ]
    assert_rows_equal(
        groups.group_senders_by_hostname(activity(spark, chain + star + isolated)),
        [
            *((f"c{n:03}", "c000", 200, 201) for n in range(200)),
            *((f"s{n:03}", "s000", 300, 1) for n in range(300)),
            *[("x", "x", 1, 0), ("y", "y", 1, 0), ("z", "z", 1, 1)],
        ],
    )
