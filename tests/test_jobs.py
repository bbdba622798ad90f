"""Tests for load, publish and history maintenance jobs: initial runs, reruns and recovery."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from portcullis.operators import history, sketches
from portcullis.operators.parsing import parse_lines, parse_packets
from portcullis.plans import history_upkeep, load, lookup_upkeep, publish, tallies
from portcullis.plans.analyze import analyze_exports
from portcullis.sources.warehouse import Warehouse, get_report_table
from tests.awkward import COUNTRY_CODES
from tests.support import (
    ACCEPT,
    DROP,
    activity,
    assert_rows_equal,
    at,
    create_export_df,
    create_df,
    log_line,
    packet,
    write_export,
)

A, B = "192.0.2.1", "192.0.2.2"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "store"))


@pytest.fixture
def resolve(spark):
    responses_df = create_df(spark, "registry_responses", [(1, A, at(), "na", None)])
    return lookup_upkeep.make_registry_resolver(
        responses_df, create_df(spark, "country_codes", COUNTRY_CODES)
    )


def test_full_run_on_empty_warehouse_is_idempotent(spark, tmp_path, warehouse, resolve):
    write_export(tmp_path / "in", "W1.csv", [log_line(A), log_line(A), "junk"])
    hostname_line = log_line(
        B, at(days=1), dpt=100, policy=ACCEPT, hostname="b.example"
    )
    exports_path = write_export(tmp_path / "in", "W1.gw2.csv", [hostname_line])
    date_range = "2024-03-10 - 2024-03-11"
    expected = [
        ("batch", "W1", "top_countries", 1, "Namibia", 2),
        ("batch", "W1", "top_countries", 2, None, 1),
        ("batch", "W1", "fw_policy_usage", 1, ACCEPT, 1),
        ("batch", "W1", "fw_policy_usage", 2, DROP, 2),
        ("history", date_range, "top_countries", 1, "Namibia", 1),
        ("history", date_range, "top_countries", 2, None, 1),
        ("history", date_range, "fw_policy_usage", 1, ACCEPT, 1),
    ]
    for scope in [("batch", "W1"), ("history", date_range)]:
        expected += [
            (*scope, "top_ports", 1, "22", 2),
            (*scope, "top_ports", 2, "100", 1),
        ]
        expected += [(*scope, "top_hostnames", 1, "b.example", 1)]
    for _ in range(2):
        published_df = analyze_exports(
            spark, exports_path, warehouse.root, f"{tmp_path}/out", resolve
        )
        assert_rows_equal(published_df, expected)
    assert_rows_equal(
        warehouse.quarantine.read().select("line", "reason"),
        [("junk", "bad_timestamp")],
    )
    runs_df = warehouse.runs.read().drop("recorded_at")
    assert_rows_equal(
        runs_df, [("W1", 4, 3, 2, 2, 2, 1, 0, 0, 0), ("W1", 4, 3, 2, 0, 1, 0, 0, 0, 0)]
    )


def test_reports_stay_complete_after_late_files_expiry_and_reloads(
    spark, tmp_path, warehouse, resolve
):
    def analyze_and_get_top_ports(folder, file_name, lines):
        exports_path = write_export(tmp_path / folder, file_name, lines)
        published_df = analyze_exports(
            spark, exports_path, warehouse.root, f"{tmp_path}/out", resolve
        )
        return published_df.filter("report = 'top_ports'").select(
            "label", "item", "hits"
        )

    initial_lines = [*[log_line(A)] * 5, log_line(A, at(days=40), dpt=443)]
    analyze_and_get_top_ports("a", "W1.csv", initial_lines)
    history_upkeep.expire(warehouse)
    assert warehouse.history.read().count() == 1
    write_export(tmp_path / "b", "W1.csv", [*initial_lines, log_line(A)])
    counts = [("22", 6), ("443", 1), ("80", 1)]
    expected = [
        (label, *row) for label in ("W1", "2024-03-10 - 2024-04-19") for row in counts
    ]
    assert_rows_equal(
        analyze_and_get_top_ports("b", "W1.gw2.csv", [log_line(B, dpt=80)]), expected
    )

    next_year_df = analyze_and_get_top_ports(
        "c", "W1.csv", [log_line(A, at(days=365), dpt=23)]
    )
    all_time_rows = [("2024-03-10 - 2025-03-10", *row) for row in [*counts, ("23", 1)]]
    assert_rows_equal(next_year_df, [("W1", "23", 1), *all_time_rows])


def test_running_counts_reflect_compaction_repair_and_deduplication(spark, warehouse):
    def refresh_port_counts():
        tallies.catch_up(warehouse)
        return (
            tallies.read_all_time_counts(warehouse)
            .filter("dimension = 'dpt'")
            .select("item", "hits")
        )

    legacy_df = activity(spark, [packet(protocol="ICMP", dpt=24), packet()])
    warehouse.history.append(history.convert_legacy_activity(legacy_df))
    assert_rows_equal(refresh_port_counts(), [("24", 1), ("22", 1)])
    duplicates_df = parse_lines(create_export_df(spark, [log_line()] * 2))
    load.append_packets(warehouse.history, duplicates_df)
    warehouse.history.compact()
    assert_rows_equal(refresh_port_counts(), [("24", 1), ("22", 3)])
    history_upkeep.write_repaired(warehouse.history, warehouse.history.read())
    history_upkeep.deduplicate(warehouse)
    load.append_packets(warehouse.history, duplicates_df, warehouse.former_rows.read())
    for _ in range(2):
        assert_rows_equal(refresh_port_counts(), [("22", 1)])


def test_load_prunes_unaffected_date_partitions(spark, warehouse):
    warehouse.history.append(activity(spark, [packet(), packet(ts=at(days=-1))]))
    # Deliberately corrupt this partition so that any attempt to read it fails.
    for file in Path(warehouse.history.path).glob("*/event_date=2024-03-09/*.parquet"):
        file.write_bytes(b"not Parquet")
    lines_df = create_export_df(spark, [log_line(B)])
    with load.materialize_parsed_lines(lines_df) as parsed_df:
        load.append_packets(warehouse.history, parsed_df)
    history_upkeep.merge_overlapping_exports(warehouse.history, parse_packets(lines_df))
    assert warehouse.history.read().filter("event_date = '2024-03-10'").count() == 2


def test_load_appends_only_lines_not_already_loaded_from_same_file(spark, warehouse):
    def load_and_get_row_ids(lines, file_name):
        load.append_packets(
            warehouse.history, parse_lines(create_export_df(spark, lines, file_name))
        )
        ids = [row.row_id for row in warehouse.history.read().collect()]
        assert len(set(ids)) == len(ids)
        return set(ids)

    initial_ids = load_and_get_row_ids(
        [log_line(A), log_line(B), log_line(A)], "W1.csv"
    )
    assert len(initial_ids) == 3
    assert (
        load_and_get_row_ids([log_line(B), log_line(A), log_line(A)], "W1.csv")
        == initial_ids
    )
    assert len(load_and_get_row_ids([log_line(A)] * 3, "W1.csv")) == 4
    assert len(load_and_get_row_ids([log_line(A)], "W1.gw2.csv")) == 5
    assert len(load_and_get_row_ids([log_line(A, at(days=365))], "W1.csv")) == 6


@pytest.mark.parametrize("failing_table", ["quarantine", "lookup"])
def test_rerun_completes_interrupted_load(spark, warehouse, resolve, failing_table):
    lookup_df = create_df(spark, "source_lookup", [(B, "")])
    load.import_state(warehouse, activity(spark, [packet(B)]), lookup_df)
    lines_df = create_export_df(spark, [log_line(A), log_line(A), "junk"])
    failure_patch = patch.object(
        getattr(warehouse, failing_table), "append", side_effect=OSError
    )
    with failure_patch, pytest.raises(OSError):
        load.load_lines(warehouse, lines_df, resolve)
    assert_rows_equal(warehouse.lookup.read().select("source"), [(B,)])

    reopened_warehouse = Warehouse(spark, warehouse.root)
    load.load_lines(reopened_warehouse, lines_df, resolve)
    assert_rows_equal(
        reopened_warehouse.history.read().select("source"), [(A,), (A,), (B,)]
    )
    assert_rows_equal(
        reopened_warehouse.lookup.read().select("source", "country"),
        [(A, "Namibia"), (B, "")],
    )
    assert reopened_warehouse.quarantine.read().count() == 1


def test_import_rejects_non_empty_warehouse(spark, warehouse):
    lookup_df = create_df(spark, "source_lookup", [(A, None)])
    warehouse.lookup.upsert(lookup_df)
    with pytest.raises(FileExistsError):
        load.import_state(warehouse, activity(spark, []), lookup_df)


def test_import_does_not_overwrite_interrupted_initial_load(spark, warehouse):
    load.append_packets(
        warehouse.history, parse_lines(create_export_df(spark, [log_line()] * 3))
    )
    with pytest.raises(FileExistsError):
        load.import_state(
            warehouse,
            activity(spark, [packet()]),
            create_df(spark, "source_lookup", []),
        )
    assert warehouse.history.read().count() == 3


def test_publish_overwrites_only_periods_in_batch(spark, tmp_path):
    table = get_report_table(spark, str(tmp_path))
    lookup_df = create_df(spark, "source_lookup", [])
    for line, periods in [(log_line(), "abc"), (log_line(dpt=80), "b"), ("junk", "c")]:
        lines_df = create_df(
            spark, "export_lines", [(f"{period}.csv", 1, line) for period in periods]
        )
        publish.publish_batch(table, parse_lines(lines_df), lookup_df)
    top_ports_df = table.read().filter("report = 'top_ports'").select("label", "item")
    assert_rows_equal(top_ports_df, [("a", "22"), ("b", "80")])


def test_merge_overlapping_exports_inserts_only_missing_occurrences(spark, warehouse):
    warehouse.history.append(
        history.convert_legacy_activity(activity(spark, [packet(A, protocol="TCP ")]))
    )
    lines_df = create_export_df(spark, [log_line(A)] * 3, "W1.csv")
    lines_df = lines_df.union(
        create_export_df(spark, [log_line(A), log_line(A), log_line(B)], "W2.csv")
    )
    for _ in range(2):
        history_upkeep.merge_overlapping_exports(
            warehouse.history, parse_packets(lines_df)
        )
    history_df = warehouse.history.read()
    assert_rows_equal(
        history_df.select("source", "protocol"),
        [(A, "TCP "), *[(A, "TCP")] * 2, (B, "TCP")],
    )
    assert history_df.select("row_id").distinct().count() == 4


def test_deduplication_keeps_first_occurrence_unchanged(spark, warehouse):
    duplicates = [
        packet(hostname=" ", period="first"),
        packet(hostname=None, period="again"),
    ]
    imported_df = history.convert_legacy_activity(activity(spark, duplicates))
    warehouse.history.append(imported_df)
    load.append_packets(
        warehouse.history, parse_lines(create_export_df(spark, [log_line()]))
    )
    history_upkeep.write_deduplicated(warehouse.history, warehouse.history.read())
    assert_rows_equal(
        warehouse.history.read().select(imported_df.columns),
        imported_df.filter("id = 1"),
    )


def test_repair_preserves_valid_ports_and_newly_parsed_packets(spark, warehouse):
    legacy_packets = [
        packet(protocol=protocol, dpt=24) for protocol in ("ICMP ", "TCP ", None)
    ]
    warehouse.history.append(
        history.convert_legacy_activity(activity(spark, legacy_packets))
    )
    icmp_with_port_df = create_export_df(spark, [log_line(protocol="ICMP", dpt=24)])
    load.append_packets(warehouse.history, parse_lines(icmp_with_port_df))
    history_upkeep.write_repaired(warehouse.history, warehouse.history.read())
    assert_rows_equal(
        warehouse.history.read().select("id", "protocol", "dpt"),
        [(1, "ICMP", None), (2, "TCP", 24), (3, None, 24), (None, "ICMP", 24)],
    )


def test_expiry_does_not_lose_or_double_count_packets(spark, warehouse):
    def count_packets_by_tier():
        summary_df = history_upkeep.read_daily_summary(warehouse)
        daily_tiers_df = history.summarize_storage_tiers(
            warehouse.history.read(), summary_df
        )
        return daily_tiers_df.groupBy("tier").sum("packets")

    warehouse.history.append(
        activity(spark, [packet(ts=at(days=-n)) for n in (0, 29, 30, 30)])
    )
    failure_patch = patch.object(
        warehouse.history, "retire_before", side_effect=OSError
    )
    with failure_patch, pytest.raises(OSError):
        history_upkeep.expire(warehouse)
    assert_rows_equal(count_packets_by_tier(), [("detail", 4)])
    history_upkeep.write_repaired(warehouse.history, warehouse.history.read())
    assert_rows_equal(count_packets_by_tier(), [("detail", 4)])
    for _ in range(2):
        history_upkeep.expire(warehouse)
        assert_rows_equal(count_packets_by_tier(), [("detail", 2), ("summary", 2)])

    late_packet = packet(ts=at(days=-30))
    future_packet = packet(ts=at(days=9000))
    warehouse.history.append(activity(spark, [late_packet, future_packet]))
    history_upkeep.expire(warehouse, today=date(2024, 4, 1))
    assert_rows_equal(count_packets_by_tier(), [("detail", 3), ("summary", 3)])


def test_merge_deduplicates_against_expired_packets(spark, warehouse):
    def merge_and_get_port_counts(file_name, lines):
        packets_df = parse_packets(create_export_df(spark, lines, file_name))
        history_upkeep.merge_overlapping_exports(
            warehouse.history, packets_df, warehouse.former_rows.read()
        )
        tallies.catch_up(warehouse)
        return (
            tallies.read_all_time_counts(warehouse)
            .filter("item IN ('22', '80')")
            .select("item", "hits")
        )

    legacy_packets = [packet(A, protocol="TCP "), packet(B, at(days=40), dpt=443)]
    warehouse.history.append(
        history.convert_legacy_activity(activity(spark, legacy_packets))
    )
    failure_patch = patch.object(
        warehouse.history, "retire_before", side_effect=OSError
    )
    with failure_patch, pytest.raises(OSError):
        history_upkeep.expire(warehouse)
    assert_rows_equal(
        merge_and_get_port_counts("W1.csv", [log_line(A)] * 2), [("22", 2)]
    )

    history_upkeep.expire(warehouse)
    assert warehouse.history.read().count() == 1
    overlapping_lines = [*[log_line(A)] * 3, log_line(A, dpt=80)]
    for _ in range(2):
        assert_rows_equal(
            merge_and_get_port_counts("W1.gw2.csv", overlapping_lines),
            [("22", 3), ("80", 1)],
        )


def test_expiry_supersedes_expired_partitions_without_rewriting_retained_ones(
    spark, warehouse
):
    warehouse.history.append(activity(spark, [packet(), packet(ts=at(days=-30))]))
    history_upkeep.expire(warehouse)
    first_version_dir = Path(warehouse.history.path, "version=000001-delta")
    assert {
        folder.parent for folder in first_version_dir.parent.glob("*/event_date=*")
    } == {first_version_dir}
    assert warehouse.history.superseded_folders() == [
        f"{first_version_dir}/event_date=2024-02-09"
    ]
    warehouse.history.compact()
    assert warehouse.history.read().count() == 1


def test_period_spanning_year_boundary_is_counted_once_when_extended(
    spark, warehouse, caplog
):
    def create_batch_df(file_name, december_count, january_count, year=2023):
        timestamps = [datetime(year, 12, 30)] * december_count + [
            datetime(year + 1, 1, 2)
        ] * january_count
        return parse_packets(
            create_export_df(spark, [log_line(ts=ts) for ts in timestamps], file_name)
        )

    counts_table = warehouse.item_counts
    period = "Dec28-Jan03"
    assert history_upkeep.merge_counts(
        counts_table, create_batch_df(f"{period}.csv", 3, 3)
    ) == [period]
    extended_df = create_batch_df(f"{period}.csv", 3, 4)
    next_year_df = create_batch_df(f"{period}.b.csv", 1, 1, 2024)
    assert history_upkeep.merge_counts(
        counts_table, extended_df.union(next_year_df)
    ) == [period]
    assert_rows_equal(
        history_upkeep.read_counts(counts_table).select("item", "hits"),
        [("22", 8), (DROP, 8)],
    )
    assert "skipped 1 files" in caplog.text


def test_period_is_counted_once_per_year(spark, warehouse):
    counts_table = warehouse.item_counts
    history_upkeep.start_counts(counts_table, activity(spark, [packet(policy=None)]))
    batches = (
        activity(spark, [packet(ts=at(days=n), period="W2")]) for n in (7, 7, 372)
    )
    assert [
        history_upkeep.merge_counts(counts_table, batch_df) for batch_df in batches
    ] == [["W2"], [], ["W2"]]
    last_date = at(days=372).date()
    assert_rows_equal(
        history_upkeep.read_counts(counts_table),
        [
            ("port", "22", 3, at().date(), last_date),
            ("policy", DROP, 2, at(days=7).date(), last_date),
        ],
    )


def test_late_arriving_sources_merge_into_existing_daily_sketch(spark, warehouse):
    for packets in ([packet(A), packet(A, at(days=2))], [packet(B)], [packet(B)]):
        history_upkeep.merge_source_sketches(
            warehouse.source_sketches, activity(spark, packets)
        )
    rolling_df = sketches.estimate_rolling_sources(warehouse.source_sketches.read())
    assert_rows_equal(
        rolling_df, [(at(days=day).date(), n, 2, 2) for day, n in enumerate([2, 0, 1])]
    )
