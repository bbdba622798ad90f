"""Tests that warehouse maintenance jobs avoid unnecessary shuffles and broadcasts."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from portcullis import schemas
from portcullis.operators import history
from portcullis.operators.parsing import parse_lines, parse_packets
from portcullis.plans import history_upkeep, load, lookup_runs, lookup_upkeep
from portcullis.sources import dated
from portcullis.sources.warehouse import Warehouse
from tests.plans import moved_by_writes
from tests.support import assert_rows_equal, at, create_export_df, create_df, log_line


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def generate_packets_df(spark, num_rows, interval_seconds, tasks=2):
    ts_expr = f"TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, id * {interval_seconds})"
    df = spark.range(0, num_rows, 1, tasks).selectExpr(
        "id", f"{ts_expr} event_ts", "'a' source"
    )
    return df.withColumn("event_date", col("event_ts").cast("date")).to(
        schemas.ACTIVITY
    )


def test_copy_does_not_shuffle_sorted_packets(spark, warehouse, monkeypatch):
    monkeypatch.setattr(dated, "ROWS_PER_SORT", 10)
    packets_df = generate_packets_df(spark, 12_000, 1)
    original_conf = spark.conf.getAll
    with moved_by_writes("Exchange") as shuffled_columns:
        warehouse.history.copy_from(packets_df)
    assert not shuffled_columns
    assert spark.conf.getAll == original_conf
    assert_rows_equal(warehouse.history.read().select(packets_df.columns), packets_df)


def test_copy_repartitions_by_date_to_avoid_small_files(spark, warehouse):
    warehouse.history.copy_from(generate_packets_df(spark, 100, 1, tasks=8))
    assert len(list(Path(warehouse.history.path).rglob("*.parquet"))) == 1
    assert warehouse.history.read().count() == 100


def test_initial_load_does_not_shuffle_row_ids(spark, warehouse):
    with moved_by_writes("Exchange") as shuffled_columns:
        load.append_packets(
            warehouse.history, parse_lines(create_export_df(spark, [log_line()] * 2))
        )
    assert "source" in shuffled_columns
    assert "row_id" not in shuffled_columns
    assert warehouse.history.read().select("row_id").distinct().count() == 2


def test_duplicate_prefilter_stays_selective_with_late_packets_in_every_minute(spark):
    history_df = generate_packets_df(spark, 6000, 0.1)
    late_df = history_df.filter("id % 600 = 0")
    assert 10 <= history.find_candidate_duplicates(history_df, late_df).count() < 100
    assert_rows_equal(
        history.with_stored_count(late_df, history_df.union(late_df), "n").select("n"),
        [(2,)] * 10,
    )


def test_merge_assigns_same_row_ids_as_load_without_shuffling_them(spark, warehouse):
    packets_df = parse_packets(create_export_df(spark, [log_line()] * 2))
    with moved_by_writes("Exchange") as shuffled_columns:
        history_upkeep.merge_overlapping_exports(warehouse.history, packets_df)
    assert "row_id" not in shuffled_columns
    expected_df = history.with_row_ids(
        packets_df.select("file_name", *schemas.PACKET.names)
    )
    assert_rows_equal(warehouse.history.read().select(expected_df.columns), expected_df)


def test_lookup_refresh_does_not_broadcast_addresses(spark, warehouse):
    responses_df = create_df(
        spark, "registry_responses", [(1, "192.0.2.1", at(), "NA", None)]
    )
    warehouse.lookup.MAX_BROADCAST_BYTES = 0
    warehouse.lookup.replace(create_df(spark, "source_lookup", [("192.0.2.2", None)]))
    codes_df = create_df(spark, "country_codes", [("NA", "Namibia")])
    resolve = lookup_upkeep.make_registry_resolver(responses_df, codes_df)
    with moved_by_writes("BroadcastExchange") as broadcast_columns:
        lookup_runs.refresh_by_period(
            warehouse, resolve, parse_lines(create_export_df(spark, [log_line()]))
        )
    assert "source" not in broadcast_columns
    log_df = lookup_runs.read_lookup_log(warehouse).select(
        "source", "reason", "country"
    )
    assert_rows_equal(
        log_df, [("192.0.2.1", "new", "Namibia"), ("192.0.2.2", "pending", None)]
    )


def test_deduplication_keeps_unique_packets_in_original_partition(spark):
    packets_df = generate_packets_df(spark, 2000, 0.1, tasks=4)
    duplicates_df = generate_packets_df(spark, 3, 0.1, tasks=1).withColumn(
        "id", col("id") + 2000
    )
    history_df = history.convert_legacy_activity(
        packets_df.union(duplicates_df)
    ).withColumn("home", expr("id div 500"))
    deduplicated_rows = (
        history.deduplicate_history(history_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_rows_equal(
        ((row.id, row.removed) for row in deduplicated_rows),
        [(n, int(n < 3)) for n in range(2000)],
    )
    assert sum(row.task != row.home for row in deduplicated_rows) < 50


def test_reload_does_not_shuffle_or_broadcast_row_ids(spark, warehouse):
    lines = [log_line(), log_line(), log_line(dpt=80)]
    load.append_packets(warehouse.history, parse_lines(create_export_df(spark, lines)))
    extended_df = parse_lines(
        create_export_df(spark, [*lines, log_line(ts=at(days=1), dpt=443)])
    )
    with moved_by_writes("(?:Broadcast)?Exchange") as exchanged_columns:
        load.append_packets(warehouse.history, extended_df)
    assert "row_id" not in exchanged_columns
    same_count_df = parse_lines(
        create_export_df(spark, [log_line(), log_line(dpt=80), log_line(dpt=80)])
    )
    load.append_packets(warehouse.history, same_count_df)
    assert_rows_equal(
        warehouse.history.read().select("dpt"), [(22,), (22,), (80,), (80,), (443,)]
    )


def test_import_does_not_shuffle_sorted_packets(spark, warehouse):
    lookup_df = create_df(spark, "source_lookup", [("a", None)])
    with moved_by_writes("Exchange") as shuffled_columns:
        load.import_state(warehouse, generate_packets_df(spark, 12_000, 1), lookup_df)
    assert not shuffled_columns
    assert warehouse.history.read().select("row_id").distinct().count() == 12_000
