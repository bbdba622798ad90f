import json

import pytest

from portcullis import cli
from portcullis.sources.warehouse import Warehouse, get_report_table
from tests.awkward import COUNTRY_CODES
from tests.support import (
    assert_rows_equal,
    at,
    log_line,
    add_row_ids,
    packet,
    write_export,
    write_tables,
)

A, B, C = "192.0.2.1", "192.0.2.2", "192.0.2.3"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda settings: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path,
        activity=add_row_ids([packet(A, protocol="TCP "), packet(A, at(days=-40))]),
        source_lookup=[(A, "us")],
        registry_responses=[(1, B, at(), "CI", None)],
        allocations=[(1, "192.0.2.0/24", 1, "NA")],
        country_codes=COUNTRY_CODES,
    )


def test_warehouse_lifecycle_end_to_end(spark, tmp_path, run, tables, capsys):
    warehouse = Warehouse(spark, f"{tmp_path}/store")
    store_arg = f"--store {warehouse.root}"
    codes_arg = f"--country-codes {tables}/country_codes.parquet"
    registry_args = f"{codes_arg} --responses {tables}/registry_responses.parquet"
    exports_path = write_export(tmp_path / "in", "W1.csv", [log_line(A), log_line(B)])
    overlapping_path = write_export(
        tmp_path / "more", "W2.csv", [log_line(B), log_line(C)]
    )

    run(f"import-tables {store_arg} --tables {tables}")
    run(f"start-counts {store_arg}")
    run(f"update-counts {store_arg} --exports {exports_path}")
    run(
        f"analyze {store_arg} {registry_args} --exports {exports_path} --reports {tmp_path}/reports"
    )
    run(f"ingest {store_arg} {registry_args} --exports {exports_path}")
    run(f"merge {store_arg} --exports {overlapping_path}")
    assert warehouse.history.read().count() == 5
    run(f"due {store_arg} --out {tmp_path}/due")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/due"), [(C, None)])
    run(f"refresh {store_arg} {codes_arg} --allocations {tables}/allocations.parquet")
    for command in ("repair", "deduplicate", "expire", "compact", "superseded"):
        run(f"{command} {store_arg}")

    top_ports_df = (
        get_report_table(spark, f"{tmp_path}/reports")
        .read()
        .filter("report = 'top_ports'")
    )
    assert_rows_equal(
        top_ports_df.select("scope", "hits"), [("batch", 2), ("history", 4)]
    )
    assert_rows_equal(
        warehouse.item_counts.read().filter("item = '22'").select("hits"), [(4,)]
    )
    history_df = warehouse.history.read().select("source", "protocol")
    assert_rows_equal(history_df, [(A, "TCP"), (B, "TCP"), (C, "TCP")])
    assert_rows_equal(
        warehouse.lookup.read().select("source", "country"),
        [(A, "United States"), (B, "Côte d'Ivoire"), (C, "Namibia")],
    )
    metrics_json, *superseded_paths = capsys.readouterr().out.splitlines()
    assert (
        json.loads(metrics_json).items()
        >= {"period": "W1", "packets": 2, "pending": 1}.items()
    )
    assert f"{warehouse.history.path}/version=000001-base" in superseded_paths


def test_withdraw_removes_merged_file_but_keeps_lookup_log(
    spark, tmp_path, run, capsys
):
    warehouse = Warehouse(spark, f"{tmp_path}/store")
    store_arg = f"--store {warehouse.root}"
    run(
        f"merge {store_arg} --exports {write_export(tmp_path / 'in', 'W1.csv', [log_line(A)])}"
    )
    run(f"withdraw {store_arg} --file-name W1.csv --since 2024-01-01")
    assert json.loads(capsys.readouterr().out) == {"withdrawn": 1}
    assert warehouse.history.read().isEmpty() and warehouse.lookup.read().isEmpty()
    run(f"lookups {store_arg} --out {tmp_path}/log")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/log")["source", "outcome"], [(A, "unanswered")]
    )


def test_query_writes_result(spark, tmp_path, run, tables):
    run(f"query history_top_ports --tables {tables} --out {tmp_path}/result")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), [(1, 22, 2)])


def test_unknown_query_is_rejected(run, tables):
    with pytest.raises(SystemExit):
        run(f"query nonsense --tables {tables}")
