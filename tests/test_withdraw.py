from unittest.mock import patch

import pytest

from portcullis.operators.parsing import parse_lines
from portcullis.plans import history_upkeep, load, tallies
from portcullis.plans.lookup_upkeep import no_answers
from portcullis.plans.withdraw import withdraw_file
from portcullis.sources.warehouse import Warehouse
from tests.support import (
    activity,
    assert_rows_equal,
    at,
    day,
    create_export_df,
    create_df,
    log_line,
    packet,
)

KNOWN, UNLISTED, SHARED, OWN = (f"192.0.2.{n}" for n in range(4))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def get_tallied_packet_count(warehouse):
    return (
        tallies.read_all_time_counts(warehouse).filter("dimension = 'dpt'").first().hits
    )


def test_withdrawn_file_is_fully_rolled_back_and_can_be_reloaded(spark, warehouse):
    lookup_df = create_df(spark, "source_lookup", [(KNOWN, None)])
    load.import_state(warehouse, activity(spark, [packet(UNLISTED)]), lookup_df)
    bad_file_df = create_export_df(
        spark, [*map(log_line, (KNOWN, UNLISTED, SHARED, OWN, OWN)), "junk"], "W1.csv"
    )
    other_file_df = create_export_df(spark, [log_line(SHARED), "junk"], "W1.gw2.csv")
    load.load_lines(warehouse, bad_file_df.union(other_file_df), no_answers)
    warehouse.lookup.upsert(
        create_df(spark, "source_lookup", [(OWN, "Namibia"), (KNOWN, "ZZ")])
    )

    with patch.object(warehouse.history, "delete", side_effect=OSError), pytest.raises(
        OSError
    ):
        withdraw_file(warehouse, "W1.csv")
    assert withdraw_file(warehouse, "W1.csv").count() == 5
    assert_rows_equal(
        warehouse.history.read().select("source"), [(UNLISTED,), (SHARED,)]
    )
    assert_rows_equal(
        warehouse.lookup.read()["source", "country"], [(KNOWN, "ZZ"), (SHARED, None)]
    )
    assert_rows_equal(
        warehouse.quarantine.read().select("file_name"), [("W1.gw2.csv",)]
    )
    assert get_tallied_packet_count(warehouse) == 2
    rewritten_folders = warehouse.history.superseded_folders()
    assert rewritten_folders == [f"{warehouse.history.path}/version=000002-delta"]

    last_writes = [table.last_write() for table in warehouse.tables()]
    assert withdraw_file(warehouse, "W1.csv").isEmpty()
    assert [table.last_write() for table in warehouse.tables()] == last_writes

    load.load_lines(warehouse, bad_file_df, no_answers)
    tables = (warehouse.history, warehouse.lookup, warehouse.quarantine)
    assert [table.read().count() for table in tables] == [7, 4, 2]
    assert get_tallied_packet_count(warehouse) == 7


def test_since_cutoff_preserves_older_file_with_same_name(spark, warehouse):
    for ts in (at(), at(days=365)):
        lines_df = create_export_df(spark, [log_line(ts=ts)], "W1.csv")
        load.append_packets(warehouse.history, parse_lines(lines_df))
    withdraw_file(warehouse, "W1.csv", since=day(300))
    assert_rows_equal(warehouse.history.read().select("event_ts"), [(at(),)])


def test_withdrawal_preserves_counts_and_lookup_entries_of_expired_packets(
    spark, warehouse
):
    old_file_df = create_export_df(spark, [log_line(SHARED, at(days=-40))], "W1.csv")
    load.load_lines(
        warehouse,
        old_file_df.union(create_export_df(spark, [log_line(SHARED)], "W7.csv")),
        no_answers,
    )
    history_upkeep.expire(warehouse)
    withdraw_file(warehouse, "W7.csv")
    assert warehouse.history.read().isEmpty()
    assert_rows_equal(warehouse.lookup.read().select("source"), [(SHARED,)])
    assert get_tallied_packet_count(warehouse) == 1
