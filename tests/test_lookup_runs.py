from unittest.mock import patch

import pytest

from portcullis.operators.parsing import parse_lines
from portcullis.plans import lookup_runs, lookup_upkeep
from portcullis.sources.warehouse import Warehouse
from tests.awkward import COUNTRY_CODES
from tests.support import activity, assert_rows_equal, at, create_df, log_line, packet

NEW, SILENT, FAILING, SETTLED = (f"192.0.2.{n}" for n in range(4))


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    lookup_rows = [(SILENT, None), (FAILING, "HTTP 500"), (SETTLED, "unknown")]
    seeded_warehouse.lookup.replace(create_df(spark, "source_lookup", lookup_rows))
    return seeded_warehouse


@pytest.fixture
def resolve(spark):
    response_rows = [
        (1, NEW, "na", None),
        (2, FAILING, None, "HTTP 429"),
        (3, SETTLED, "US", None),
    ]
    responses_df = create_df(
        spark,
        "registry_responses",
        [(*row[:2], at(), *row[2:]) for row in response_rows * 2],
    )
    return lookup_upkeep.make_registry_resolver(
        responses_df, create_df(spark, "country_codes", COUNTRY_CODES)
    )


def test_unresolved_addresses_are_logged_in_every_run(spark, warehouse, resolve):
    lines_df = create_df(
        spark, "export_lines", [("a.csv", 1, "junk"), ("B.csv", 1, log_line(NEW))]
    )
    lookup_runs.refresh_by_period(warehouse, resolve, parse_lines(lines_df))
    columns = "period source reason response_id outcome country run_due outcome_addresses".split()
    assert_rows_equal(
        lookup_runs.read_lookup_log(warehouse).select(columns),
        [
            ("B", NEW, "new", 1, "resolved", "Namibia", 3, 1),
            ("B", SILENT, "pending", None, "unanswered", None, 3, 1),
            ("B", FAILING, "retry", 2, "error", "HTTP 429", 3, 1),
            ("a", SILENT, "pending", None, "unanswered", None, 2, 1),
            ("a", FAILING, "retry", 2, "error", "HTTP 429", 2, 1),
        ],
    )
    due_df = lookup_runs.get_due_addresses(Warehouse(spark, warehouse.root))
    assert_rows_equal(
        due_df, [(SILENT, None, "pending"), (FAILING, "HTTP 429", "retry")]
    )


@pytest.mark.parametrize("failing_table", ["lookup_log", "lookup", "lookup_runs"])
def test_retry_after_failed_run_logs_each_lookup_once(
    spark, warehouse, resolve, failing_table
):
    packets_df = activity(spark, [packet(NEW)])
    failing_append = patch.object(
        getattr(warehouse, failing_table), "append", side_effect=OSError
    )
    with failing_append, pytest.raises(OSError):
        lookup_runs.refresh(warehouse, resolve, packets_df)
    assert lookup_runs.read_lookup_log(warehouse).isEmpty()

    lookup_runs.refresh(warehouse, resolve, packets_df)
    log_df = lookup_runs.read_lookup_log(warehouse).filter(f"source = '{NEW}'")
    assert_rows_equal(log_df.select("run_no", "reason", "run_due"), [(1, "new", 3)])
    assert_rows_equal(
        warehouse.lookup.read().filter(f"source = '{NEW}'"),
        [(NEW, "Namibia", None, None)],
    )
