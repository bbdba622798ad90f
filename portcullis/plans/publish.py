"""Publish the standard reports to a table that charts and dashboards read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from portcullis.operators import parsing, reports
from portcullis.plans import tallies
from portcullis.sources.scratch import temporary
from portcullis.sources.versioned import VersionedTable
from portcullis.sources.warehouse import Warehouse

# The only parsed-line columns that the batch reports require.
BATCH_REPORT_COLUMNS = ("period", "reason", "source", "dpt", "hostname", "policy")


def _exclude_replaced_periods(published: DataFrame, parsed: DataFrame) -> DataFrame:
    replaced_keys = parsed.select(
        lit("batch").alias("scope"), col("period").alias("label")
    )
    return published.join(replaced_keys.distinct(), ["scope", "label"], "left_anti")


def _write_reports(
    table: VersionedTable, retained: DataFrame, entries: DataFrame
) -> None:
    with temporary(entries, "entries") as staged_entries:
        table.replace(retained.unionByName(reports.rank_report_entries(staged_entries)))


def publish_batch(table: VersionedTable, parsed: DataFrame, lookup: DataFrame) -> None:
    """Overwrite the reports for each period in ``parsed``, preserving all other reports."""
    packets = parsed.filter(parsing.is_packet())
    period_counts = reports.tally(
        packets, reports.PERIOD_KEYS, reports.BATCH_DIMENSIONS
    )
    with temporary(period_counts, "tally") as counts:
        retained = _exclude_replaced_periods(table.read(), parsed)
        _write_reports(table, retained, reports.build_batch_entries(counts, lookup))


def publish_history(
    table: VersionedTable, history: DataFrame, lookup: DataFrame
) -> None:
    """Overwrite the all-time reports, preserving the per-period reports."""
    with temporary(
        reports.tally(history, (), reports.HISTORY_DIMENSIONS), "tally"
    ) as counts:
        retained = table.read().filter(col("scope") != "history")
        _write_reports(table, retained, reports.build_history_entries(counts, lookup))


def publish_from_warehouse(
    table: VersionedTable, warehouse: Warehouse, parsed: DataFrame
) -> None:
    """Overwrite the all-time reports and those for the periods in ``parsed`` in a single write.

    The reports are built from the warehouse's running counts, so they include earlier files and
    expired packets without scanning the history table.
    """
    lookup = warehouse.lookup.read()
    packets = parsed.filter(parsing.is_packet())
    retained = _exclude_replaced_periods(
        table.read().filter(col("scope") != "history"), parsed
    )
    with temporary(tallies.read_period_counts(warehouse, packets), "tally") as counts:
        history_entries = reports.build_history_entries(
            tallies.read_all_time_counts(warehouse), lookup
        )
        _write_reports(
            table,
            retained,
            reports.build_batch_entries(counts, lookup).unionByName(history_entries),
        )
