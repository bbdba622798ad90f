"""Remove an incorrectly loaded export from the warehouse so a corrected file can be loaded."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from portcullis.functions.clock import date_literal
from portcullis.operators.lookup import get_distinct_sources
from portcullis.plans import history_upkeep, lookup_runs, tallies
from portcullis.sources.scratch import temporary
from portcullis.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _find_orphaned_sources(
    warehouse: Warehouse, withdrawn: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Return sources in ``withdrawn`` that a load registered and no other loaded packet uses."""
    registered = warehouse.lookup_log.read().filter(col("reason") == "new")
    expired = history_upkeep.read_daily_summary(warehouse)
    referenced_sources = get_distinct_sources(
        remaining.select("source").union(expired.select("source"))
    )
    candidate_sources = get_distinct_sources(withdrawn).join(
        registered, "source", "left_semi"
    )
    return candidate_sources.join(referenced_sources, "source", "left_anti")


def withdraw_file(
    warehouse: Warehouse, file_name: str, since: date = date.min
) -> DataFrame:
    """Delete a file's packets, quarantined lines and orphaned sources, and return the packets.

    Identical packets from other files are preserved, as are all imported packets and sources.
    Table versions that predate the file are not rewritten. The delete from the history table runs
    last, so rerunning completes an interrupted withdrawal and writes nothing after a finished one.

    File names repeat every year, so use ``since`` to preserve packets from files with an earlier
    median date. Packets that have already expired remain counted, and their sources stay in the
    lookup table.
    """
    lookup_runs.finish_run(warehouse)
    matches_file_name = col("file_name") == file_name
    is_withdrawn = matches_file_name & (col("file_date") >= date_literal(since))
    loaded = warehouse.history.read().filter(col("file_name").isNotNull())
    withdrawn = loaded.filter(is_withdrawn)
    deletions = (
        (
            warehouse.lookup,
            _find_orphaned_sources(warehouse, withdrawn, loaded.filter(~is_withdrawn)),
        ),
        (
            warehouse.quarantine,
            warehouse.quarantine.read().filter(matches_file_name).select("file_name"),
        ),
        (warehouse.history, withdrawn.select("file_name", "file_date")),
    )
    for table, keys_to_delete in deletions:
        with temporary(keys_to_delete.distinct(), "withdrawn") as keys:
            table.delete(keys)
    tallies.catch_up(warehouse)
    log.info("withdrew %s from %s", file_name, warehouse.root)
    return withdrawn
