"""Load exports into the warehouse.

Loads are idempotent: every write skips rows that are already stored. Rerunning an interrupted load
completes it, and rerunning a completed load inserts nothing.
"""

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when, xxhash64

from portcullis import schemas
from portcullis.operators import audits, history, parsing
from portcullis.operators.skew import broadcast_if_small
from portcullis.plans import lookup_runs, tallies
from portcullis.plans.lookup_upkeep import Resolver
from portcullis.sources.scratch import Steps, temporary
from portcullis.sources.versioned import VersionedTable
from portcullis.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_state(warehouse: Warehouse, activity: DataFrame, lookup: DataFrame) -> None:
    """Bootstrap a warehouse from a legacy system's history and lookup table.

    Raises ``FileExistsError`` if the warehouse holds anything but packets from an incomplete import.
    """
    loaded_packets = warehouse.history.read().filter(col("id").isNull())
    has_expired = warehouse.history.retirement().count > 0
    if (
        has_expired
        or not warehouse.lookup.read().isEmpty()
        or not loaded_packets.isEmpty()
    ):
        raise FileExistsError(f"the warehouse at {warehouse.root} is already in use")
    warehouse.history.copy_from(history.convert_legacy_activity(activity))
    warehouse.lookup.replace(lookup)


def materialize_parsed_lines(lines: DataFrame) -> AbstractContextManager[DataFrame]:
    """Parse and materialize ``lines`` for reuse across a load. Only rejected lines keep their raw text."""
    rejected_line = when(~parsing.is_packet(), col("line"))
    return temporary(
        parsing.parse_lines(lines).withColumn("line", rejected_line).drop("message"),
        "parsed",
    )


def _filter_new_packets(
    packets: DataFrame, stored: DataFrame, steps: Steps
) -> DataFrame:
    """Return the ``packets`` whose row IDs are not in ``stored``, with their copy numbers.

    Individual row IDs are compared only for file-days whose checksums differ from the stored ones.
    """
    file_day_keys = list(history.FILE_DAY_COLUMNS)
    checksums = steps.keep(history.compute_id_checksums(stored))
    if checksums.isEmpty():
        return history.with_copy_number(packets)
    stored_days = broadcast_if_small(checksums, checksums)
    new_day_packets = history.with_copy_number(
        packets.join(stored_days, file_day_keys, "left_anti")
    )
    incoming_checksums = history.compute_id_checksums(
        history.with_row_ids(packets.join(stored_days, file_day_keys, "left_semi"))
    )
    changed_days = steps.keep(
        incoming_checksums.join(stored_days, incoming_checksums.columns, "left_anti")
    )
    if changed_days.isEmpty():
        return new_day_packets
    changed_days = broadcast_if_small(changed_days, changed_days)
    changed_day_packets = history.with_copy_number(
        packets.join(changed_days, file_day_keys, "left_semi")
    )
    stored_ids = stored.join(changed_days, file_day_keys, "left_semi").select("row_id")
    is_stored = history.row_id(packets.columns) == col("row_id")
    return new_day_packets.unionByName(
        changed_day_packets.join(stored_ids, is_stored, "left_anti")
    )


def append_packets(
    table: VersionedTable, parsed_lines: DataFrame, tombstones: DataFrame | None = None
) -> None:
    """Append the packets in ``parsed_lines`` to the history, skipping those already loaded.

    A packet is identified by its file name and values, so a file that has grown adds only its new
    lines, while next year's file of the same name is loaded in full. ``tombstones`` identifies
    packets that were removed from the history and must not be reinserted.
    """
    packets = parsed_lines.filter(parsing.is_packet()).select(
        "file_name", *schemas.PACKET.names
    )
    stored = history.filter_to_matching_days(
        table.read().filter(col("file_name").isNotNull()), packets
    )
    row_id = history.row_id(packets.columns)
    with Steps("checksums") as steps:
        new_packets = _filter_new_packets(packets, stored, steps)
        if tombstones is not None:
            removed_hashes = history.filter_to_matching_days(
                tombstones, packets
            ).select("row_hash")
            new_packets = new_packets.join(
                removed_hashes, xxhash64(row_id) == col("row_hash"), "left_anti"
            )
        partitioned_df = table.arrange(history.with_file_date(new_packets, packets))
        table.append(partitioned_df.withColumn("row_id", row_id), arranged=True)
    log.info("stored the new packets in %s", table.path)


def append_rejects(table: VersionedTable, parsed_lines: DataFrame) -> None:
    """Append rejected lines to the quarantine table, skipping those already stored."""
    common_cols = [name for name in parsed_lines.columns if name in table.schema.names]
    rejects = parsed_lines.filter(~parsing.is_packet()).select(*common_cols)
    stored_rejects = table.read().join(
        rejects.select("file_name").distinct(), "file_name", "left_semi"
    )
    table.append(
        history.with_row_ids(rejects).join(stored_rejects, "row_id", "left_anti")
    )


def record_run(
    warehouse: Warehouse,
    parsed_lines: DataFrame,
    lookup_before: DataFrame,
    outcome_counts: dict[str, int],
) -> None:
    """Append per-period metrics and the run's lookup ``outcome_counts`` to the run log."""
    summary = audits.summarize_run(
        audits.count_lines_per_source(parsed_lines), lookup_before
    )
    outcome_cols = {status: lit(count) for status, count in outcome_counts.items()}
    warehouse.runs.append(
        summary.withColumns({**outcome_cols, "recorded_at": current_timestamp()})
    )


def read_latest_run(warehouse: Warehouse) -> DataFrame:
    """Read the latest metrics written by :func:`record_run`, one row per period."""
    runs = warehouse.runs.read()
    is_latest = col("recorded_at") == runs.agg(F.max("recorded_at")).scalar()
    return runs.filter(is_latest).drop("recorded_at")


def store(warehouse: Warehouse, parsed_lines: DataFrame, resolver: Resolver) -> None:
    """Store packets and rejects, then register new sources and resolve all addresses due for lookup."""
    append_packets(warehouse.history, parsed_lines, warehouse.former_rows.read())
    tallies.catch_up(warehouse)
    append_rejects(warehouse.quarantine, parsed_lines)
    lookup_before = warehouse.lookup.read()
    lookup_runs.refresh(warehouse, resolver, parsed_lines.filter(parsing.is_packet()))
    record_run(
        warehouse,
        parsed_lines,
        lookup_before,
        lookup_runs.read_latest_outcome_counts(warehouse),
    )


def load_lines(warehouse: Warehouse, lines: DataFrame, resolver: Resolver) -> None:
    """Parse and :func:`store` the ``(file_name, line)`` rows of complete export files."""
    with materialize_parsed_lines(lines) as parsed_lines:
        store(warehouse, parsed_lines, resolver)
