"""History table maintenance: merges, deduplication, repair, retention and incremental counts."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from portcullis.functions.clock import date_literal
from portcullis.operators import history, sketches
from portcullis.operators.reports import get_date_range
from portcullis.plans import tallies
from portcullis.sources.scratch import Steps, materialize, temporary
from portcullis.sources.versioned import KeyedTable, VersionedTable
from portcullis.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DETAIL_RETENTION_DAYS = 30
# Dimension of the marker rows that record which periods the count table already includes.
_MERGED_PERIODS = "merged_period"


def merge_overlapping_exports(
    table: VersionedTable, packets: DataFrame, tombstones: DataFrame | None = None
) -> DataFrame:
    """Deduplicate packets across overlapping exports and insert those missing from the history.

    ``tombstones`` identifies packets removed from the history, which still count as stored.
    Returns one row per distinct incoming packet, with its ``copies`` and ``stored_before`` counts.
    """
    stored = table.read()
    with Steps("offered") as steps:
        incoming = steps.next(history.deduplicate_overlapping_exports(packets))
        copy_counts = history.with_stored_count(incoming, stored, "stored_before")
        if tombstones is not None:
            copy_counts = history.with_removed_count(
                steps.next(copy_counts), tombstones, stored, "gone"
            )
            stored_or_removed = col("stored_before") + col("gone")
            copy_counts = copy_counts.withColumn(
                "stored_before", stored_or_removed
            ).drop("gone")
        copy_counts = materialize(copy_counts, "compared")
    missing_copies = history.find_missing_copies(copy_counts)
    row_id = history.row_id(missing_copies.drop("copy_no").columns)
    partitioned_df = table.arrange(history.with_file_date(missing_copies, copy_counts))
    table.append(partitioned_df.withColumn("row_id", row_id), arranged=True)
    return copy_counts


def write_deduplicated(table: VersionedTable, packets: DataFrame) -> None:
    """Overwrite the table with deduplicated ``packets``, which may be read from the same table."""
    table.replace(history.deduplicate_history(packets))


def write_repaired(table: VersionedTable, packets: DataFrame) -> None:
    """Overwrite the table with ``packets`` after repairing the legacy parser's errors."""
    table.replace(history.repair_legacy_rows(packets))


def deduplicate(warehouse: Warehouse) -> None:
    """Deduplicate the history, recording tombstones so later loads do not reinsert the duplicates."""
    packets = warehouse.history.read()
    with temporary(history.deduplicate_history(packets), "kept") as deduplicated:
        warehouse.former_rows.append(
            history.compute_row_hashes(
                packets.join(deduplicated, "row_id", "left_anti")
            )
        )
        warehouse.history.replace(deduplicated)


def read_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Read the daily counts of expired packets, ignoring any uncommitted expiry."""
    last_committed_expiry_no = warehouse.history.retirement().count
    return warehouse.daily_summary.read().filter(
        col("expiry_no") <= last_committed_expiry_no
    )


def expire(
    warehouse: Warehouse,
    retention_days: int = DETAIL_RETENTION_DAYS,
    today: date = date.max,
) -> None:
    """Roll up all but the latest ``retention_days`` days of the history into daily counts.

    Packets dated after ``today`` are retained but ignored when computing the cutoff. The counts are
    appended first, tagged with the expiry number, and become visible with the commit that expires
    their days, so a failure in between has no effect. Retained days are not rewritten, and reports
    are unaffected.
    """
    packets = warehouse.history.read()
    last_expiry = warehouse.history.retirement()
    first_date, last_date = get_date_range(
        packets.filter(col("event_date") <= today)
    ).first()
    if first_date is None or (last_date - first_date).days < retention_days:
        return
    cutoff_date = max(
        last_date - timedelta(days=retention_days - 1), last_expiry.first_kept
    )
    expired_packets = packets.filter(col("event_date") < date_literal(cutoff_date))
    tallies.catch_up(warehouse)
    warehouse.former_rows.append(history.compute_row_hashes(expired_packets))

    summary_table = warehouse.daily_summary
    expiry_no = last_expiry.count + 1
    if summary_table.last_tag() == str(expiry_no):
        log.warning("dropping the counts of an expiry that did not finish")
        summary_table.replace(read_daily_summary(warehouse))
    daily_counts = history.daily_summary(expired_packets).withColumn(
        "expiry_no", lit(expiry_no)
    )
    summary_table.append(daily_counts, tag=str(expiry_no))
    warehouse.history.retire_before(cutoff_date)
    log.info("summarised the packets before %s", cutoff_date)


def start_counts(table: KeyedTable, packets: DataFrame) -> None:
    """Initialise the count table with a one-time backfill of port, hostname and policy counts."""
    table.replace(history.item_counts(packets))


def merge_counts(table: KeyedTable, packets: DataFrame) -> list[str]:
    """Merge complete periods into the counts, one at a time, and return the newly merged periods.

    A period's marker row is committed atomically with its counts. Resubmitting the period, even with
    more lines or files, is a no-op that logs a warning. Period labels repeat every year, so a file
    matches a merged period only if their median dates are within half a year.
    """
    file_name = col("file_name" if "file_name" in packets.columns else "period").alias(
        "file_name"
    )
    projected = packets.select(
        file_name, "period", "event_date", "dpt", "hostname", "policy"
    )
    markers = table.read().filter(col("dimension") == _MERGED_PERIODS)
    is_merged = (
        col("item") == concat_ws(" ", "period", "first_date")
    ) & history.is_same_period_year(col("file_date"), col("first_date"))
    merged_periods = []
    with Steps("counts") as steps:
        incoming = steps.keep(projected)
        files = steps.keep(history.compute_file_dates(incoming))
        if skipped_count := files.join(markers, is_merged, "left_semi").count():
            log.warning(
                "skipped %d files of periods that were already counted", skipped_count
            )
        pending_files = steps.next(files.join(markers, is_merged, "left_anti"))
        while next_file := pending_files.orderBy("period", "file_date").first():
            period_date, has_same_label = (
                date_literal(next_file.file_date),
                col("period") == next_file.period,
            )
            is_in_period = has_same_label & history.is_same_period_year(
                col("file_date"), period_date
            )
            period_packets = incoming.filter(has_same_label).join(
                pending_files.filter(is_in_period), "file_name", "left_semi"
            )
            _merge_period(table, period_packets, next_file.period, period_date)
            merged_periods.append(next_file.period)
            pending_files = steps.next(pending_files.filter(~is_in_period))
    return merged_periods


def _merge_period(
    table: KeyedTable, packets: DataFrame, period: str, period_date: Column
) -> None:
    totals = history.add_item_counts(history.item_counts(packets), table.read())
    marker = table.spark.range(1).select(
        lit(_MERGED_PERIODS).alias("dimension"),
        concat_ws(" ", lit(period), period_date).alias("item"),
        period_date.alias("first_date"),
    )
    table.upsert(totals.unionByName(marker, allowMissingColumns=True))
    log.info("counted period %s", period)


def read_counts(table: KeyedTable) -> DataFrame:
    """Read the all-time hit counts per port, hostname and policy, excluding marker rows."""
    return table.read().filter(col("dimension") != _MERGED_PERIODS)


def merge_source_sketches(table: KeyedTable, packets: DataFrame) -> None:
    """Merge the packets' sources into the daily sketches. Safe for late and duplicate packets."""
    table.upsert(
        sketches.merge_daily_sketches(
            sketches.build_daily_source_sketches(packets), table.read()
        )
    )
