"""Aggregate counts for the reports, maintained incrementally from changes to the history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, exists, explode, lit, size, when

from portcullis.operators import history, reports
from portcullis.operators.skew import broadcast_if_small
from portcullis.sources.warehouse import Warehouse


def _compute_count_deltas(packets: DataFrame, sign: int) -> DataFrame:
    """Return signed counts: all-time for every packet, and per period for file-loaded packets."""
    counts = reports.tally(packets, ["period", "file_date"], reports.DIMENSIONS)
    scoped_counts = counts.withColumn("scope", explode(lit(["batch", "history"])))
    is_batch = col("scope") == "batch"
    dimension = col("dimension")
    is_period_count = (
        dimension.isin(*reports.BATCH_DIMENSIONS) & col("file_date").isNotNull()
    )
    is_in_scope = when(is_batch, is_period_count).otherwise(
        dimension.isin(*reports.HISTORY_DIMENSIONS)
    )
    period_columns = {
        name: when(is_batch, col(name)) for name in ("period", "file_date")
    }
    return scoped_counts.filter(is_in_scope).withColumns(
        {**period_columns, "hits": sign * col("hits")}
    )


def catch_up(warehouse: Warehouse) -> None:
    """Update the counts with history inserts and deletes since the last call.

    Expired packets remain counted. The counts are committed together with the number of the last
    write they include, so each write is applied exactly once even if a run is interrupted.
    """
    last_applied_write = int(warehouse.tallies.last_tag() or 0)
    latest_write = warehouse.history.last_write()
    if last_applied_write < latest_write:
        added, removed = warehouse.history.changes_since(last_applied_write)
        warehouse.tallies.add(
            _compute_count_deltas(added, 1).unionByName(
                _compute_count_deltas(removed, -1)
            ),
            str(latest_write),
        )


def read_all_time_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``(dimension, item, hits)`` for all packets ever stored, minus removed duplicates."""
    counts = warehouse.tallies.read().filter(col("scope") == "history")
    return counts.select("dimension", "item", "hits")


def read_period_counts(warehouse: Warehouse, packets: DataFrame) -> DataFrame:
    """Return ``(period, dimension, item, hits)`` across all loads for the periods in ``packets``.

    Periods with the same name from a different year are excluded.
    """
    file_dates = history.compute_file_dates(packets)
    incoming_periods = file_dates.groupBy("period").agg(
        collect_set("file_date").alias("offered")
    )
    # This filter drops no rows, but Spark needs one to apply dynamic partition pruning to the join.
    incoming_periods = broadcast_if_small(
        incoming_periods.filter(size("offered") > 0), file_dates
    )
    stored_counts = warehouse.tallies.read(
        lambda df: df.join(incoming_periods, "period", "left_semi")
    )
    is_same_year = exists(
        "offered", lambda day: history.is_same_period_year(day, col("file_date"))
    )
    matched_counts = stored_counts.join(incoming_periods, "period").filter(is_same_year)
    return matched_counts.groupBy("period", "dimension", "item").agg(
        F.sum("hits").alias("hits")
    )
