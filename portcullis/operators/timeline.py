"""Sessionization and sliding windows that avoid sorting all of a source's packets in one task.

Both bucket time into slots as wide as the session gap or window. Packets in one slot always share a
session, so sessionization runs on per-slot aggregates, whose count is bounded by the time range. A
sliding window spans two adjacent slots, so each slot is processed independently with a replica of
its neighbour. Hot slots are split into chunks, so tasks sort only one chunk or the chunk totals.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from portcullis.functions import clock
from portcullis.operators.skew import compute_hot_key_shards

CHUNKS_PER_SLOT = 4096


def aggregate_slot_spans(
    packets: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Compute ``start_ts``, ``end_ts``, ``packets`` and any extra aggregates per key and ``slot``."""
    return packets.groupBy(
        *keys, clock.slot(col("event_ts"), max_gap).alias("slot")
    ).agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        count("*").alias("packets"),
        *aggregates,
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add the session start ``run_start``, shared by spans that overlap or are within ``max_gap``."""
    span_window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    previous_max_end = F.max("end_ts").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("start_ts") - col("reached") <= lit(max_gap)
    new_session_start = when(is_same_session, None).otherwise(col("start_ts"))
    spans = spans.withColumn("reached", previous_max_end)
    return spans.withColumn(
        "run_start", F.max(new_session_start).over(span_window)
    ).drop("reached")


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], *count_cols: str
) -> DataFrame:
    """Merge spans from :func:`with_session_start` into one row per session, summing ``count_cols``."""
    return (
        spans.groupBy(*keys, "run_start")
        .agg(
            F.max("end_ts").alias("end_ts"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .withColumnRenamed("run_start", "start_ts")
    )


def _replicate_to_adjacent_slot(instants: DataFrame, shift: timedelta) -> DataFrame:
    """Replicate each row with packets into the ``slot`` offset by ``shift``; ``echo`` flags replicas."""
    shifted_ts = when(col("echo"), col("event_ts") + lit(shift)).otherwise(
        col("event_ts")
    )
    offset_micros = clock.micros_between(
        clock.slot_start(col("slot"), abs(shift)), col("moved_ts")
    )
    chunk_micros = abs(shift) // clock.MICROSECOND // CHUNKS_PER_SLOT + 1
    return (
        instants.withColumn("echo", explode(lit([False, True])))
        .filter(~col("echo") | (col("packets") > 0))
        .withColumn("moved_ts", shifted_ts)
        .withColumn("slot", clock.slot(col("moved_ts"), abs(shift)))
        .withColumn("chunk", floor(offset_micros / chunk_micros))
    )


def _add_slot_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    **measures: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add three columns per named ``(aggregate, value)`` measure. Replicas sort last on ties.

    ``slot_NAME`` aggregates the row's whole slot, ``carried_NAME`` the slot's preceding chunks, and
    ``local_NAME`` the preceding rows in its own chunk. A slot that is not hot is treated as a single
    chunk, which needs no chunk totals and is shuffled only once.
    """
    value_cols = {name: value for name, (_, value) in measures.items()}
    chunk_keys = [*keys, "slot", "chunk"]
    preceding = (Window.unboundedPreceding, -1)
    slot_window = Window.partitionBy(*keys, "slot")
    preceding_chunks = slot_window.orderBy("chunk").rowsBetween(*preceding)
    preceding_rows = (
        Window.partitionBy(chunk_keys)
        .orderBy("moved_ts", "echo")
        .rowsBetween(*preceding)
    )

    def aggregate_over(prefix: str, frame: WindowSpec) -> dict[str, Column]:
        return {
            prefix + name: agg_func(name).over(frame)
            for name, (agg_func, _) in measures.items()
        }

    slot_key = xxhash64(*keys, "slot")
    hot_slots = list(compute_hot_key_shards(df, slot_key))
    ordered_window = slot_window.orderBy("moved_ts", "echo")
    whole_slot = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unskewed_df = (
        df.filter(~slot_key.isin(hot_slots))
        .repartition(*keys, "slot")
        .withColumns(value_cols)
        .withColumns(
            aggregate_over("slot_", whole_slot)
            | aggregate_over("local_", ordered_window.rowsBetween(*preceding))
        )
        .withColumns({f"carried_{name}": lit(None) for name in measures})
    )
    if not hot_slots:
        return unskewed_df

    df = df.filter(slot_key.isin(hot_slots)).withColumns(value_cols)
    totals = df.groupBy(chunk_keys).agg(
        *(agg_func(n).alias(n) for n, (agg_func, _) in measures.items())
    )
    totals = totals.withColumns(
        aggregate_over("slot_", slot_window)
        | aggregate_over("carried_", preceding_chunks)
    )
    local_df = df.withColumns(aggregate_over("local_", preceding_rows))
    return local_df.join(totals.drop(*measures), chunk_keys, "left").unionByName(
        unskewed_df
    )


def _null_safe_sum(*col_names: str) -> Column:
    return sum(map(zeroifnull, col_names))


def with_lookahead_count(
    instants: DataFrame, keys: Sequence[str], width: timedelta
) -> DataFrame:
    """Add ``packets_ahead``, the sum of ``packets`` over ``[event_ts, event_ts + width)``.

    ``instants`` must be unique per key and ``event_ts``, and keys must not be null.
    """
    is_replica = col("echo")
    packets = col("packets")
    partials = _add_slot_aggregates(
        _replicate_to_adjacent_slot(instants, -width),
        keys,
        own=(F.sum, when(~is_replica, packets)),
        gain=(F.sum, when(is_replica, packets).otherwise(-packets)),
    )
    packets_ahead = _null_safe_sum("slot_own", "carried_gain", "local_gain").alias(
        "packets_ahead"
    )
    return partials.filter(~is_replica).select(*instants.columns, packets_ahead)


def look_back(
    instants: DataFrame, keys: Sequence[str], width: timedelta, last: Sequence[str]
) -> DataFrame:
    """Add ``packets_before``, the sum of ``packets`` over ``[event_ts - width, event_ts)``.

    If the sum is positive, ``last_NAME`` holds each ``last`` column of the window's latest row with
    packets. ``instants`` must be unique per key and ``event_ts``, and keys must not be null.
    """
    is_replica = col("echo")
    packets = col("packets")
    event_struct = struct("moved_ts", *last)
    partials = _add_slot_aggregates(
        _replicate_to_adjacent_slot(instants, width),
        keys,
        previous=(F.sum, when(is_replica, packets)),
        gain=(F.sum, when(is_replica, -packets).otherwise(packets)),
        last_previous=(F.max, when(is_replica, event_struct)),
        last_own=(F.max, when(~is_replica & (packets > 0), event_struct)),
    )
    latest_event = coalesce("local_last_own", "carried_last_own", "slot_last_previous")
    return partials.filter(~is_replica).select(
        *instants.columns,
        _null_safe_sum("slot_previous", "carried_gain", "local_gain").alias(
            "packets_before"
        ),
        *(latest_event[name].alias(f"last_{name}") for name in last),
    )
