"""Joins, running aggregates and range explodes that stay parallel under heavy key skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

# Operators never force a broadcast of a table with more rows than this.
MAX_BROADCAST_ROWS = 2_000_000
ROWS_PER_SHARD = 20_000
ROWS_PER_TASK = 50_000
MAX_SALTED_KEYS = 2_000
MAX_SHARDS = 50_000


def broadcast_if_small(
    df: DataFrame, bounding_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast ``df`` if ``bounding_df``, which bounds its size, has at most ``max_rows`` rows.

    Otherwise the join shuffles, and adaptive query execution (AQE) splits the skewed partitions.
    """
    return broadcast(df) if bounding_df.count() <= max_rows else df


def compute_hot_key_shards(
    facts: DataFrame, key: Column, rows_per_shard: int = ROWS_PER_SHARD
) -> dict[int, int]:
    """Return the shard count per hot key. Other keys fit in one shard or have under 1/2000 of the rows."""
    hot_keys_df = facts.groupBy(key).count().filter(col("count") > rows_per_shard)
    hot_key_counts = dict(hot_keys_df.orderBy(desc("count")).take(MAX_SALTED_KEYS))
    shard_size = max(rows_per_shard, sum(hot_key_counts.values()) / MAX_SHARDS)
    return {
        value: math.ceil(count / shard_size) for value, count in hot_key_counts.items()
    }


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_facts: float = math.inf,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Run a many-to-one left or inner join of ``facts`` to ``dimension``, salting the hot keys.

    Rows are counted per key first, unless ``max_facts`` rules out hot keys. The salt is a hash of the
    fact row, so rows with the same key should differ in their other columns. Only the dimension rows
    of hot keys are replicated. The join keys must have the same types on both sides.
    """
    key_hash = xxhash64(*on)
    hot_keys = (
        compute_hot_key_shards(facts, key_hash, rows_per_shard)
        if max_facts > rows_per_shard
        else {}
    )
    if not hot_keys:
        return facts.join(dimension, list(on), how)
    shards_by_key = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    num_shards = when(key_hash.isin(*hot_keys), shards_by_key[key_hash]).otherwise(1)
    salted_facts = facts.withColumn("_shard", pmod(F.hash(*facts.columns), num_shards))
    replicated_dim = dimension.withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return salted_facts.join(replicated_dim, [*on, "_shard"], how).drop("_shard")


def _add_partial_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk: Column,
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Add aggregates over preceding rows in the chunk (``_local``) and preceding chunks (``_carried``)."""
    df = df.withColumn("_chunk", chunk)
    preceding = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*keys, "_chunk").orderBy(order_by).rowsBetween(*preceding)
    )
    preceding_chunks = (
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(*preceding)
    )
    chunk_totals = df.groupBy(*keys, "_chunk").agg(agg_func(value).alias("_total"))
    carried_df = chunk_totals.withColumn(
        "_carried", agg_func(col("_total")).over(preceding_chunks)
    )
    local_df = df.withColumn("_local", agg_func(value).over(preceding_rows))
    return local_df.join(carried_df, [*keys, "_chunk"], "left").drop("_chunk", "_total")


def with_previous_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: str,
    chunk: Column,
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows, or null for its first row.

    ``order_by`` must be unique within a key, and ``chunk`` must be non-decreasing in that order. A
    task sorts one chunk of a key, or one summary row per chunk, but never all of the key's rows.
    """
    partials = _add_partial_running_aggregates(df, keys, order_by, chunk, value, F.max)
    return partials.withColumn(output_col, greatest("_carried", "_local")).drop(
        "_carried", "_local"
    )


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: str,
    chunk: Column,
) -> DataFrame:
    """Add the running sum of ``value``, including the current row; see :func:`with_previous_max`."""
    partials = _add_partial_running_aggregates(df, keys, order_by, chunk, value, F.sum)
    running_sum = zeroifnull("_carried") + zeroifnull("_local") + value
    return partials.withColumn(output_col, running_sum).drop("_carried", "_local")


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame before an explode, using a fixed count so AQE cannot coalesce it."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def coalesce_by_row_count(df: DataFrame, max_rows: float) -> DataFrame:
    """Coalesce to a partition count sized for ``max_rows`` narrow rows, avoiding small tasks and files."""
    return df if math.isinf(max_rows) else df.coalesce(max_rows // ROWS_PER_TASK + 1)


def explode_range(
    df: DataFrame,
    output_col: str,
    start: Column,
    end: Column,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Emit each row once per integer from ``start`` to ``end`` inclusive, stored in ``output_col``.

    Long ranges are split into shards and repartitioned across all tasks before they are exploded.
    """
    range_size = end - start + 1
    short_ranges = df.filter(range_size.between(1, rows_per_shard)).withColumn(
        "_from", start
    )
    shard_starts = explode(sequence(start, end, lit(rows_per_shard)))
    long_range_shards = df.filter(range_size > rows_per_shard).withColumn(
        "_from", shard_starts
    )
    shards = short_ranges.unionByName(repartition_for_explode(long_range_shards))
    shard_values = sequence("_from", least(col("_from") + rows_per_shard - 1, end))
    return shards.withColumn(output_col, explode(shard_values)).drop("_from")
