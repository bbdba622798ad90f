"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring. A row maps to the first node at or after
its key's hash, and probes clockwise while that node's shard is full. All rows in the arc between
two nodes share a probe sequence, so placement is planned once per arc from the per-arc row counts.
Each row then only needs its rank within its arc. No Python runs on the executors.
"""

import hashlib
import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from portcullis.llm.documents import row_hash, unwrap_rows, wrap_rows
from portcullis.operators.skew import with_running_sum

MAX_RING_NODES = 2**18
ROWS_PER_TASK = 1_000_000


class _Placement(NamedTuple):
    """A mapping from a contiguous range of ranks in an arc to consecutive slots in a shard."""

    arc: int
    first_rank: int
    rows: int
    shard: int
    first_slot: int


def build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each node's ``(position, shard)`` in clockwise order.

    Adding a shard does not move any existing nodes.
    """

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.sha256(f"{shard}:{node}".encode()).digest()
        return int.from_bytes(digest[:8], "big", signed=True)

    return sorted(
        (hash_node(s, node), s) for s in range(shards) for node in range(virtual_nodes)
    )


def _table(
    spark: SparkSession, rows: Iterable[Sequence[int]], *column_names: str
) -> DataFrame:
    """Build a broadcast lookup table from literal rows. The row count is bounded by the ring size."""
    literal = from_json(lit(json.dumps(list(rows))), "array<array<long>>")
    table = spark.range(1, numPartitions=1).select(explode(literal).alias("row"))
    return broadcast(
        table.select(
            *(col("row")[i].alias(name) for i, name in enumerate(column_names))
        )
    )


def _with_arc(df: DataFrame, positions: list[int]) -> DataFrame:
    """Add ``arc``, the index of the first node at or after ``position``.

    The ring is split into equal sectors, about one per node, to turn the range join into an equi-join.
    """
    shift = 64 - len(positions).bit_length()
    lower_bounds = [-(2**63), *(position + 1 for position in positions)]
    upper_bounds = [*positions, 2**63 - 1]
    sector_ranges = (
        (sector, low, high, arc % len(positions))
        for arc, (low, high) in enumerate(zip(lower_bounds, upper_bounds))
        for sector in range(low >> shift, (high >> shift) + 1)
    )
    arc_lookup = _table(df.sparkSession, sector_ranges, "sector", "low", "high", "arc")
    joined = df.withColumn("sector", shiftright("position", shift)).join(
        arc_lookup, "sector"
    )
    return joined.filter("position BETWEEN low AND high").select(*df.columns, "arc")


def _plan_placements(
    arc_counts: dict[int, int], node_shards: list[int], slack: float
) -> Iterator[_Placement]:
    """Fill each shard from its own arcs first, then place each arc's overflow by probing clockwise."""
    shards = max(node_shards) + 1
    total_rows = sum(arc_counts.values())
    capacity, spare_slots = divmod(total_rows + math.ceil(total_rows * slack), shards)
    shard_loads = Counter()
    assigned_counts = Counter()
    for hops in (range(1), range(1, len(node_shards))):
        for arc, count in sorted(arc_counts.items()):
            for hop in hops:
                remaining = count - assigned_counts[arc]
                shard = node_shards[(arc + hop) % len(node_shards)]
                if not remaining:
                    break
                free_slots = capacity - shard_loads[shard]
                # Distribute the division's remainder to the first shards that need an extra slot.
                if spare_slots and 0 <= free_slots < remaining:
                    free_slots = free_slots + 1
                    spare_slots = spare_slots - 1
                if (num_rows := min(free_slots, remaining)) > 0:
                    yield _Placement(
                        arc, assigned_counts[arc], num_rows, shard, shard_loads[shard]
                    )
                    assigned_counts[arc] += num_rows
                    shard_loads[shard] += num_rows


def assign_shards(
    df: DataFrame,
    key: Column | str,
    shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up; with zero slack,
    counts differ by at most one. Higher slack moves fewer rows when rows or shards are added.

    Rows with equal keys, including null, share a probe sequence and are only split across shards
    when one is full. Duplicate rows each get their own slot, and empty input gives empty output.
    Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved. ``df`` is
    evaluated three times and must be deterministic.
    """
    if (
        min(shards, virtual_nodes) < 1
        or shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring needs 1 to {MAX_RING_NODES} nodes and a slack of at least 0"
        )
    positions, node_shards = map(list, zip(*build_hash_ring(shards, virtual_nodes)))
    rows_with_arc = _with_arc(wrap_rows(df, xxhash64(key).alias("position")), positions)
    arc_counts = dict(rows_with_arc.groupBy("arc").count().collect())

    # To limit skew, rank oversized arcs in stripes about the size of a typical long arc.
    rows_per_stripe = min(
        ROWS_PER_TASK, 8 * (sum(arc_counts.values()) // len(node_shards) + 1)
    )
    stripe_counts = (
        (arc, count // rows_per_stripe + 1) for arc, count in arc_counts.items()
    )
    striped = rows_with_arc.join(
        _table(df.sparkSession, stripe_counts, "arc", "stripes"), "arc"
    )
    with_sort_key = striped.withColumn(
        "order", struct("position", row_hash().alias("tie"))
    )
    stripe = pmod("order.tie", "stripes")
    ranked = with_running_sum(with_sort_key, "rank", lit(1), ["arc"], "order", stripe)

    # Each placement exhausts an arc or fills a shard, which bounds the size of the plan.
    plan = _table(
        df.sparkSession,
        _plan_placements(arc_counts, node_shards, slack),
        *_Placement._fields,
    )
    offset = col("rank") - 1 - col("first_rank")
    assigned = ranked.join(plan, "arc").filter(offset.between(0, col("rows") - 1))
    shard = col("shard").cast("int")
    slot = col("first_slot") + offset
    return unwrap_rows(
        assigned.withColumns({"shard": shard, "slot": slot}), "shard", "slot"
    )
