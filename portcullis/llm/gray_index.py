"""Hamming self-join of 64-bit fingerprints using a Gray-order tree index (Tang et al., 2015).

Fingerprints adjacent in Gray order share most of their leading bits. Consecutive runs form the
nodes of a tree, and the bits common to a run are stored once, as the node's mask and pattern. A
search accumulates the Hamming distance top-down and prunes a node once it exceeds the threshold.

The upper levels of the tree are DataFrames traversed with joins. Their leaves are fixed-size
blocks, whose subtrees are traversed within a task, so a dense cluster is spread over many tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
)

from portcullis.llm.batches import limit_batch_bytes, values
from portcullis.operators.skew import (
    MAX_BROADCAST_ROWS,
    coalesce_by_row_count,
    with_running_sum,
)
from portcullis.sources.scratch import Steps, materialize

BLOCK_SIZE = 4096
_TABLE_FANOUT = 16
_TASK_FANOUT = 4
_PROBE_BATCH_SIZE = 1024


def _sort_by_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add and sort by ``gray_rank``, the inverse Gray code of the fingerprint."""
    ranked = fingerprints.withColumn("gray_rank", col("fingerprint"))
    rank = col("gray_rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return ranked.orderBy(rank)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            members = values(batch["fingerprint"].slice(start, size))
            yield pa.record_batch(
                {
                    "gray_rank": batch["gray_rank"].slice(start, 1),
                    "in_all": [np.bitwise_and.reduce(members)],
                    "in_any": [np.bitwise_or.reduce(members)],
                    "members": [members],
                }
            )


def _build_tree_level(
    blocks: DataFrame, num_blocks: int, height: int, prefix: str
) -> DataFrame:
    """Build the nodes ``height`` levels above the blocks, with ``prefix`` on each column name."""
    node = expr(f"block div {_TABLE_FANOUT**height}").alias("node")
    shared_mask = bitwise_not(bit_and("in_all").bitwiseXOR(bit_or("in_any")))
    nodes = blocks.groupBy(node).agg(
        shared_mask.alias("mask"), bit_and("in_all").alias("pattern")
    )
    nodes = nodes.withColumn("parent", expr(f"node div {_TABLE_FANOUT}"))
    nodes = coalesce_by_row_count(nodes, num_blocks).toDF(
        *(f"{prefix}_{name}" for name in nodes.columns)
    )
    return (
        broadcast(nodes)
        if num_blocks / _TABLE_FANOUT**height <= MAX_BROADCAST_ROWS
        else nodes
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, num_blocks: int, max_distance: int
) -> DataFrame:
    """Traverse the tree to find block pairs whose shared bits are within ``max_distance``."""
    tree_height = 1
    while _TABLE_FANOUT**tree_height < num_blocks:
        tree_height += 1
    root = _build_tree_level(blocks, num_blocks, tree_height, "a")
    pairs = root.selectExpr("a_node", "a_node b_node", "a_mask compared", "0 distance")
    common_mask = col("a_mask").bitwiseAND(col("b_mask"))
    new_bits = common_mask.bitwiseAND(bitwise_not("compared"))
    added_distance = bit_count(
        col("a_pattern").bitwiseXOR(col("b_pattern")).bitwiseAND(new_bits)
    )
    for height in reversed(range(tree_height)):
        pairs = (
            pairs.selectExpr(
                "a_node a_parent", "b_node b_parent", "compared", "distance"
            )
            .join(_build_tree_level(blocks, num_blocks, height, "a"), "a_parent")
            .join(_build_tree_level(blocks, num_blocks, height, "b"), "b_parent")
            .withColumns(
                {"distance": col("distance") + added_distance, "compared": common_mask}
            )
            .filter(
                (col("a_node") <= col("b_node")) & (col("distance") <= max_distance)
            )
        )
    return pairs


def _build_block_tree(members: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(masks, patterns)`` per level, root first. Masks exclude their ancestors' bits."""
    levels, and_bits, or_bits = [], members, members
    while len(and_bits) > 1:
        group_starts = np.arange(0, len(and_bits), _TASK_FANOUT)
        parent_and = np.bitwise_and.reduceat(and_bits, group_starts)
        parent_or = np.bitwise_or.reduceat(or_bits, group_starts)
        varying_bits = np.repeat(parent_and ^ parent_or, _TASK_FANOUT)[: len(and_bits)]
        levels.append((~(and_bits ^ or_bits) & varying_bits, and_bits))
        and_bits, or_bits = parent_and, parent_or
    return [(~(and_bits ^ or_bits), and_bits), *reversed(levels)]


def _search_block(
    probes: np.ndarray, members: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the edges between ``probes`` and a block's ``members`` as ``(2, n)`` arrays."""
    levels = _build_block_tree(members)
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe = probes[start : start + _PROBE_BATCH_SIZE]
        node = np.zeros(len(probe), np.intp)
        distance = np.zeros(len(probe), np.uint8)
        for masks, patterns in levels:
            children = node * _TASK_FANOUT + np.arange(_TASK_FANOUT)[:, None]
            diff_bits = probe ^ patterns.take(children, mode="clip")
            child_distance = distance + np.bitwise_count(
                diff_bits & masks.take(children, mode="clip")
            )
            candidates = np.flatnonzero(
                (child_distance <= max_distance) & (children < len(masks))
            )
            probe = probe.take(candidates, mode="wrap")
            node = children.take(candidates)
            distance = child_distance.take(candidates)
        yield np.stack([probe, members[node]])


def _reduce_to_star_edges(links: np.ndarray) -> np.ndarray:
    """Reduce ``links`` to at most one edge per fingerprint, preserving connected components."""
    nodes, edges = np.unique(links, return_inverse=True)
    edges = edges.reshape(links.shape)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]


def _search_block_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_chunks = [np.empty((2, 0), np.uint64)]
        for pair in zip(batch["probes"], batch["members"]):
            probes, members = (values(side.values).view(np.uint64) for side in pair)
            edge_chunks += map(
                _reduce_to_star_edges, _search_block(probes, members, max_distance)
            )
        edges = _reduce_to_star_edges(np.hstack(edge_chunks)).astype(
            np.int64, order="C"
        )
        yield pa.record_batch(list(edges), ["a", "b"])


def _find_edges(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Search candidate block pairs for edges, prefiltering probes by the target block's root."""

    def is_near_root(probe: Column) -> Column:
        diff_bits = probe.bitwiseXOR(col("b_pattern")).bitwiseAND(col("b_mask"))
        return bit_count(diff_bits) <= max_distance

    num_blocks = blocks.count()
    return (
        _find_candidate_block_pairs(blocks, num_blocks, max_distance)
        .join(blocks.selectExpr("block a_node", "members"), "a_node")
        .select("b_node", F.filter("members", is_near_root).alias("probes"))
        .join(blocks.selectExpr("block b_node", "members"), "b_node")
        .coalesce(num_blocks + 1)
        .mapInArrow(
            partial(_search_block_pairs, max_distance=max_distance), "a long, b long"
        )
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct, non-null values of the long column ``fingerprint``.

    The edges have the same connected components as the graph of all pairs within Hamming distance
    ``max_distance``. Each task drops redundant edges, so a dense cluster does not emit every pair.
    """
    limit_batch_bytes(fingerprints.sparkSession)
    row_count = fingerprints.count()
    distinct_df = coalesce_by_row_count(
        fingerprints.select("fingerprint").dropna().distinct(), row_count
    )
    raw_blocks = _sort_by_gray_rank(distinct_df).mapInArrow(
        partial(_split_into_blocks, size=block_size),
        "gray_rank long, in_all long, in_any long, members array<long>",
    )
    with Steps("gray-index") as steps:
        bucket = shiftright("gray_rank", 52)
        numbered = with_running_sum(
            steps.next(raw_blocks), "block", lit(1), [], "gray_rank", bucket
        )
        blocks = steps.next(
            coalesce_by_row_count(
                numbered.withColumn("block", col("block") - 1), row_count
            )
        )
        return materialize(_find_edges(blocks, max_distance), "links")
