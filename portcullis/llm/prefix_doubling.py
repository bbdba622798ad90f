"""Suffix sorting by prefix doubling (Manber and Myers, 1993; Dementiev et al., 2008).

Given positions ranked by their first h bytes, sorting the pairs (rank[i], rank[i + h]) ranks them
by their first 2h bytes. A position with a unique rank cannot start a repeated substring, so it is
discarded. Doubling stops at the target length, or earlier if all ranks are unique.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
)

from portcullis.llm.batches import values
from portcullis.llm.documents import KEY_COLUMNS
from portcullis.operators.skew import broadcast_if_small
from portcullis.sources.scratch import Steps


def _compute_shifts(prefix_length: int, length: int) -> list[int]:
    """Return the distance between the paired ranks in each pass.

    The last shift may be shorter than the current prefix, in which case the two halves overlap.
    """
    shifts = []
    while prefix_length < length:
        shifts.append(min(prefix_length, length - prefix_length))
        prefix_length += shifts[-1]
    return shifts


def _get_required_offsets(shifts: Sequence[int]) -> list[int]:
    """Return the offsets within a window whose ranks are read by passes with the given shifts."""
    offsets = {0}
    for shift in shifts:
        offsets |= {offset + shift for offset in offsets}
    return sorted(offsets)


def _rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank each run of equal pairs by its first position, and drop singleton runs.

    The first and last runs of a batch may continue in adjacent batches, so they are always kept.
    Their first rows store the pair in ``edge`` so that they can be merged later.
    """
    for batch in filter(len, batches):
        rank_columns = batch["rank"], batch["next_rank"]
        pair_changed = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in rank_columns)
        )
        is_run_start = np.append(True, values(pair_changed))
        run_ids = np.cumsum(is_run_start) - 1
        is_boundary_run = (run_ids == 0) | (run_ids == run_ids[-1])
        keep_indices = np.flatnonzero(
            is_boundary_run | (np.bincount(run_ids)[run_ids] > 1)
        )
        positions = values(batch["position"])
        pairs = pa.StructArray.from_arrays(rank_columns, ["rank", "next_rank"])
        yield pa.record_batch(
            {
                "position": positions[keep_indices],
                "rank": positions[is_run_start][run_ids[keep_indices]],
                "edge": pairs.take(
                    pa.array(
                        keep_indices,
                        mask=~(is_run_start & is_boundary_run)[keep_indices],
                    )
                ),
            }
        )


def _rerank(pairs: DataFrame, steps: Steps) -> DataFrame:
    """Compute ``(position, rank)`` from ``(rank, next_rank, position)``, dropping most unique pairs.

    Including the position in the sort key avoids skew by spreading a very common pair over many
    tasks. Its runs are then merged into one rank using the two boundary rows from each batch.
    """
    rank_type = pairs.schema["rank"].dataType.simpleString()
    schema = f"position long, rank long, edge struct<rank {rank_type}, next_rank {rank_type}>"
    runs = steps.next(
        pairs.orderBy("rank", "next_rank", "position").mapInArrow(_rank_runs, schema)
    )
    boundary_rows = runs.filter(col("edge").isNotNull())
    merged_ranks = boundary_rows.select(
        "rank", F.min("rank").over(Window.partitionBy("edge")).alias("merged")
    )
    joined = runs.drop("edge").join(
        broadcast_if_small(merged_ranks, boundary_rows), "rank", "left"
    )
    return joined.select("position", coalesce("merged", "rank").alias("rank"))


def _build_initial_pairs(
    excerpts: DataFrame, length: int, prefix_length: int, shifts: Sequence[int]
) -> DataFrame:
    """Build the first pass's pairs, using each position's first ``prefix_length`` bytes as its rank."""
    last_window_start = F.length("bytes") - length
    offset_ranges = [
        sequence(lit(n), last_window_start + n)
        for n in _get_required_offsets(shifts[1:])
    ]
    exploded = excerpts.withColumn(
        "offset", explode(array_distinct(concat(*offset_ranges)))
    )
    return exploded.select(
        substring("bytes", col("offset") + 1, prefix_length).alias("rank"),
        substring("bytes", col("offset") + 1 + shifts[0], prefix_length).alias(
            "next_rank"
        ),
        (col("first") + col("offset")).alias("position"),
    )


def find_duplicate_windows(
    excerpts: DataFrame, length: int, max_windows: int, seed_bytes: int, steps: Steps
) -> DataFrame:
    """Return the key and ``start`` of every ``length``-byte window that duplicates an earlier one.

    ``excerpts`` has the document key, ``start`` and ``bytes``. Each excerpt holds 1 to
    ``max_windows`` windows, and distinct excerpts must not share a window. Windows are ordered by
    key, then by start. A position's initial rank is its first ``seed_bytes`` bytes. The result is
    only valid for the lifetime of ``steps``.
    """
    prefix_length = min(seed_bytes, length - 1)
    stride = max_windows + length
    shifts = _compute_shifts(prefix_length, length)
    sorted_excerpts = excerpts.distinct().orderBy(*KEY_COLUMNS, "start")
    excerpts = steps.keep(
        sorted_excerpts.withColumn("first", monotonically_increasing_id() * stride)
    )

    ranks = _rerank(
        _build_initial_pairs(excerpts, length, prefix_length, shifts), steps
    )
    offset = col("position") % stride
    is_duplicate = col("rank") != col("position")
    for pass_number, shift in enumerate(shifts[1:], start=2):
        if ranks.filter(is_duplicate).isEmpty():
            break
        required_offsets = {
            n + w
            for n in _get_required_offsets(shifts[pass_number:])
            for w in range(max_windows)
        }
        next_ranks = ranks.selectExpr(f"position - {shift} position", "rank next_rank")
        ranks = _rerank(
            ranks.join(next_ranks, "position").filter(offset.isin(required_offsets)),
            steps,
        )

    base_position = (col("position") - offset).alias("first")
    duplicates = ranks.filter(is_duplicate).select(
        base_position, offset.alias("offset")
    )
    start = (col("start") + col("offset")).cast("int").alias("start")
    return duplicates.join(excerpts.drop("bytes"), "first").select(*KEY_COLUMNS, start)
