"""Content-defined segmentation to reduce the amount of text that needs suffix sorting.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash (Schleimer,
Wilkerson and Aiken, 2003). A segment is a run of consecutive windows with the same anchor. Since
identical windows have identical anchors, duplicate segments only need to be ranked once, and a
segment whose anchor appears in no different segment does not need ranking at all. Neither
optimization misses a repeated window.

Segments are small and numerous, so they are shuffled in packs: one row of serialized records per
bucket and batch.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portcullis.llm.batches import TextChunk, iter_text_chunks, mark_run_starts, values
from portcullis.llm.documents import KEY_COLUMNS
from portcullis.sources.scratch import Steps, temporary

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS = np.uint64(2**32 - 1)
_PORTION_BYTES = 2**15
_BUCKET_SEGMENTS = 2**17
# Hot-key threshold: an anchor with more distinct segments in one batch is spread over all buckets.
_CROWD = 8

_PLACE = [*KEY_COLUMNS, "start", "windows", "origin"]
_PLACE_SCHEMA = (
    "key_id long, key_hash long, start int, windows int, origin int, is_copy boolean"
)
_SEGMENT = np.dtype(
    list(zip(["anchor", "digest", *_PLACE, "shared"], "u8 u8 i8 i8 i4 i4 i4 ?".split()))
)


def _hash_substrings(data: bytes, width: int) -> np.ndarray:
    """Hash the ``width``-byte substring at each position."""
    span = 8 if width >= 8 else 1
    hashes = (
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,)) * _MULTIPLIER
    )
    while span < width:
        step = min(span, width - span)
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * _MULTIPLIER + hashes[step:]) * _MULTIPLIER
        span += step
    return hashes


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the leftmost index.
    """
    minima = hashes & ~_LOW_BITS | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima & _LOW_BITS


def _split_into_segments(
    chunk: TextChunk, batch: pa.RecordBatch, length: int, max_windows: int
) -> np.ndarray:
    """Split one text chunk from a batch of excerpts into segment records."""
    data, bounds = chunk.data, chunk.bounds
    hashes = _hash_substrings(data + bytes(length), length - max_windows + 1)
    anchor_positions = _find_minimizer_positions(hashes, max_windows)
    valid_ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    splits = mark_run_starts(anchor_positions)
    splits[bounds] = splits[valid_ends] = True
    splits = np.flatnonzero(splits)
    part_indices = bounds.searchsorted(splits[:-1], "right") - 1
    is_valid = splits[:-1] < valid_ends[part_indices]
    starts = splits[:-1][is_valid]
    window_counts = np.diff(splits)[is_valid]
    part_indices = part_indices[is_valid]
    spans = map(slice, starts.tolist(), (starts + window_counts + length - 1).tolist())
    digests = b"".join(map(xxhash.xxh3_64_digest, map(data.__getitem__, spans)))
    segments = np.zeros(len(starts), _SEGMENT)
    row_indices = chunk.rows[part_indices]
    segments["anchor"], segments["digest"] = hashes[
        anchor_positions[starts]
    ], np.frombuffer(digests, "u8")
    for field, column in zip([*KEY_COLUMNS, "origin"], [*KEY_COLUMNS, "start"]):
        segments[field] = values(batch[column])[row_indices]
    segments["start"] = (
        segments["origin"] + chunk.starts[part_indices] + starts - bounds[part_indices]
    )
    segments["windows"] = window_counts
    return segments


def _deduplicate_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into first occurrences and duplicates.

    A first occurrence is flagged as ``shared`` if a different segment has the same anchor.
    """
    segments = segments.take(segments["anchor"].argsort())
    is_anchor_start = mark_run_starts(segments["anchor"])
    is_singleton = is_anchor_start & np.roll(is_anchor_start, -1)
    candidates = segments.compress(~is_singleton)
    candidates = candidates.take(
        np.lexsort(
            [
                candidates[name]
                for name in ["anchor", "digest", *KEY_COLUMNS, "start"][::-1]
            ]
        )
    )
    is_first = mark_run_starts(candidates["anchor"], candidates["digest"])
    group_ids = np.cumsum(is_anchor_start[~is_singleton]) - 1
    candidates["shared"] = (
        np.bincount(group_ids, is_first + 2 * candidates["shared"])[group_ids] > 1
    )
    # A duplicated input row repeats its segments at the same locations; count each location once.
    is_new_location = mark_run_starts(
        *(candidates[name] for name in [*KEY_COLUMNS, "start"])
    )
    unique_segments = np.concatenate(
        [segments.compress(is_singleton), candidates.compress(is_first)]
    )
    return unique_segments, candidates.compress(~is_first & is_new_location)


def _assign_buckets(unique_segments: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket segments by anchor, falling back to the digest for hot anchors to avoid skew.

    A hot anchor's segments are already flagged as shared. The first ``_CROWD`` of them still go to
    the anchor's bucket so that the flag propagates to segments from other batches.
    """
    indices = np.arange(len(unique_segments))
    rank_in_anchor = indices - np.maximum.accumulate(
        indices * mark_run_starts(unique_segments["anchor"])
    )
    bucket_ids = (
        np.where(
            rank_in_anchor < _CROWD,
            unique_segments["anchor"],
            unique_segments["digest"],
        )
        % buckets
    )
    return bucket_ids.astype(np.min_scalar_type(buckets))


def _pack_segments(
    batches: Iterator[pa.RecordBatch], length: int, max_windows: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Segment each batch and serialize the segments into packs by bucket.

    Duplicates within a batch are resolved map-side. Their pack has a null bucket and is not shuffled.
    """
    for batch in filter(len, batches):
        chunks = iter_text_chunks(values(batch["bytes"]), _PORTION_BYTES, length - 1)
        chunk_segments = (
            _split_into_segments(chunk, batch, length, max_windows) for chunk in chunks
        )
        for segments in _coalesce_packs(chunk_segments):
            unique_segments, duplicates = _deduplicate_segments(segments)
            bucket_ids = _assign_buckets(unique_segments, buckets)
            order = bucket_ids.argsort(kind="stable")
            bucket_starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
            packs = [
                duplicates,
                *np.split(unique_segments.take(order), bucket_starts[1:]),
            ]
            pack_buckets = [None, *bucket_ids[order[bucket_starts]].tolist()]
            yield pa.record_batch(
                {"bucket": pack_buckets, "pack": [pack.tobytes() for pack in packs]}
            )


def _coalesce_packs(packs: Iterable[np.ndarray | bytes]) -> Iterator[np.ndarray]:
    """Concatenate packs into segment arrays, flushing once they reach twice the target bucket size."""
    buffer = bytearray()
    for pack in packs:
        buffer += bytes(pack)
        if len(buffer) >= 2 * _BUCKET_SEGMENTS * _SEGMENT.itemsize:
            yield np.frombuffer(buffer, _SEGMENT)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, _SEGMENT)


def _unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return _coalesce_packs(pack for batch in batches for pack in values(batch["pack"]))


def _to_location_batch(segments: np.ndarray, is_copy: bool) -> pa.RecordBatch:
    columns = {name: segments[name].copy() for name in _PLACE}
    return pa.record_batch({**columns, "is_copy": np.full(len(segments), is_copy)})


def _emit_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _to_location_batch(duplicates, is_copy=True)
        for duplicates in _unpack_segments(batches)
    )


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a bucket incrementally, retaining only its distinct segments in memory."""
    unique_segments = np.empty(0, _SEGMENT)
    for segments in _unpack_segments(batches):
        unique_segments, duplicates = _deduplicate_segments(
            np.concatenate([unique_segments, segments])
        )
        yield _to_location_batch(duplicates, is_copy=True)
    yield _to_location_batch(
        unique_segments.compress(unique_segments["shared"]), is_copy=False
    )


def compare_segments(
    excerpts: DataFrame, length: int, max_windows: int, steps: Steps
) -> DataFrame:
    """Find the segments of ``excerpts`` (key, ``start``, ``bytes``) that may contain a repeated window.

    Returns the key, ``start``, ``windows`` (at most ``max_windows``), ``origin`` (the excerpt's
    start) and ``is_copy``. ``is_copy`` marks duplicates of an earlier segment, matched on two 64-bit
    hashes. The remaining segments still need a window-by-window comparison. The result is only
    valid for the lifetime of ``steps``.
    """
    total_windows = excerpts.agg(F.sum(F.length("bytes") - length + 1)).first()[0] or 0
    buckets = 2 * total_windows // max_windows // _BUCKET_SEGMENTS | 1
    pack_fn = partial(
        _pack_segments, length=length, max_windows=max_windows, buckets=buckets
    )
    with temporary(
        excerpts.mapInArrow(pack_fn, "bucket long, pack binary"), "packs"
    ) as packs:
        local_duplicates = packs.filter("bucket IS NULL").mapInArrow(
            _emit_duplicates, _PLACE_SCHEMA
        )
        by_bucket = packs.dropna().groupBy("bucket")
        return steps.keep(
            by_bucket.applyInArrow(_deduplicate_bucket, _PLACE_SCHEMA).union(
                local_duplicates
            )
        )
