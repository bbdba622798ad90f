"""Helpers for passing texts and arrays to numpy in size-limited batches within Spark tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since tasks expand each text to many times its size."""
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    if (
        not 0
        < java_utils.byteStringAsBytes(spark.conf.get(_BATCH_BYTES_CONFIG_KEY))
        <= BATCH_BYTES
    ):
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a numpy array. Binary values become ``bytes`` objects."""
    return column.to_numpy(zero_copy_only=False)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


class TextChunk(NamedTuple):
    """Concatenated text segments. Segment i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def iter_text_chunks(
    texts: Iterable[bytes], size: int, overlap: int
) -> Iterator[TextChunk]:
    """Yield chunks of about ``size`` bytes by concatenating short texts and splitting long ones.

    Segments start at multiples of ``size`` and share ``overlap`` bytes with the next segment. Each
    records its text's row index and its offset in that text. Empty texts produce no segments.
    """

    def build_chunk(entries: list[tuple[bytes, int, int]]) -> TextChunk:
        segments, rows, starts = zip(*entries)
        bounds = np.cumsum([0, *map(len, segments)])
        return TextChunk(b"".join(segments), bounds, np.array(rows), np.array(starts))

    pending, pending_bytes = [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text), size):
            segment = text[start : start + size + overlap]
            pending.append((segment, row, start))
            pending_bytes += len(segment)
            if pending_bytes >= size:
                yield build_chunk(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield build_chunk(pending)
