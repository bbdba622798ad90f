"""Exact substring deduplication: remove long repeated passages (based on Lee et al., 2022)."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    substring,
    when,
)

from portcullis.llm import documents
from portcullis.llm.batches import limit_batch_bytes, values
from portcullis.llm.documents import KEY_COLUMNS
from portcullis.llm.prefix_doubling import find_duplicate_windows
from portcullis.llm.segments import compare_segments
from portcullis.sources.scratch import Steps, materialize

# Windows per excerpt with and without segment-level deduplication, respectively.
_LONG_EXCERPT, _SHORT_EXCERPT = 32_000, 256


def _restrict_to_segments(
    excerpts: DataFrame, segments: DataFrame, length: int
) -> DataFrame:
    """Return the slices of ``excerpts`` that correspond to ``segments``."""
    joined = excerpts.withColumnRenamed("start", "origin").join(
        segments, [*KEY_COLUMNS, "origin"]
    )
    segment_bytes = substring(
        "bytes", col("start") - col("origin") + 1, col("windows") + length - 1
    )
    return joined.select(*KEY_COLUMNS, "start", segment_bytes.alias("bytes"))


def _split_into_excerpts(docs: DataFrame, length: int, max_windows: int) -> DataFrame:
    """Split texts into overlapping excerpts (key, ``start``, ``bytes``), with each window in one."""
    texts = docs.select(*documents.key(), documents.utf8_bytes().alias("bytes"))
    starts = sequence(lit(0), F.length("bytes") - length, lit(max_windows))
    exploded = texts.withColumn(
        "start", explode(when(F.length("bytes") >= length, starts))
    )
    excerpt = substring("bytes", col("start") + 1, max_windows + length - 1)
    return exploded.withColumn("bytes", excerpt)


def _merge_spans(duplicates: DataFrame, length: int) -> DataFrame:
    """Merge each document's runs of duplicate windows into maximal ``spans``."""
    doc_window = Window.partitionBy(KEY_COLUMNS).orderBy("start")
    start = col("start")
    end = col("end")
    running_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    runs = duplicates.withColumn(
        "end", F.max(start + col("windows")).over(running_window) + length - 1
    )
    is_span_start = coalesce(lag(end).over(doc_window) < start, lit(True))
    is_span_end = coalesce(lead(start).over(doc_window) > end, lit(True))
    boundaries = runs.withColumns(
        {"start": when(is_span_start, start), "end": when(is_span_end, end)}
    )
    boundary_aggs = [
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    ]
    aggregated = (
        boundaries.filter(coalesce(start, end).isNotNull())
        .groupBy(KEY_COLUMNS)
        .agg(*boundary_aggs)
    )
    return aggregated.select(*KEY_COLUMNS, arrays_zip("start", "end").alias("spans"))


def find_repeated_spans(
    docs: DataFrame,
    length: int = 100,
    seed_bytes: int = 25,
    segment_windows: Sequence[int] = (64, 8),
) -> DataFrame:
    """Return the key and ``spans`` of each document with a duplicate window of ``length`` bytes.

    Spans are the maximal ``(start, end)`` UTF-8 byte ranges covered by duplicate windows. A window
    is a duplicate if it also occurs in a document with a smaller id, or earlier in the same one.
    Windows may overlap, never cross documents, and are compared on the unmodified input.

    Suffixes are ranked by prefix doubling, starting from their first ``seed_bytes`` bytes. Before
    that, the corpus is deduplicated by segment, once for each size in ``segment_windows``; if it is
    empty, every position is ranked. These two settings affect performance only, not the result.
    """
    if length < 2 or min([seed_bytes, *segment_windows]) < 1:
        raise ValueError("length must be at least 2, and the other sizes positive")
    limit_batch_bytes(docs.sparkSession)
    max_windows = _LONG_EXCERPT if segment_windows else _SHORT_EXCERPT
    excerpts = _split_into_excerpts(docs, length, max_windows)
    duplicate_dfs = []
    with Steps("suffixes") as steps:
        for size in segment_windows:
            max_windows = min(size, length * 2 // 3)
            segments = compare_segments(excerpts, length, max_windows, steps)
            duplicate_dfs.append(segments.filter("is_copy").drop("is_copy", "origin"))
            excerpts = steps.next(
                _restrict_to_segments(excerpts, segments.filter("NOT is_copy"), length)
            )
        duplicate_windows = find_duplicate_windows(
            excerpts, length, max_windows, seed_bytes, steps
        )
        duplicate_dfs.append(duplicate_windows.withColumn("windows", lit(1)))
        return materialize(
            _merge_spans(reduce(DataFrame.unionByName, duplicate_dfs), length), "spans"
        )


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, whole_characters: bool
) -> bytes:
    parts = [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]
    if whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return b"".join(parts)


def _text_without_spans(whole_characters: bool) -> Column:
    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(values(texts), values(starts), values(ends))
        return pa.array(
            [_remove_spans(*row, whole_characters) for row in rows], pa.binary()
        )

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
    return remove_spans_udf.asNondeterministic()(
        documents.utf8_bytes("row.text"), "spans.start", "spans.end"
    )


def _with_spans(docs: DataFrame, **kwargs) -> DataFrame:
    spans = find_repeated_spans(docs, **kwargs)
    joined = documents.wrap_rows(docs, *documents.key()).join(
        spans, KEY_COLUMNS, "left"
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def find_repeats(docs: DataFrame, **kwargs) -> DataFrame:
    """Add ``spans`` from :func:`find_repeated_spans`, and the bytes outside them as ``kept``.

    Texts of any length are searched in full, and null text is treated as empty. Null ids sort last,
    and different texts that share an id are ordered by hash. Rows with the same id and text count
    as one document, so they get the same result and are not duplicates of each other. Empty input
    gives empty output. All columns are preserved, except that existing ``spans`` and ``kept``
    columns are overwritten.
    """
    annotated = _with_spans(docs, **kwargs).withColumn(
        "kept", _text_without_spans(whole_characters=False)
    )
    return documents.unwrap_rows(annotated, "spans", "kept")


def drop_repeats(docs: DataFrame, **kwargs) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, leaving other columns unchanged.

    A multi-byte character that is partly inside a span is removed entirely. Rows whose text is
    removed completely are dropped.
    """
    has_no_spans = F.size("spans") == 0
    remaining_text = _text_without_spans(whole_characters=True).cast("string")
    text = when(has_no_spans, col("row.text")).otherwise(remaining_text)
    deduplicated = _with_spans(docs, **kwargs).withColumn("text", text)
    return documents.unwrap_rows(
        deduplicated.filter(has_no_spans | (col("text") != "")), "text"
    )
