"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from portcullis.llm import documents
from portcullis.llm.batches import values
from portcullis.llm.tokens import ID_BYTES, Encoder
from portcullis.sources.scratch import materialize


class _OpenWindows:
    """Partially filled windows, indexed by remaining capacity with a max segment tree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._by_capacity: dict[int, list[int]] = {}

    def add(self, window_id: int, capacity: int) -> None:
        """Register a window that has room for ``capacity`` more tokens."""
        self._by_capacity.setdefault(capacity, []).append(window_id)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit ``(window_id, capacity)`` for ``length``, or return None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._by_capacity[capacity].pop()
        if not self._by_capacity[capacity]:
            self._set_leaf(capacity, 0)
        return window_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window id and offset. Pieces of equal length are placed in input order."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= window:
        raise ValueError(f"pieces must have 1 to {window} ids")
    window_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = _OpenWindows(window)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        window_id, capacity = open_windows.take_tightest(length) or (
            num_windows,
            window,
        )
        num_windows = max(num_windows, window_id + 1)
        window_ids[piece_idx], offsets[piece_idx] = window_id, window - capacity
        if capacity > length:
            open_windows.add(window_id, capacity - length)
    return window_ids, offsets


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of at most ``window`` tokens.

    Returns ``doc_id, start, doc_tokens, ids, length`` per piece, without a shuffle. ``ids`` holds
    little-endian unsigned 32-bit integers. Only a document's last piece can be shorter than
    ``window``, so a document that fits in one window is never split. Null or empty text yields just
    ``end_id``. Each row is treated as a separate document regardless of its id. Other columns are
    ignored.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_file)
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    window_bytes = window * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids_with_eos = (
                ids + eos_bytes for ids in encoder.encode(values(batch["text"]))
            )
            pieces = [
                (
                    row_idx,
                    start // ID_BYTES,
                    len(ids) // ID_BYTES,
                    ids[start : start + window_bytes],
                )
                for row_idx, ids in enumerate(ids_with_eos)
                for start in range(0, len(ids), window_bytes)
            ]
            row_indices, *columns = map(pa.array, zip(*pieces))
            names = ["doc_id", "start", "doc_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"].take(row_indices), *columns], names)

    texts = docs.select(documents.doc_id(), documents.utf8_bytes().alias("text"))
    pieces = texts.mapInArrow(
        tokenize_batches, "doc_id long, start long, doc_tokens long, ids binary"
    )
    return pieces.withColumn("length", (F.length("ids") / ID_BYTES).cast("long"))


def pack(pieces: DataFrame, window: int, pieces_per_task: int = 50_000) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps within a sequence.

    Pieces are hash-partitioned into groups of about ``pieces_per_task``, so each group reflects the
    corpus's length distribution. Groups are packed independently using only the lengths. Sequence
    ids are unique but not necessarily consecutive. Every row, including duplicates, is placed
    exactly once, and empty input gives empty output. Existing ``sequence_id`` and ``offset``
    columns are overwritten; all others are preserved.
    """
    pieces_with_id = documents.wrap_rows(
        pieces, monotonically_increasing_id().alias("piece")
    )
    materialized = materialize(pieces_with_id, "pieces")
    num_groups = max(1, math.ceil(materialized.count() / pieces_per_task))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("piece")
        window_ids, offsets = best_fit_decreasing(values(group["length"]), window)
        sequence_ids = window_ids * num_groups + values(group["group"])
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    bucketed = materialized.select(
        "piece", "row.length", pmod(xxhash64("piece"), num_groups).alias("group")
    )
    placements = bucketed.groupBy("group").applyInArrow(
        pack_group, "piece long, sequence_id long, offset long"
    )
    return documents.unwrap_rows(
        materialized.join(placements, "piece"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Concatenate packed pieces into one ``sequence_id, ids, length, offsets`` row per sequence.

    ``ids`` is padded to ``window`` tokens unless its unpadded ``length`` is a power of two.
    ``offsets`` marks the document boundaries that attention should not cross.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_size = (
        when(bit_count("length") == 1, col("length")).otherwise(window) * ID_BYTES
    )
    padded_ids = rpad(
        ids, padded_size.cast("int"), lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded_ids.alias("ids"), "length", offsets)
