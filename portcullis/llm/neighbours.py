"""Approximate maximum inner product search over an inverted file (IVF) index of rotated vectors.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and
split into equal-sized shards, so a skewed list spans many shards. A query is routed to the shards
of the lists it probes, where :mod:`portcullis.llm.dimension_scan` prunes most candidates early.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from portcullis.llm.batches import limit_batch_bytes, values
from portcullis.llm.dimension_scan import TopKNeighbours, Vectors
from portcullis.operators.skew import broadcast_if_small
from portcullis.sources.scratch import materialize, temporary

_KMEANS_STEPS = 8
_CALIBRATION_QUERIES = 300
_CALIBRATION_NEIGHBOURS = 20
_MAX_BATCH_ROWS = 2_000


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values(pc.list_flatten(column)).reshape(len(column), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(n, _MAX_BATCH_ROWS)
            for n in range(0, len(batch), _MAX_BATCH_ROWS)
        )


def _estimate_nprobe(
    centroids: np.ndarray, holdout: np.ndarray, target_recall: float
) -> int:
    """Return the minimum number of lists to probe to reach ``target_recall`` on ``holdout``."""
    if len(holdout) <= _CALIBRATION_NEIGHBOURS:
        return len(centroids)
    queries = holdout[:_CALIBRATION_QUERIES]
    scores = queries @ holdout.T
    np.fill_diagonal(scores, -np.inf)
    list_ranks = []
    for query, neighbours in zip(
        queries, np.argsort(-scores, axis=1)[:, :_CALIBRATION_NEIGHBOURS]
    ):
        list_ids = (holdout[neighbours] @ centroids.T).argmax(axis=1)
        list_ranks.append(np.argsort(np.argsort(-(centroids @ query)))[list_ids])
    return int(np.quantile(list_ranks, target_recall, method="higher")) + 1


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer: unit-norm centroids, probes per query, and a rotation in column blocks."""

    centroids: np.ndarray
    probes: int
    rotation: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, block_width: int, target_recall: float
    ) -> "Quantizer":
        """Run k-means on half the sample and tune ``probes`` for ``target_recall`` on the rest."""
        rng = np.random.default_rng(0)
        dimensions = sample.shape[1]
        sample = rng.permutation(np.unique(sample, axis=0))
        training = _l2_normalize(sample[::2])
        holdout = sample[1::2]
        centroids = training[:num_lists]
        for _ in range(_KMEANS_STEPS):
            sums = 1e-6 * centroids
            for batch in np.array_split(training, len(training) // _MAX_BATCH_ROWS + 1):
                np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
            centroids = _l2_normalize(sums)
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        blocks = np.hsplit(rotation, range(block_width, dimensions, block_width))
        return cls(
            centroids, _estimate_nprobe(centroids, holdout, target_recall), blocks
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the output of :meth:`encode`."""
        blocks = (f"block_{i} array<float>" for i in range(len(self.rotation)))
        return ", ".join(
            ["vec_id long", "embedding array<double>", "norm double", *blocks]
        )

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Append each vector's L2 norm and the blocks of its rotated unit vector."""
        vectors = _to_matrix(batch["embedding"])
        batch = batch.append_column("norm", pa.array(np.linalg.norm(vectors, axis=1)))
        unit_vectors = _l2_normalize(vectors)
        for i, block in enumerate(self.rotation):
            rotated = (unit_vectors @ block).astype(np.float32)
            batch = batch.append_column(f"block_{i}", _to_list_array(rotated))
        return batch

    def decode(self, table: pa.Table) -> Vectors:
        """Convert encoded rows to NumPy arrays."""
        blocks = [_to_matrix(table[f"block_{i}"]) for i in range(len(self.rotation))]
        ids = values(table["vec_id"])
        norms = values(table["norm"])
        return Vectors(ids, _to_matrix(table["embedding"]), norms, blocks)

    def probed(self, queries: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
        """Return a boolean mask of the lists that each query probes.

        Selects the nearest ``probes`` lists, adding more until they contain over ``k`` vectors.
        """
        order = np.argsort(-(queries @ self.centroids.T), axis=1)
        needs_more = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
        mask = np.zeros(order.shape, bool)
        np.put_along_axis(
            mask, order, needs_more | (np.arange(len(sizes)) < self.probes), axis=1
        )
        return mask


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _assign_to_centroids(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        list_ids = (_to_matrix(batch["embedding"]) @ quantizer.centroids.T).argmax(
            axis=1
        )
        yield quantizer.encode(batch).append_column(
            "list_id", pa.array(list_ids, pa.int32())
        )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    quantizer: Quantizer,
    sizes: np.ndarray,
    shard_rows: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, with the ``lists`` to probe in that shard."""
    list_ends = np.cumsum(sizes)
    for batch in _slice_batches(batches):
        probe_mask = quantizer.probed(_to_matrix(batch["embedding"]), sizes, k)
        encoded = quantizer.encode(batch)
        for shard, start in enumerate(range(0, list_ends[-1], shard_rows)):
            first_list, last_list = list_ends.searchsorted(
                [start, start + shard_rows - 1], "right"
            )
            rows, lists = np.nonzero(probe_mask[:, first_list : last_list + 1])
            query_indices, offsets = np.unique(rows, return_index=True)
            lists = pa.ListArray.from_arrays(
                np.append(offsets, len(rows)), lists + first_list
            )
            routed = encoded.take(query_indices).append_column("lists", lists)
            yield routed.append_column(
                "shard", pa.array(np.full(len(query_indices), shard))
            )


def _scan_shard(
    queries: pa.Table,
    entries: pa.Table,
    quantizer: Quantizer,
    k: int,
    deviations: float,
) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(entries):
        return pa.table(
            [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)], column_names
        )
    top_k = TopKNeighbours(quantizer.decode(queries), k, deviations)
    candidates = quantizer.decode(entries)
    query_indices = values(pc.list_parent_indices(queries["lists"].combine_chunks()))
    probed_lists = values(pc.list_flatten(queries["lists"]))
    entry_lists = values(entries["list_id"])
    for list_id in np.intersect1d(probed_lists, entry_lists):
        rows = np.flatnonzero(entry_lists == list_id)
        top_k.scan(
            query_indices[probed_lists == list_id],
            candidates.take(rows[candidates.ids[rows].argsort()]),
        )
    is_valid = np.isfinite(top_k.scores)
    query_ids = np.repeat(top_k.queries.ids, is_valid.sum(axis=1))
    return pa.table(
        [query_ids, top_k.ids[is_valid], top_k.scores[is_valid]], column_names
    )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``entries`` has one row per vector, in the quantizer's schema plus ``list_id``.

    Vectors and queries are ``(vec_id, embedding)`` rows; other columns are ignored. A row is
    skipped if its id is null, or if its vector is null, all zeros, contains a null or non-finite
    value, or differs from the most common dimension of the indexed vectors. Rows are deduplicated
    by id, keeping the lexicographically smallest vector.
    """

    quantizer: Quantizer
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 20_000,
        list_recall: float = 0.97,
        block_width: int = 16,
    ) -> "VectorIndex":
        """Index all valid rows and materialize the entries in the shared scratch directory.

        Centroids are fitted on at most ``sample_rows`` vectors. The number of centroids is the
        square root of the row count, capped at one per ten sampled vectors. Queries probe enough
        lists to reach a recall of ``list_recall`` within that sample.
        """
        limit_batch_bytes(vectors.sparkSession)
        with temporary(_clean_vectors(vectors), "vectors") as cleaned_df:
            dimension_counts = cleaned_df.groupBy(
                size("embedding").alias("length")
            ).count()
            dimensions, count = dimension_counts.orderBy(
                desc("count"), "length"
            ).first() or (1, 0)
            valid_df = cleaned_df.filter(size("embedding") == dimensions)
            sampled = valid_df.filter(
                pmod(xxhash64("vec_id"), lit(count + 1)) < sample_rows
            )
            sampled = (
                sampled.orderBy(F.hash("vec_id"), "vec_id").limit(sample_rows).toArrow()
            )
            sample = (
                _to_matrix(sampled["embedding"])
                if len(sampled)
                else np.ones((1, dimensions))
            )
            num_lists = max(1, min(math.isqrt(count), len(sample) // 10))
            quantizer = Quantizer.fit(sample, num_lists, block_width, list_recall)
            assign = partial(_assign_to_centroids, quantizer=quantizer)
            entries = valid_df.mapInArrow(assign, f"{quantizer.schema}, list_id int")
            return cls(quantizer, materialize(entries, "vector-index"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        deviations: float = 3.5,
        shard_rows: int = 16_384,
        queries_per_task: int = 8_192,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``(query_id, rank, vec_id, score)`` rows.

        A query never matches its own id. Scores are exact inner products in double precision. Ranks
        start at 1 and ties go to the smaller id. If there are fewer than ``k`` candidates, all are
        returned, so an empty index returns no rows. A candidate is pruned once its partial distance
        is ``deviations`` standard deviations too large. Each task compares about ``shard_rows``
        vectors with at most about ``queries_per_task`` queries; neither side is broadcast.
        """
        quantizer = self.quantizer
        sizes = np.zeros(len(quantizer.centroids), np.int64)
        for list_id, count in self.entries.groupBy("list_id").count().collect():
            sizes[list_id] = count
        valid_queries = _clean_vectors(queries).filter(
            size("embedding") == quantizer.centroids.shape[1]
        )
        route = partial(
            _route_queries, quantizer=quantizer, sizes=sizes, shard_rows=shard_rows, k=k
        )
        routed = valid_queries.mapInArrow(
            route, f"{quantizer.schema}, lists array<long>, shard long"
        )
        routed = materialize(routed, "visits")

        # Replicate hot shards and salt their queries across the replicas to mitigate skew.
        num_replicas = ceil(F.count("*") / queries_per_task).alias("copies")
        replica_counts = routed.groupBy("shard").agg(num_replicas)
        replica_counts = broadcast_if_small(replica_counts, replica_counts)
        list_size, list_end = (
            get(lit(array.tolist()), "list_id") for array in (sizes, sizes.cumsum())
        )
        shard = floor((list_end - 1 - pmod(xxhash64("vec_id"), list_size)) / shard_rows)
        entries = self.entries.withColumn("shard", shard).join(replica_counts, "shard")
        entries = entries.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        routed = routed.join(replica_counts, "shard")
        routed = routed.withColumn("copy", pmod(xxhash64("vec_id"), "copies")).drop(
            "copies"
        )

        def scan(shard_queries: pa.Table, shard_entries: pa.Table) -> pa.Table:
            return _scan_shard(shard_queries, shard_entries, quantizer, k, deviations)

        cogrouped = routed.groupBy("shard", "copy").cogroup(
            entries.groupBy("shard", "copy")
        )
        candidates = cogrouped.applyInArrow(
            scan, "query_id long, vec_id long, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )
