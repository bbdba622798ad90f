"""Toxicity classification with a linear model on naive Bayes features (Wang and Manning, 2012).

Features are hashed character n-grams. Each has a strength, its term frequency normalized by text
length to between 0 and 1, so an isolated match in a long text has little effect. Strengths are
scaled by the n-gram's log-count ratio between toxic and non-toxic texts and fed to a logistic
regression. Sliding windows are scored the same way, so clean text cannot dilute a toxic passage.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    get,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from portcullis.llm import documents
from portcullis.llm.batches import limit_batch_bytes, values
from portcullis.operators.skew import broadcast_if_small
from portcullis.sources.scratch import temporary

_HASH_BITS = 20
_HASH_RANGES = 64
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 2**18
# A window is two adjacent blocks. The block index is packed into the bits not used by the hash.
_BLOCK_CHARS = 512
_BLOCK_BITS = 32 - _HASH_BITS
_BLOCK_MASK = np.uint32(2**_BLOCK_BITS - 1)
# An n-gram that occurs once per this many characters has a strength of about 0.75.
_TYPICAL_CHARS = 600
# Fixed-point scale for strengths. Summing integers makes the result independent of order.
_FULL = 2**16
# Fixed-point resolution for summing weights, for the same reason.
_WEIGHT_UNIT = 2.0**-30
# Approximate bytes of text per training task, and approximate minimum minority-class rows per task.
_GROUP_BYTES = 2**23
_RARE_ROWS = 200
_PASSES = 10
# Intercept scaling: the bias is the weight of a constant feature, set large to limit its penalty.
_CONSTANT = 3.0
_RANGE_SCHEMA = "range long, numbers binary"


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode a sorted array into its distinct values and their counts."""
    is_boundary = np.ones(len(ordered) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return ordered[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def _normalize_counts(counts: np.ndarray, num_chars: int) -> np.ndarray:
    return np.tanh(
        counts.astype(np.float32) * (_TYPICAL_CHARS / (num_chars + _TYPICAL_CHARS))
    )


class _HashedNgrams:
    """The hashed, lower-cased character n-grams of a text. Long texts are hashed in chunks."""

    def __init__(self, text: bytes, orders: Sequence[int]):
        self._padded = f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
        self._orders = orders
        self._first = self._part(0)

    def _part(self, start: int) -> np.ndarray:
        """Return a chunk's sorted, packed (hash, block) keys. Chunks overlap by one block."""
        chunk_size = _CHARS_AT_ONCE + _BLOCK_CHARS
        max_order = max(self._orders)
        chunk = self._padded[start : start + chunk_size + max_order - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes, hashes_by_order = np.zeros(len(code_points) + 1, np.uint32), []
        for order in range(1, max_order + 1):
            hashes = (hashes[:-1] ^ code_points[order - 1 :]) * _MULTIPLIER
            if order in self._orders:
                hashes_by_order.append(hashes[:chunk_size])
        blocks = np.arange(len(code_points), dtype=np.uint32) // _BLOCK_CHARS
        keys = np.concatenate(hashes_by_order)
        keys &= ~_BLOCK_MASK
        keys |= np.concatenate([blocks[: len(hashes)] for hashes in hashes_by_order])
        keys.sort()
        return keys

    def _parts(self) -> Iterator[np.ndarray]:
        yield self._first
        yield from map(
            self._part, range(_CHARS_AT_ONCE, len(self._padded), _CHARS_AT_ONCE)
        )

    def strengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hashes and their strengths over the whole text."""
        if len(self._padded) <= _CHARS_AT_ONCE:
            hashes, counts = _runs(self._first >> _BLOCK_BITS)
        else:
            histogram = np.zeros(2**_HASH_BITS, np.int64)
            for keys in self._parts():
                non_overlapping_keys = keys[
                    (keys & _BLOCK_MASK) < _CHARS_AT_ONCE // _BLOCK_CHARS
                ]
                np.add.at(histogram, *_runs(non_overlapping_keys >> _BLOCK_BITS))
            hashes = np.flatnonzero(histogram)
            counts = histogram[histogram > 0]
        return hashes, _normalize_counts(counts, len(self._padded))

    def highest_window(self, weights: np.ndarray) -> float:
        """Return the maximum weighted sum of strengths in a window, or -inf if the text fits in one."""
        max_score = -math.inf
        window_chars = 2 * _BLOCK_CHARS
        if len(self._padded) <= window_chars:
            return max_score
        for keys, counts in map(_runs, self._parts()):
            key_weights = weights.take(keys >> _BLOCK_BITS)
            blocks = keys & _BLOCK_MASK
            terms = key_weights * _normalize_counts(counts, window_chars)
            block_sums = np.bincount(blocks, terms, minlength=1)
            # Strengths are not additive, so recompute n-grams that occur in both blocks of a window.
            left = (keys[1:] - keys[:-1] == 1).nonzero()[0]
            merged = key_weights[left] * _normalize_counts(
                counts[left] + counts[1:][left], window_chars
            )
            corrections = np.bincount(
                blocks[left], merged - terms[left] - terms[1:][left], len(block_sums)
            )
            max_score = (
                (block_sums[:-1] + block_sums[1:] + corrections[:-1])
                .astype(float)
                .max(initial=max_score)
            )
        return max_score


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class NgramFeatures:
    """The n-gram orders and the log-count ratio of each hash."""

    orders: Sequence[int]
    ratios: np.ndarray

    def scaled(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's sparse feature vector: its hashes and their ratio-scaled strengths."""
        hashes, strengths = _HashedNgrams(text, self.orders).strengths()
        return hashes, strengths * self.ratios.take(hashes)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression with one weight per hash."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    @cached_property
    def _effects(self) -> np.ndarray:
        return self.features.ratios * self.weights

    def _logit(self, text: bytes) -> float:
        ngrams = _HashedNgrams(text, self.features.orders)
        hashes, strengths = ngrams.strengths()
        full_text_score = (strengths * self._effects.take(hashes)).sum(dtype=float)
        return max(full_text_score, ngrams.highest_window(self._effects)) + self.bias

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's toxicity probability: the maximum over the full text and its windows."""
        return _sigmoid(np.array([self._logit(text) for text in texts]))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(text, toxic)`` for documents labelled 0 or 1. Conflicting labels resolve to 1."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    joined = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels, valid_labels), "doc_id"
    )
    return joined.select("text", "toxic")


def _split_into_ranges(vector: np.ndarray) -> pa.RecordBatch:
    """Split an integer vector into one compressed row per index range."""
    compressed = [
        zlib.compress(chunk.tobytes(), 1)
        for chunk in np.array_split(vector, _HASH_RANGES)
    ]
    return pa.record_batch({"range": np.arange(_HASH_RANGES), "numbers": compressed})


def _sum_range(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        zlib.decompress(chunk)
        for batch in batches
        for chunk in values(batch["numbers"])
    )
    total = sum(np.frombuffer(chunk, np.int64) for chunk in chunks)
    yield pa.record_batch({"range": [key[0].as_py()], "numbers": [total.tobytes()]})


def _total(ranges: DataFrame) -> np.ndarray:
    """Sum the vectors that tasks serialized with :func:`_split_into_ranges`."""
    range_sums = ranges.groupBy("range").applyInArrow(_sum_range, _RANGE_SCHEMA)
    return np.concatenate(
        [np.frombuffer(row.numbers, np.int64) for row in sorted(range_sums.collect())]
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's strengths by class and n-gram, yielding one row per hash range."""
    totals = np.zeros((2, 2**_HASH_BITS), np.int64)
    for batch in batches:
        for text, label in zip(values(batch["text"]), values(batch["toxic"])):
            hashes, strengths = _HashedNgrams(text, orders).strengths()
            np.add.at(
                totals[label], hashes, np.ceil(strengths * _FULL).astype(np.int64)
            )
    yield _split_into_ranges(totals.ravel())


def _fit_features(
    texts: DataFrame, sizes: Sequence[int], orders: Sequence[int]
) -> NgramFeatures:
    """Compute the log ratio of toxic to non-toxic mean strength for each hash."""
    totals = _total(
        texts.mapInArrow(partial(_count_ngrams, orders=orders), _RANGE_SCHEMA)
    )
    # Smoothing in proportion to class size keeps the log ratio of a rare n-gram near zero.
    clean_means, toxic_means = totals.reshape(2, -1) / _FULL / np.c_[sizes] + 1 / min(
        sizes
    )
    return NgramFeatures(orders, np.log(toxic_means / clean_means).astype(np.float32))


def _solve_dual_coordinate(margin: float, curvature: float) -> float:
    """Solve ``alpha = sigmoid(-margin - curvature * alpha)`` for ``alpha`` by bisection."""
    low, high = 0.0, 1.0
    for _ in range(24):
        alpha = (low + high) / 2
        if math.log(1 / alpha - 1) > margin + curvature * alpha:
            low = alpha
        else:
            high = alpha
    return low


def _fit_logistic_regression(
    features: NgramFeatures,
    texts: Sequence[bytes],
    labels: Sequence[int],
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the class-balanced, L2-regularized log loss.

    Uses dual coordinate descent (Yu, Huang and Lin, 2011), so each step updates only the weights of
    one text's features.
    """
    samples = [features.scaled(text) for text in texts]
    squared_norms = [float(np.square(x).sum()) + _CONSTANT**2 for _, x in samples]
    class_counts = Counter(labels)
    rng = np.random.default_rng(0)
    weights = np.zeros_like(features.ratios)
    bias = 0.0
    alphas = [0.0] * len(samples)
    for _ in range(_PASSES):
        for i in rng.permutation(len(samples)):
            hashes, x = samples[i][0].astype(np.intp), samples[i][1]
            sign = 2 * labels[i] - 1
            cost = 1 / (2 * class_counts[labels[i]] * penalty)
            active_weights = weights.take(hashes)
            curvature = cost * squared_norms[i]
            margin = sign * (float((active_weights * x).sum()) + bias)
            alpha = _solve_dual_coordinate(margin - curvature * alphas[i], curvature)
            step, alphas[i] = sign * cost * (alpha - alphas[i]), alpha
            weights[hashes] = active_weights + step * x
            bias += step * _CONSTANT**2
    return weights, bias


def _assign_training_groups(
    texts: DataFrame, sizes: Sequence[int], num_groups: int
) -> DataFrame:
    """Assign each text a ``group``, replicating texts of a class too small to fill every group."""
    num_shards = get(
        lit([min(num_groups, max(1, size // _RARE_ROWS)) for size in sizes]), "toxic"
    )
    first_group = pmod(xxhash64("text"), num_shards).cast("int")
    return texts.withColumn(
        "group", explode(sequence(first_group, lit(num_groups - 1), num_shards))
    )


def _fit_averaged_model(
    grouped: DataFrame, features: NgramFeatures, penalty: float
) -> ToxicityModel:
    """Fit one logistic regression per group and average the parameters (Mann et al., 2009)."""

    def fit_group(table: pa.Table) -> pa.Table:
        texts, labels = zip(
            *sorted(zip(values(table["text"]), table["toxic"].to_pylist()))
        )
        weights, bias = _fit_logistic_regression(features, texts, labels, penalty)
        # The last element counts the groups once the vectors are summed.
        vector = np.rint(np.append(weights, [bias, 1]) / _WEIGHT_UNIT).astype(np.int64)
        return pa.Table.from_batches([_split_into_ranges(vector)])

    total = _total(grouped.groupBy("group").applyInArrow(fit_group, _RANGE_SCHEMA))
    mean = total[:-1] / total[-1]
    return ToxicityModel(features, mean[:-1].astype(np.float32), float(mean[-1]))


def train_toxicity_model(
    labelled: DataFrame,
    orders: Sequence[int] = (3, 4, 5, 6, 7),
    *,
    rows_per_class: int = 8_000,
    penalty: float = 0.001,
) -> ToxicityModel:
    """Train on the ``text`` of rows whose ``toxic`` is 0 or 1. Null text is treated as empty.

    Rows are deduplicated by text and label. Each hashed character n-gram with a length in
    ``orders`` gets a log-count ratio and a weight. The regression has an L2 ``penalty`` and uses
    all texts: they are partitioned into groups of up to about ``rows_per_class`` rows per class and
    a few megabytes, and the models fitted to each group are averaged.

    If either class is missing, the model predicts the smoothed fraction of toxic texts for every
    text, which is 0.5 when there is no training data. Other columns are ignored.
    """
    if rows_per_class < 1 or penalty <= 0:
        raise ValueError("rows_per_class and penalty must be positive")
    examples = labelled.select(
        documents.utf8_bytes().alias("text"), col("toxic").cast("int")
    )
    limit_batch_bytes(examples.sparkSession)
    with temporary(
        examples.filter(col("toxic").isin(0, 1)).distinct(), "labelled-texts"
    ) as texts:
        sizes, total_bytes = [0, 0], 0
        class_stats = texts.groupBy("toxic").agg(count("*"), F.sum(length("text")))
        for label, size, class_bytes in class_stats.collect():
            sizes[label], total_bytes = size, total_bytes + class_bytes
        if min(sizes):
            num_groups = math.ceil(
                max(max(sizes) / rows_per_class, total_bytes / _GROUP_BYTES)
            )
            features = _fit_features(texts, sizes, orders)
            return _fit_averaged_model(
                _assign_training_groups(texts, sizes, num_groups), features, penalty
            )
    zeros = np.zeros(2**_HASH_BITS, np.float32)
    return ToxicityModel(
        NgramFeatures(orders, zeros), zeros, math.log((sizes[1] + 1) / (sizes[0] + 1))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` or a passage of it is toxic, without a shuffle.

    The score is the maximum over the full text and its 1,024-character sliding windows with a
    stride of 512, assuming equal class priors. Texts are not truncated, and null or empty texts are
    scored by the bias alone. Identical texts get identical scores. All rows and columns are
    preserved, except that an existing ``score`` column is overwritten.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(values(texts)))

    limit_batch_bytes(docs.sparkSession)
    return docs.withColumn("score", score_udf(documents.utf8_bytes()))
