"""Language identification with a byte-level convolutional network."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from portcullis.llm import documents
from portcullis.llm.batches import limit_batch_bytes, iter_text_chunks, values
from portcullis.llm.byte_cnn import ByteCnn, extract_windows

UNDETERMINED = "und"
MAX_LANGUAGES = 500
_WINDOW_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its language labels and window size in bytes."""

    languages: list[str]
    network: ByteCnn
    window: int

    def shares(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities as a byte-weighted mean over its windows."""
        overlap = max(map(len, self.network.kernels)) - 1
        stride = self.window - overlap
        totals = np.zeros((len(texts), len(self.languages)))
        for data, bounds, rows, _ in iter_text_chunks(
            texts, _WINDOW_BATCH_SIZE * stride, overlap
        ):
            window_counts = np.minimum(
                -(-np.diff(bounds) // stride), _WINDOW_BATCH_SIZE
            )
            segment_ids = np.repeat(np.arange(len(rows)), window_counts)
            offsets = np.cumsum(window_counts) - window_counts
            starts = bounds[segment_ids] + stride * (
                np.arange(len(segment_ids)) - offsets[segment_ids]
            )
            ends = bounds[segment_ids + 1]
            probs = self.network.probabilities(
                extract_windows(data, starts, ends, self.window)
            )
            weighted_probs = probs * np.minimum(ends - starts, stride)[:, None]
            np.add.at(totals, rows, np.add.reduceat(weighted_probs, offsets))
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_training_windows(
    labelled_df: DataFrame, window: int, max_per_language: int
) -> list[Row]:
    """Sample up to ``max_per_language`` ``(lang, bytes)`` rows per language, across its texts."""
    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    text_counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not text_counts:
        return []
    rates = [
        lit(value)
        for lang, count in text_counts
        for value in (lang, max_per_language / count)
    ]
    windows_per_text = create_map(*rates)[col("lang")]
    num_bytes = octet_length("text")
    count = least(ceil(windows_per_text), ceil(num_bytes / window * 4))
    sampled_df = valid_df.filter(documents.in_sample(windows_per_text)).select(
        "lang",
        documents.utf8_bytes().alias("text"),
        F.hash("text").alias("seed"),
        count.alias("count"),
    )
    exploded_df = sampled_df.withColumn("draw", explode(sequence(lit(1), "count")))
    start = pmod(F.hash("seed", "draw"), greatest(num_bytes - window + 1, lit(1))) + 1
    windows_df = exploded_df.select(
        "lang", substring("text", start, window).alias("bytes")
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("bytes")))
    capped_df = windows_df.withColumn("place", rank).filter(
        col("place") <= max_per_language
    )
    return sorted(capped_df.drop("place").collect())


def train_language_model(
    labelled_df: DataFrame,
    windows_per_language: int = 5_000,
    window: int = 96,
    widths: Sequence[int] = (2, 3, 4),
    filters: int = 16,
    epochs: int = 3,
) -> LanguageModel:
    """Train a model on the rows that have a non-null ``lang`` and a letter in their ``text``.

    The network is fitted on a sample of at most ``windows_per_language`` windows of ``window``
    bytes per language, with ``filters`` filters of each width. Duplicate texts count once, and the
    model is independent of row order and other columns. If there are no valid rows, the model has
    no languages.
    """
    if not 1 <= min(widths) <= max(widths) < window:
        raise ValueError("filter widths must be positive and less than the window")
    sample = _sample_training_windows(labelled_df, window, windows_per_language)
    languages = sorted({row.lang for row in sample})
    network = ByteCnn(len(languages), widths, filters)
    if sample:
        labels, texts = zip(*sample)
        bounds = np.cumsum([0, *map(len, texts)])
        windows = extract_windows(b"".join(texts), bounds[:-1], bounds[1:], window)
        label_to_index = {language: index for index, language in enumerate(languages)}
        network.fit(
            windows, np.array([label_to_index[label] for label in labels]), epochs
        )
    return LanguageModel(languages, network, window)


def _predict_language(model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined

    @arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        probs = model.shares(values(texts))
        top_languages = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_languages, probs.max(axis=1)], ["lang_pred", "score"]
        )

    return when(_has_letter(), predict_udf(documents.utf8_bytes())).otherwise(
        undetermined
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its mean probability over ``text``, without a shuffle.

    Windows cover the entire text, regardless of length. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language
    that sorts first. All rows and columns are preserved, except that existing ``lang_pred`` and
    ``score`` columns are overwritten.
    """
    limit_batch_bytes(docs.sparkSession)
    prediction = _predict_language(model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows whose text has a letter and a language score of at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot score texts, so it only filters
    out those without letters.
    """
    with_letters_df = docs.filter(_has_letter())
    if not model.languages:
        return with_letters_df
    scored_df = identify_language(
        documents.wrap_rows(with_letters_df, col("text")), model
    )
    return scored_df.filter(col("score") >= min_score).select("row.*")
