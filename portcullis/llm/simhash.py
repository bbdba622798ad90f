"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from portcullis.llm import documents
from portcullis.llm.batches import limit_batch_bytes, values
from portcullis.llm.gray_index import BLOCK_SIZE, find_spanning_edges
from portcullis.operators.groups import connected_components
from portcullis.operators.skew import coalesce_by_row_count, salted_join
from portcullis.sources.scratch import Steps, materialize

_SEED = 42
# Splits text at word boundaries into chunks small enough that 16-bit counters cannot overflow.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,100000}\S*")


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the word shingles of a text, one chunk at a time."""
    words, has_full_shingle = [], False
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield [b" ".join(words)]


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text`` as a long: the bitwise majority of its shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts,
    and tied bits are 0. A text with fewer than ``shingle_words`` words forms a single shingle; null
    text or text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in values(texts)
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash(documents.utf8_bytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, the document key, ``fingerprint``, ``component_id`` and ``is_first`` for each
    input row. Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``; the search is exact. ``component_id`` is the smallest id in the component, and
    ``is_first`` marks that document. Ties on id are broken by a hash of the text.

    Texts are never truncated, and texts with no words are duplicates of each other. Null ids sort
    last, so ``component_id`` is null only if every id in the group is null. Duplicate rows get
    identical results, empty input gives empty output, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 64"
        )
    limit_batch_bytes(docs.sparkSession)
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    sort_key = struct(*documents.KEY_COLUMNS, "doc_id")
    with Steps("simhash") as steps:
        fingerprints = steps.next(
            docs.select(documents.doc_id(), *documents.key(), fingerprint_col)
        )
        edges = find_spanning_edges(fingerprints, max_distance, block_size)
        num_docs = fingerprints.count()
        labels = connected_components(edges, edges.count()).toDF("fingerprint", "label")
        labelled = coalesce_by_row_count(
            salted_join(fingerprints, labels, ["fingerprint"], max_facts=num_docs),
            num_docs,
        )
        members = steps.next(
            labelled.withColumn("label", coalesce("label", "fingerprint"))
        )
        representatives = members.groupBy("label").agg(F.min(sort_key).alias("first"))
        representatives = steps.keep(coalesce_by_row_count(representatives, num_docs))
        groups = salted_join(
            members, representatives, ["label"], "inner", max_facts=num_docs
        ).select(
            *fingerprints.columns,
            col("first.doc_id").alias("component_id"),
            sort_key.eqNullSafe(col("first")).alias("is_first"),
        )
        return materialize(coalesce_by_row_count(groups, num_docs), "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all its columns."""
    representatives = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("is_first")
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows cause no skew.
    row_number = F.row_number().over(
        Window.partitionBy(documents.KEY_COLUMNS).orderBy(documents.row_hash())
    )
    unique_docs = (
        documents.wrap_rows(docs, *documents.key())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return unique_docs.join(
        representatives.select(documents.KEY_COLUMNS).distinct(), documents.KEY_COLUMNS
    ).select("row.*")
