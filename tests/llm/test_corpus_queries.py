"""Check the built-in corpus queries on sample tables against brute force or held-out labels."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from portcullis.llm import queries
from portcullis.llm.tokens import resolve_tokenizer_path
from tests.llm import brute_force
from tests.support import assert_rows_equal


def read_column_by_key(data_dir, table_name, key_col, value_col):
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(sorted(zip(columns[key_col], columns[value_col])))


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_key(sample_dir, "documents", "doc_id", "text")


def test_nearest_neighbours(spark, large_dir):
    vectors = np.array(
        list(
            read_column_by_key(large_dir, "embeddings", "vec_id", "embedding").values()
        )
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    exact_top_k = np.argsort(-scores, axis=1)[:, :20]
    actual = queries.nearest_neighbours(spark, large_dir).collect()
    assert len(actual) == exact_top_k[::20].size
    assert sum(row.vec_id in exact_top_k[row.query_id] for row in actual) >= 0.93 * len(
        actual
    )


def test_simhash_groups(spark, sample_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = []
    for component in brute_force.find_hamming_components(fingerprints.values(), 2):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(doc_ids)) for doc_id in doc_ids
        ]
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected)


def test_language_id(spark, sample_dir):
    langs = read_column_by_key(sample_dir, "documents", "doc_id", "lang")
    predictions = queries.language_id(spark, sample_dir).collect()
    assert_rows_equal(
        (row[:2] for row in predictions), ((n, assign_fold(n, 5) == 0) for n in langs)
    )
    assert (
        np.mean(
            [row.lang_pred == langs[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_repeated_substrings(spark, sample_dir, texts):
    sizes = [len(text.encode()) for text in texts.values()]
    results = zip(texts, sizes, brute_force.find_repeated_spans(texts.values(), 100))
    assert_rows_equal(
        queries.repeated_substrings(spark, sample_dir),
        (
            (
                doc_id,
                size,
                size - len(deduped_bytes),
                len(spans),
                sha256(deduped_bytes).hexdigest(),
            )
            for doc_id, size, (spans, deduped_bytes) in results
        ),
    )


def test_packed_pieces(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.uint32(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        )
        for start in range(0, len(token_ids), 4096):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )
    actual = queries.packed_pieces(spark, sample_dir).orderBy("offset").collect()
    sequence_lengths = Counter()
    assert_rows_equal((row[:5] for row in actual), expected)
    for row in actual:
        assert row.offset == sequence_lengths[row.sequence_id] <= 4096 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)


def test_page_texts(spark, sample_dir):
    expected = []
    for page_id, page in read_column_by_key(
        sample_dir, "pages", "page_id", "html"
    ).items():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_dir).drop("url"), expected)


def test_toxicity_scores(spark, large_dir):
    labels = read_column_by_key(large_dir, "labels", "doc_id", "toxic")
    predictions = queries.toxicity_scores(spark, large_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in predictions)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


def test_document_shards(spark, sample_dir, texts):
    sharded_df = queries.document_shards(spark, sample_dir)
    assert_rows_equal(
        sharded_df.drop("shard", "slot"),
        (
            (n, len(t.encode()) + 8, zlib.crc32(t.encode()), "rows", None)
            for n, t in texts.items()
        ),
    )
    shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
    assert (
        set(shard_sizes) == set(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_benchmark_contamination(spark, sample_dir, texts):
    items = read_column_by_key(sample_dir, "benchmark", "item_id", "text").items()
    expected = []
    for doc_id, (n_words, n_hit, item_ids) in zip(
        texts, brute_force.compute_contamination(texts.values(), items)
    ):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    assert_rows_equal(queries.benchmark_contamination(spark, sample_dir), expected)
    assert any(row[-1] for row in expected)
