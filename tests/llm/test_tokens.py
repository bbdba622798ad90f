import struct
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, substring_index
from tokenizers import Tokenizer, models

from portcullis.llm import packing
from portcullis.llm.token_totals import (
    TokenTotals,
    count_tokens,
    build_delete_delta,
    build_insert_delta,
    build_update_delta,
)
from portcullis.llm.tokens import Encoder, resolve_tokenizer_path
from portcullis.sources.versioned import VersionedTable
from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u0301.,!#'sAΣéÉß×😀1",
    " ",
    "the",
    "'re",
    "<|endoftext|>",
]


def plain(tokenizer_file):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def encoders(spark, request):
    return Encoder(spark, resolve_tokenizer_path(request.param)), plain(request.param)


@settings(max_examples=400, deadline=None)
@example(["a\n\n", "b"])
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder._works_by_word
    encoded = encoder.encode([text.encode() for text in texts])
    assert list(map(unpack, encoded)) == list(map(reference_encode, texts))


def test_falls_back_to_full_text_encoding_when_tokens_span_words(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "a b": 1}, "?")).save(
        str(tmp_path / "phrases.json")
    )
    assert unpack(*Encoder(spark, str(tmp_path / "phrases.json")).encode([b"a b"])) == [
        1
    ]


@given(st.lists(st.integers(1, 21)))
def test_best_fit_decreasing_selects_fullest_bin_that_fits(lengths):
    bin_ids, offsets = packing.best_fit_decreasing(np.array(lengths, int), 21)
    bin_loads = []
    for chunk_idx in sorted(range(len(lengths)), key=lambda n: -lengths[n]):
        best_fit_load = max(
            (load for load in bin_loads if load + lengths[chunk_idx] <= 21), default=0
        )
        bin_loads += [] if best_fit_load else [0]
        assert offsets[chunk_idx] == bin_loads[bin_ids[chunk_idx]] == best_fit_load
        bin_loads[bin_ids[chunk_idx]] += lengths[chunk_idx]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n, n % 50)) for n in range(300)] + [
        (300, "a " * 63),
        *make_edge_case_rows(),
    ]
    chunks_df = packing.tokenize_and_split(
        corpus(spark, rows), resolve_tokenizer_path(WORDS), 64, end_id=2
    )
    chunks_df = chunks_df.withColumns(
        {name: lit("extra") for name in ("offset", "piece", "row")}
    )
    packed_df = packing.pack(chunks_df, 64, pieces_per_task=1_000)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64).collect()
    }
    actual = []
    offsets_by_sequence = defaultdict(list)
    for chunk in packed_df.collect():
        ids = unpack(sequences[chunk.sequence_id].ids)[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, *ids))
        offsets_by_sequence[chunk.sequence_id].append(chunk.offset)
    reference_encode = plain(WORDS)
    tokenized_docs = [(doc_id, [*reference_encode(text), 2]) for doc_id, text in rows]
    assert_rows_equal(
        actual,
        (
            (n, s, len(ids), *ids[s : s + 64])
            for n, ids in tokenized_docs
            for s in range(0, len(ids), 64)
        ),
    )
    for sequence_id, row in sequences.items():
        assert (
            row.offsets == sorted(offsets_by_sequence[sequence_id]) and row.length <= 64
        )
        assert len(unpack(row.ids)) == (
            row.length if row.length.bit_count() == 1 else 64
        )
    assert len(sequences) <= sum(len(ids) for _, ids in tokenized_docs) / 64 + 15


def test_packing_empty_corpus_returns_no_sequences(spark):
    chunks_df = packing.tokenize_and_split(
        corpus(spark, []), resolve_tokenizer_path(WORDS), 8, end_id=2
    )
    assert packing.assemble_sequences(packing.pack(chunks_df, 8), 8).collect() == []


def counts(spark, rows, tokenizer_file=WORDS):
    docs_df = corpus(
        spark, rows, "doc_id long, text string, source string, lang string"
    )
    return count_tokens(docs_df, resolve_tokenizer_path(tokenizer_file))


def test_counts_tokens_for_edge_case_rows(spark):
    reference_encode = plain(BYTES)
    counts_df = counts(
        spark, [(*row, None, None) for row in make_edge_case_rows()], BYTES
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        (
            (n, len((text or "").encode()), len(reference_encode(text)))
            for n, text in make_edge_case_rows()
        ),
    )


def test_totals_apply_delta_batches_exactly_once(spark, tmp_path):
    def read_totals():
        tokenizer_prefix = substring_index("tokenizer", "_", 1)
        return (
            TokenTotals(spark, str(tmp_path))
            .read()
            .withColumn("tokenizer", tokenizer_prefix)
        )

    totals = TokenTotals(spark, str(tmp_path))
    unchanged_row = (1, "a b", "web", "en")
    pre_update_row = (2, "a", "web", None)
    deleted_row = (3, None, None, "fr")
    assert (
        totals.commit("none", build_insert_delta(counts(spark, [])))
        and read_totals().collect() == []
    )
    assert totals.commit("delete", build_delete_delta(counts(spark, [deleted_row])))
    assert_rows_equal(read_totals(), [(None, "fr", "word", -1, 0, 0)])

    insert_delta = build_insert_delta(
        counts(spark, [unchanged_row, unchanged_row, pre_update_row, deleted_row])
    )
    with patch.object(VersionedTable, "replace", side_effect=OSError), pytest.raises(
        OSError
    ):
        totals.commit("load", insert_delta)
    assert totals.commit("load", insert_delta)
    update_delta = build_update_delta(
        counts(spark, [pre_update_row]), counts(spark, [(2, "a b c", "web", "en")])
    )
    assert totals.commit(
        "edit", update_delta, build_insert_delta(counts(spark, [unchanged_row], BYTES))
    )
    assert not totals.commit("load", insert_delta) and not totals.commit(
        "none", insert_delta
    )
    assert_rows_equal(
        read_totals(), [("web", "en", "word", 3, 11, 7), ("web", "en", "byte", 1, 3, 2)]
    )
