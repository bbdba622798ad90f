import random

import numpy as np
import pytest

from portcullis.llm import gray_index
from portcullis.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import brute_force
from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text("base", 700)
    near_duplicates = [
        (n, f"{base_text} {generate_text(n, n % 9)}") for n in range(10, 50)
    ]
    duplicates = [
        (n, generate_text("copy", 30).upper() if n % 2 else generate_text("copy", 30))
        for n in range(50, 90)
    ]
    return [
        (1, "two\twords"),
        (2, "TWO words"),
        (3, "a b c d"),
        *near_duplicates,
        *duplicates,
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    component_ids = {}
    for component in brute_force.find_hamming_components(fingerprints, 2):
        doc_ids = [
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in component and row[0] is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [
        (doc_id, fp, component_ids[fp]) for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force_pairwise_comparison(spark, rows, expected):
    groups = find_near_duplicate_groups(corpus(spark, rows), block_size=3).collect()
    assert_rows_equal(
        ((g.doc_id, g.fingerprint % 2**64, g.component_id) for g in groups), expected
    )
    assert len({fp for _, fp, component_id in expected if component_id == 10}) > 3


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(
    spark, rows, expected
):
    docs_df = corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    component_ids = {fp: component_id for _, fp, component_id in expected}
    components = brute_force.find_hamming_components(component_ids, 2)
    assert_rows_equal(
        deduped_df.select("doc_id", "row"),
        [(component_ids[min(c)], "extra") for c in components],
    )


@pytest.mark.parametrize(("max_distance", "block_size"), [(2, 2), (3, 70)])
def test_spanning_edges_preserve_connected_components(spark, max_distance, block_size):
    rng = random.Random(1)
    fingerprints = [0, 2**63, 2**64 - 1, 2**63 - 1]
    for _ in range(700):
        base_fp = (
            rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        )
        fingerprints.append(
            base_fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    signed_fingerprints = np.uint64(fingerprints).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in [*signed_fingerprints, None]], "fingerprint long"
    )
    edges = gray_index.find_spanning_edges(fingerprints_df, max_distance, block_size)
    edges = set(map(frozenset, edges.collect()))
    actual = brute_force.components(signed_fingerprints, lambda a, b: {a, b} in edges)
    assert actual == brute_force.find_hamming_components(
        signed_fingerprints, max_distance
    )


def test_root_to_leaf_masks_cover_each_bit_exactly_once():
    fingerprints = np.sort(
        np.random.default_rng(0).integers(2**20, size=37, dtype=np.uint64)
    )
    levels = gray_index._build_block_tree(fingerprints)
    for leaf in range(len(fingerprints)):
        path_masks = [
            int(masks[leaf // 4**height])
            for height, (masks, _) in enumerate(reversed(levels))
        ]
        assert (
            sum(path_masks) == 2**64 - 1
            and sum(mask.bit_count() for mask in path_masks) == 64
        )


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).collect() == []
