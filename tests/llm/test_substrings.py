import random

import pytest

from portcullis.llm import segments
from portcullis.llm.substrings import drop_repeats, find_repeats
from tests.llm import brute_force
from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal


def assert_matches_brute_force(spark, rows, length, **options):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    expected = dict(
        zip(
            distinct_rows,
            brute_force.find_repeated_spans((t for _, t in distinct_rows), length),
        )
    )
    actual = find_repeats(corpus(spark, rows), length=length, **options).collect()
    assert_rows_equal(
        (
            (row.doc_id, tuple(map(tuple, row.spans)), row.kept, row.start)
            for row in actual
        ),
        ((row[0], tuple(expected[row][0]), expected[row][1], "extra") for row in rows),
    )


@pytest.fixture
def tiny_batches(spark, monkeypatch):
    """Force many buckets, high-frequency anchors, and equal-rank runs that span Arrow batches."""
    monkeypatch.setattr(segments, "_BUCKET_SEGMENTS", 8)
    monkeypatch.setattr(segments, "_CROWD", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    base_text = generate_text("base", 400)
    long_text = generate_text("long", 70_000)
    rows = [
        (5, base_text),
        (3, f"<{base_text[500:600]}>"),
        (4, f"<{base_text[700:799]}>"),
        (6, base_text),
        (
            7,
            f"{base_text[:900]}#{base_text[901:1001]}#{base_text[1002:1101]}#{base_text[1102:]}",
        ),
        (8, base_text[:100] + base_text[300:400]),
        (9, "z" * 300),
        (10, "äb" * 34),
        (11, "q" * 100),
        (12, "q" * 60),
        (13, "q" * 60),
        (14, long_text[2**15 - 80 : 2**15 + 80] + long_text[-100:]),
        *(
            (
                20 + n,
                f"{generate_text(n, 5)} {base_text[1500:1640]} {generate_text(-n, 5)}",
            )
            for n in range(40)
        ),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows(), 100)


@pytest.mark.parametrize(
    "settings", [{"seed_bytes": 3}, {"seed_bytes": 1, "segment_windows": ()}]
)
def test_random_texts_match_brute_force_with_and_without_segment_reduction(
    spark, tiny_batches, settings
):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices("aab", k=rng.randrange(70)))) for n in range(40)]
    assert_matches_brute_force(spark, rows, 13, **settings)


def test_drop_repeats_respects_utf8_boundaries_and_removes_fully_duplicated_rows(spark):
    shared = "0123456789"
    docs_df = corpus(
        spark, [(1, f"{shared}ä"), (2, f"x{shared}öy"), (3, shared), (4, None), (5, "")]
    )
    deduped_df = drop_repeats(docs_df, length=10, segment_windows=(4,))
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, f"{shared}ä"), (2, "xy"), (4, None), (5, "")],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert find_repeats(corpus(spark, [])).collect() == []
