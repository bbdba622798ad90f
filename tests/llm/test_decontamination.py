import random

import pytest

from portcullis.llm.decontamination import drop_contaminated, find_contamination
from portcullis.llm.positional_index import PositionalIndex
from tests.llm import brute_force
from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

ITEM_WORDS = [f"w{n}" for n in range(30)]
BENCHMARK_ITEMS = [
    (10, " ".join(ITEM_WORDS)),
    (10, " ".join(ITEM_WORDS)),
    (9, " ".join(ITEM_WORDS[5:18])),
    (2, "Short, ÉCOLE item!"),
    (3, "solo"),
    (4, None),
    (5, "?!"),
    (6, "y" * 200),
    (None, "nameless item"),
]


def benchmark(spark, items):
    return corpus(spark, items, "item_id long, text string")


def test_contamination_matches_brute_force_sliding_window(spark):
    rows = [
        (1, "-".join(ITEM_WORDS).upper()),
        (2, " ".join(ITEM_WORDS[:12])),
        (3, " ".join([*ITEM_WORDS[:13], generate_text(3, 247)])),
        (4, " ".join([generate_text(4, 248), *ITEM_WORDS[-13:]])),
        (5, " ".join([*ITEM_WORDS[:14], "gap", *ITEM_WORDS[14:], *ITEM_WORDS[:13]])),
        (6, "short ÉcOLE_item, short école item"),
        (7, "solo solo nameless item"),
        (8, f"{'Y' * 200} {'y' * 201}"),
        (9, f"{generate_text(9, 50_000)} solo"),
        (9, "solo"),
        (None, "solo"),
        *make_edge_case_rows(),
    ]
    expected = brute_force.compute_contamination(
        (text for _, text in rows), BENCHMARK_ITEMS
    )
    actual = find_contamination(
        corpus(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    assert_rows_equal(
        ((row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in actual),
        (
            (row[0], n_words, n_hit, *item_ids)
            for row, (n_words, n_hit, item_ids) in zip(rows, expected)
        ),
    )
    contaminated_ids = [(row.doc_id,) for row in actual if row.contaminated]
    assert_rows_equal(
        contaminated_ids, [(doc_id,) for doc_id in (1, 3, 5, 6, 7, 8, 9, None)]
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches(spark, slop):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcdefg", k=60) for _ in range(6)]
    phrases = [rng.choices("abcdefgh", k=length) for length in (0, 1, 2, 2, 3, 3, 4, 6)]
    phrases.append(texts[0][7:13])

    def matches_at(text, phrase, start):
        windows = (
            text[max(pos - slop, 0) : pos + slop + 1]
            for pos in range(start, start + len(phrase))
        )
        return [text[start]] == phrase[:1] and all(
            map(list.__contains__, windows, phrase)
        )

    index = PositionalIndex.build(corpus(spark, list(enumerate(map(" ".join, texts)))))
    phrases_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase_id int, terms array<string>"
    )
    assert_rows_equal(
        index.search(phrases_df, slop).join(index.documents(), "doc")[
            "phrase_id", "doc_id", "start"
        ],
        (
            (phrase_id, doc_id, start)
            for phrase_id, phrase in enumerate(phrases)
            for doc_id, text in enumerate(texts)
            for start in range(len(text))
            if matches_at(text, phrase, start)
        ),
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "fine"), (2, None), (3, "twice"), (3, "twice"), (None, "")]
    docs_df = corpus(spark, [*clean_rows, (1, "solo"), (None, "solo")])
    decontaminated_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        decontaminated_df.drop("notes"), corpus(spark, clean_rows).drop("notes")
    )


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(corpus(spark, [(1, "a b")]), benchmark(spark, []))
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "contaminated"),
        [(1, 2, 0, False)],
    )
