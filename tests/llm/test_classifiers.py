import random
import string

import numpy as np
import pytest

from portcullis.llm import language, toxicity
from portcullis.llm.byte_cnn import ByteCnn
from tests.llm.support import SYLLABLES, corpus, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

# Synthetic placeholders for toxic terms.
TOXIC_WORDS = ["grubwort", "snivelpox", "blathergump"]


def create_labelled_df(spark, rows):
    return corpus(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [(generate_text(n, 40, lang), lang) for lang in SYLLABLES for n in range(20)]
    rows += [(None, "x"), ("1", "y"), ("a", None)]
    return language.train_language_model(create_labelled_df(spark, rows))


def test_gradients_match_finite_differences():
    network = ByteCnn(classes=3, widths=(1, 3), filters=4)
    rng = np.random.default_rng(1)
    network.kernels = [kernel.astype(float) for kernel in network.kernels]
    network.weights, network.biases = network.weights.astype(
        float
    ), network.biases.astype(float)
    windows = rng.integers(6, size=(9, 5))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        loss_before = compute_loss()
        delta = 1e-7 * rng.standard_normal(parameter.shape)
        parameter += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_identifies_language_of_unseen_texts_using_all_windows(spark, language_model):
    rows = [
        (generate_text(n, 3 + n % 30, lang), lang)
        for lang in SYLLABLES
        for n in range(100, 140)
    ]
    rows += [
        (f"{generate_text(1, 9_000, 'aa')} {generate_text(2, 30_000, 'bb')}", "bb"),
        rows[0],
    ]
    rows += [(None, "und"), ("", "und"), ("12 + 3 😀", "und")]
    predictions = language.identify_language(
        create_labelled_df(spark, rows), language_model
    ).collect()
    assert_rows_equal(((row.text, row.lang_pred) for row in predictions), rows)
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1
        for row in predictions
    )


def test_language_filter_drops_mixed_and_undetermined_texts(spark, language_model):
    mixed_text = " ".join(generate_text(5, 300, lang) for lang in SYLLABLES)
    clean_rows = [(generate_text(7, 50), None)] * 2
    docs_df = create_labelled_df(
        spark, [*clean_rows, (mixed_text, "aa"), ("404", "aa"), (None, "aa")]
    )
    filtered_df = language.filter_by_language_score(docs_df, language_model, 0.6)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        filtered_df.drop("notes"), create_labelled_df(spark, clean_rows).drop("notes")
    )


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(spark):
    rows = [(generate_text(n, 30), "aa") for n in range(200)] + [
        (generate_text(0, 3_000, "bb"), "bb")
    ]
    sample = language._sample_training_windows(create_labelled_df(spark, rows), 32, 40)
    assert all(
        20 <= sum(row.lang == lang for row in sample) <= 40 for lang in ("aa", "bb")
    )
    assert (
        language._sample_training_windows(
            create_labelled_df(spark, rows[::-1] * 2), 32, 40
        )
        == sample
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = language.train_language_model(create_labelled_df(spark, []))
    docs_df = create_labelled_df(spark, [("word", None), ("1", None)])
    assert_rows_equal(
        language.identify_language(docs_df, model)["lang_pred", "score"],
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(
        language.filter_by_language_score(docs_df, model).select("text"), [("word",)]
    )


def generate_comment(seed, is_toxic):
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 80).split()
    for _ in range(2 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs_df = corpus(
        spark,
        [(n, generate_comment(n, n % 5 == 0)) for n in range(400)]
        + make_edge_case_rows(),
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (901, 0),
        (902, None),
        (None, 1),
    ]
    training_df = toxicity.labelled_texts(
        docs_df, corpus(spark, labels, "doc_id long, toxic int")
    )
    return toxicity.train_toxicity_model(training_df, rows_per_class=200)


def test_classifies_held_out_comments(spark, toxicity_model):
    rows = [(n % 2, generate_comment(n, n % 2)) for n in range(1_000, 1_100)]
    text_with_toxic_suffix = generate_text(1, 70_000) + " GRUBWORTS snivelpoxy" * 600
    rows += [
        (1, text_with_toxic_suffix),
        *((0, text) for _, text in make_edge_case_rows()),
    ]
    scored_rows = toxicity.score_toxicity(corpus(spark, rows), toxicity_model).collect()
    assert_rows_equal(((int(row.score >= 0.7), row.text) for row in scored_rows), rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)


@pytest.mark.parametrize("offset", [0, 5_080, 2**18 - 40, 400_000])
def test_detects_toxic_passage_at_any_offset_in_long_text(toxicity_model, offset):
    clean_text = generate_text(1, 80_000)[:400_000]
    passage = " ".join(
        f"{word} {generate_text(n, 4)}" for n, word in enumerate(TOXIC_WORDS * 2)
    )
    toxic_text = f"{clean_text[:offset]} {passage} {clean_text[offset:]}"
    assert list(
        toxicity_model.scores([clean_text.encode(), toxic_text.encode()]) >= 0.7
    ) == [False, True]


@pytest.mark.parametrize("chars", [1_023, 2_046, 2_047, 2_100, 5_000])
def test_windowed_and_chunked_ngram_scores_match_brute_force(monkeypatch, chars):
    monkeypatch.setattr(toxicity, "_CHARS_AT_ONCE", 2_048)
    text = generate_text(1, 2_000)[:chars]
    weights = np.random.default_rng(0).standard_normal(2**20)
    codes = [*map(ord, f" {text} ")]
    multiplier = int(toxicity._MULTIPLIER)
    hashes = [
        (a * multiplier ^ b) * multiplier % 2**32 >> 12
        for a, b in zip(codes, codes[1:])
    ]

    def score_window(start, length):
        indices, counts = np.unique(hashes[start : start + length], return_counts=True)
        return weights[indices] @ np.tanh(counts * 600 / (length + 600))

    ngrams = toxicity._HashedNgrams(text.encode(), [2])
    indices, strengths = ngrams.strengths()
    assert weights[indices] @ strengths == pytest.approx(
        score_window(0, len(codes)), abs=1e-4
    )
    max_score = max(
        score_window(start, 1_024) for start in range(0, len(hashes) - 512, 512)
    )
    assert ngrams.highest_window(weights) == pytest.approx(max_score, abs=1e-4)


def test_heavily_duplicated_training_rows_do_not_change_model(spark):
    rows = [(generate_comment(n, n % 5 == 0), int(n % 5 == 0)) for n in range(400)]
    duplicated_rows = [
        (generate_text(1, 400, "bb"), 0),
        (f"{generate_text(2, 400, 'cc')} {TOXIC_WORDS[0]}", 1),
    ]
    baseline_model, skewed_model = (
        toxicity.train_toxicity_model(
            corpus(spark, rows + duplicated_rows * n, "text string, toxic int")
        )
        for n in (1, len(rows))
    )
    held_out = [generate_comment(n, n % 2).encode() for n in range(1_000, 1_100)]
    assert list(skewed_model.scores(held_out) >= 0.7) == [False, True] * 50
    assert list(skewed_model.scores(held_out)) == list(baseline_model.scores(held_out))


def test_training_covers_all_labelled_texts_and_ngrams(spark):
    rng = random.Random(0)
    # Random words share almost no n-grams, so the model must learn each one independently.
    words = ["".join(rng.choices(string.ascii_lowercase, k=40)) for _ in range(450)]
    rows = [(word, int(n < 50)) for n, word in enumerate(words)]
    model = toxicity.train_toxicity_model(
        corpus(spark, rows, "text string, toxic int"), rows_per_class=150
    )
    assert list(model.scores([word.encode() for word in words]) >= 0.7) == [
        label for _, label in rows
    ]
    for word in words:
        hashes, scaled_values = model.features.scaled(word.encode())
        assert (scaled_values * model.weights[hashes] != 0).mean() > 0.99


def test_feature_ratios_are_log_ratios_of_smoothed_class_means(spark):
    rows = [
        ("aaa", 1),
        ("ab", 1),
        ("b", 0),
        ("b", 0),
        ("ab", 0),
        (None, 0),
        ("a", None),
        ("a", 7),
    ]
    model = toxicity.train_toxicity_model(
        corpus(spark, rows, "text string, toxic int"), orders=[1]
    )
    tanh_1, tanh_3 = np.tanh([1, 3])
    toxic_means, clean_means = (
        np.array([[tanh_1 / 2, (tanh_1 + tanh_3) / 2], [2 * tanh_1 / 3, tanh_1 / 3]])
        + 0.5
    )
    log_ratio_b, log_ratio_a = np.log(toxic_means / clean_means)
    ratios = np.sort(model.features.ratios)
    assert ratios[[0, 1, -1]] == pytest.approx([log_ratio_b, 0, log_ratio_a], abs=0.01)
    assert np.abs(ratios[1:-1]).max() <= 0.01 and np.count_nonzero(ratios) <= 3


def test_conflicting_labels_resolve_to_toxic(spark):
    labels_df = corpus(
        spark, [(1, 0), (1, 1), (1, None), (2, None)], "doc_id long, toxic int"
    )
    assert_rows_equal(
        toxicity.labelled_texts(corpus(spark, [(1, "a"), (2, "b")]), labels_df),
        [("a", 1)],
    )


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([("a", 0), ("b", 0)], 0.25)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, rows, score):
    model = toxicity.train_toxicity_model(corpus(spark, rows, "text string, toxic int"))
    assert_rows_equal(
        toxicity.score_toxicity(corpus(spark, [(1, "a")]), model)[["score"]], [(score,)]
    )
    assert toxicity.score_toxicity(corpus(spark, []), model).collect() == []
