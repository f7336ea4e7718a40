"""Tests for the GRU, training data sampling and language identification. Languages "xx" and "yy" are synthetic."""

import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm.gru import (
    PAD,
    Network,
    compute_gradients,
    predict_position_probabilities,
    init_network,
)
from pitwall.llm.language import (
    fit_language_model,
    identify_language,
    filter_known_languages,
)
from pitwall.llm.queries import language_predictions
from pitwall.llm.sampling import sample_texts
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, sample_rows
from tests.tables import make_dataframe

LABELLED_SCHEMA = "text string, lang string"
CYRILLIC_SYLLABLES = ["да", "ро", "ми", "жу", "ле", "на"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(seed, 30), "xx") for seed in range(60)] + [
        (generate_text(seed, 30, CYRILLIC_SYLLABLES), "yy") for seed in range(5)
    ]
    return fit_language_model(
        make_dataframe(
            spark, LABELLED_SCHEMA, [*rows, (None, "zz"), ("123", "zz"), ("abc", None)]
        ),
        steps=80,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*(param.astype(float) for param in init_network(4, 3, rng)))
    windows = rng.integers(97, 101, (9, 5))
    labels = rng.integers(3, size=5)
    windows[6:, 0] = PAD

    def compute_loss():
        return -np.log(
            predict_position_probabilities(network, windows)[:, labels, np.arange(5)][
                windows != PAD
            ]
        ).mean()

    for weights, gradient in zip(network, compute_gradients(network, windows, labels)):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        if weights is network.inputs:
            perturbation[:, PAD :: PAD + 1] = 0
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        weights += perturbation


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = init_network(4, 3, np.random.default_rng(2))
    window = np.array([[97], [98], [99]])
    baseline = predict_position_probabilities(network, window)
    assert predict_position_probabilities(network, np.vstack((window, [[PAD]] * 4)))[
        :3
    ] == pytest.approx(baseline)
    for modified_window in ([[100], [98], [99]], [[97], [98], [100]]):
        assert predict_position_probabilities(network, np.array(modified_window))[
            1
        ] != pytest.approx(baseline[1])


def test_long_text_probabilities_average_over_all_positions(model):
    latin_text = generate_text(1, 1000)
    cyrillic_text = generate_text(2, 6000, CYRILLIC_SYLLABLES)
    latin_fraction = len(latin_text.encode()) / len(
        (latin_text + cyrillic_text).encode()
    )
    assert model.languages == ("xx", "yy")
    assert model.probabilities(pa.array([latin_text + cyrillic_text]))[
        0
    ] == pytest.approx([latin_fraction, 1 - latin_fraction], abs=0.02)


def test_handles_edge_case_rows(spark, model):
    docs_df = make_documents(spark, EDGE_CASE_ROWS, "score", "row")
    rows = identify_language(docs_df, model).collect()
    assert [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"] == [
        (doc_id, 0) for doc_id in (901, 902, 903, 904, None)
    ]
    assert {row.lang_pred for row in rows if row.doc_id in (905, 907)} == {"xx"}
    assert filter_known_languages(docs_df, model).collect() == [
        (*row, "score", "row") for row in EDGE_CASE_ROWS[4:-1]
    ]
    assert identify_language(make_documents(spark, []), model).collect() == []
    assert (
        identify_language(make_documents(spark, [(1, None)]), model).first().lang_pred
        == "und"
    )


def test_filters_out_low_confidence_predictions(spark, model):
    docs_df = make_documents(
        spark,
        [
            (1, generate_text(1, 50)),
            (2, f"{generate_text(1, 50)} {generate_text(2, 30, CYRILLIC_SYLLABLES)}"),
        ],
    )
    assert [
        row.doc_id
        for row in filter_known_languages(docs_df, model, min_score=0.8).collect()
    ] == [1]


def test_predicts_undetermined_without_training_examples(spark):
    model = fit_language_model(make_dataframe(spark, LABELLED_SCHEMA, [("abc", None)]))
    docs_df = make_documents(spark, [(1, "abc"), (2, "1")])
    assert {row.lang_pred for row in identify_language(docs_df, model).collect()} == {
        "und"
    }
    assert filter_known_languages(docs_df, model).collect() == [(1, "abc")]


def test_sample_is_bounded_deterministic_and_includes_rare_labels(spark):
    rows = [(f"common {i}", "a") for i in range(5000)] + [
        ("rare", "b"),
        ("copy", "a"),
    ] * 50
    labelled_df = make_dataframe(spark, "text string, label string", rows)
    sample = sample_texts(labelled_df, 300, 10**6, balanced=True).collect()
    assert Counter(row.label for row in sample) == {"a": 299, "b": 1}
    assert sorted(
        sample_texts(labelled_df.repartition(5), 300, 10**6, balanced=True).collect()
    ) == sorted(sample)
    assert (
        90
        < sum(len(row.text) for row in sample_texts(labelled_df, 300, 100).collect())
        <= 100
    )


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    languages = dict(sample_rows(sample_data, "documents", "doc_id", "lang"))
    rows = language_predictions(spark, sample_data).collect()
    assert len(rows) == len(languages)
    assert (
        statistics.fmean(
            row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
        )
        > 0.98
    )
