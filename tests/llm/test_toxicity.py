"""Tests for sentence-level toxicity scores learned from document labels. "xqzyk" is a synthetic toxic word."""

import math
import zlib

import pytest

from pitwall.llm.queries import toxicity_scores
from pitwall.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, sample_rows
from tests.tables import make_dataframe

LABEL_SCHEMA = "doc_id long, toxic int"


def text(seed, toxic_word=""):
    return f"{generate_text(seed, 8)}. {generate_text(seed + 1000, 4)} {toxic_word} {generate_text(seed + 2000, 3)}!\n{generate_text(seed + 3000, 9)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text(doc_id, f"xqzyk{doc_id}" if doc_id % 5 == 0 else ""))
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (5, 0),
        (901, 1),
        (902, 1),
        (905, 0),
        (907, 0),
        (12345, 1),
    ]
    return fit_toxicity_model(
        make_documents(spark, rows + EDGE_CASE_ROWS, "label"),
        make_dataframe(spark, LABEL_SCHEMA, labels + edge_case_labels),
    )


def test_locates_toxic_sentence_even_at_end_of_long_text(spark, model):
    rows = [
        (1, "Wé 🏁 ba. Kori XQZYKish tu? Mel san."),
        (2, f"{EDGE_CASE_ROWS[4][1]}\nba xqzyks"),
        (3, text(777)),
    ]
    scored_rows = score_toxicity(make_documents(spark, rows), model).collect()
    assert [
        [row.text[start:end] for start, end, _ in row.offending] for row in scored_rows
    ] == [
        ["Kori XQZYKish tu"],
        ["ba xqzyks"],
        [],
    ]
    assert [(row.score >= 0.3, row.n_sentences) for row in scored_rows] == [
        (True, 3),
        (True, 401),
        (False, 3),
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["ba xqzy ko.", "ri tu.", "xqzy mel."]
    *sentence_rows, document_row = score_toxicity(
        make_documents(spark, enumerate([*sentences, " ".join(sentences)])), model
    ).collect()
    assert document_row.score == pytest.approx(
        1 - math.prod(1 - row.score for row in sentence_rows)
    )


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored_rows = score_toxicity(
        make_documents(spark, EDGE_CASE_ROWS, "score", "other"), model
    ).collect()
    assert [(row.doc_id, row.text, row.other) for row in scored_rows] == [
        (*row, "other") for row in EDGE_CASE_ROWS
    ]
    assert all(
        0 <= row.score < 0.3 and (row.score == 0) == (row.n_sentences == 0)
        for row in scored_rows
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    assert score_toxicity(make_documents(spark, [(1, None)]), model).first().score == 0


@pytest.mark.parametrize("labels", [[], [(907, 0)], [(901, 1), (902, 1)], [(907, 1)]])
def test_handles_empty_or_single_class_labels(spark, labels):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    model = fit_toxicity_model(docs_df, make_dataframe(spark, LABEL_SCHEMA, labels))
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert all(0 <= score <= (1 if labels == [(907, 1)] else 0) for score in scores)


def test_held_out_f1_score_on_sample_data(spark, sample_data):
    labels = dict(sample_rows(sample_data, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        > 0.75
    )
