"""Tests for cross-entropy difference scoring against two reference n-gram models."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from pitwall.llm import cross_entropy
from pitwall.llm.cross_entropy import cross_entropy_difference
from pitwall.llm.encoding import resolve_tokenizer_path
from pitwall.llm.frames import settle
from pitwall.llm.queries import BYTE_TOKENIZER, likeness_to_good_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, sample_rows

VOCAB_SIZE = 50_257 + 1


def reference_losses(train_texts, eval_texts, order):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))

    def extract_ngrams(text):
        ids = (
            [None] * (order - 1)
            + tokenizer.encode(text or "", add_special_tokens=False).ids
            + [None]
        )
        return [
            ([tuple(ids[i - n : i]) for n in range(order)], ids[i])
            for i in range(order - 1, len(ids))
        ]

    next_token_counts = defaultdict(Counter)
    for contexts, token in (
        ngram for text in train_texts for ngram in extract_ngrams(text)
    ):
        for context in contexts:
            next_token_counts[context][token] += 1
    totals = {context: counts.total() for context, counts in next_token_counts.items()}

    def compute_loss(contexts, token):
        probability = 1 / VOCAB_SIZE
        for context in filter(totals.get, contexts):
            counts = next_token_counts[context]
            probability = (counts[token] + len(counts) * probability) / (
                totals[context] + len(counts)
            )
        return -math.log2(probability)

    return [
        statistics.fmean(compute_loss(*ngram) for ngram in extract_ngrams(text))
        for text in eval_texts
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_reference_models(spark, order):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id, 40)) for doc_id in range(30)
    ]
    target_rows = [(None, None), (1, "never in the corpus"), *rows[-10:]]
    docs_df = make_documents(spark, rows, "block", "score")
    scores_df = cross_entropy_difference(
        docs_df,
        make_documents(spark, target_rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        order,
        2000,
    )
    doc_ids, texts = zip(*rows)
    target_losses, background_losses = (
        reference_losses([text for _, text in corpus], texts, order)
        for corpus in (target_rows, rows)
    )
    losses = zip(map(str, doc_ids), target_losses, background_losses)
    expected = sorted(
        (doc_id, target, background, target - background)
        for doc_id, target, background in losses
    )
    actual = sorted((str(row.doc_id), *row[2:]) for row in scores_df.collect())
    assert actual == [pytest.approx(row) for row in expected]


def test_handles_empty_corpus_or_target(spark):
    empty_df = make_documents(spark, [])
    docs_df = make_documents(spark, [(1, "a b")])
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert cross_entropy_difference(empty_df, docs_df, tokenizer_path).collect() == []
    assert cross_entropy_difference(docs_df, empty_df, tokenizer_path).first()[1:3] == (
        3,
        pytest.approx(math.log2(VOCAB_SIZE)),
    )


def test_ngram_counting_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    map_in_arrow_counts = []

    def settle_spy(df):
        df.explain()
        map_in_arrow_counts.append(capsys.readouterr().out.count("MapInArrow"))
        return settle(df)

    monkeypatch.setattr(cross_entropy, "settle", settle_spy)
    docs_df = make_documents(spark, [(1, "a b")])
    cross_entropy_difference(docs_df, docs_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert max(map_in_arrow_counts) == 1


def test_held_out_high_quality_documents_score_lower_than_low_quality(
    spark, sample_data
):
    quality_labels = dict(sample_rows(sample_data, "labels", "doc_id", "quality"))
    rows = likeness_to_good_documents(spark, sample_data).filter("held_out").collect()
    bad_scores, good_scores = (
        [row.score for row in rows if quality_labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert (
        statistics.fmean(good < bad for good in good_scores for bad in bad_scores)
        > 0.95
    )
