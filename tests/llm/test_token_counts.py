"""Tests that chunked token counts match the tokenizer library's counts on the full text."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from pitwall.llm.encoding import resolve_tokenizer_path
from pitwall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, document_token_counts
from pitwall.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, sample_rows

FRAGMENTS = [
    "a",
    "word",
    " ",
    "   ",
    "\n",
    "'",
    "'s",
    "'ll",
    "12",
    "é",
    "e\u0301",
    "中",
    "🏁",
    "<|endoftext|>",
    "|>",
]


def reference_token_counts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_chunk_boundaries_do_not_affect_counts(spark, name):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id * 5))) for doc_id in range(120)
    ]
    counts_df = count_tokens(
        make_documents(spark, rows, "n_tokens", "text_key", "row"),
        resolve_tokenizer_path(name),
        61,
        50,
    )
    assert counts_df.columns == [
        "doc_id",
        "text",
        "text_key",
        "row",
        "n_tokens",
        "n_chunks",
    ]
    expected = zip(rows, reference_token_counts(name, [text for _, text in rows]))
    assert Counter((row[:2], row.n_tokens) for row in counts_df.collect()) == Counter(
        expected
    )


def test_chunk_overlap_grows_until_it_contains_token_boundary(spark):
    base_text = generate_text(1, 2000)
    texts = [base_text, base_text[:5000] + "x" * 300 + base_text[5300:], "y" * 3000]
    counts_df = count_tokens(
        make_documents(spark, enumerate(texts)),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        100,
        64,
    )
    rows = counts_df.orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == reference_token_counts(
        BYTE_TOKENIZER, texts
    )
    assert rows[0].n_chunks > rows[1].n_chunks > rows[2].n_chunks == 1


def test_sample_data_matches_reference(spark, sample_data):
    doc_ids, texts = zip(*sample_rows(sample_data, "documents", "doc_id", "text"))
    counts = reference_token_counts(BYTE_TOKENIZER, texts)
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    rows = document_token_counts(spark, sample_data).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert max(row.n_chunks for row in rows) > 1


def test_handles_empty_input(spark):
    assert (
        count_tokens(
            make_documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )
