"""Tests for detecting and removing benchmark contamination by exact word n-gram matching."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import decontamination
from pitwall.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from pitwall.llm.definitions import BENCHMARK_CONTAMINATION
from pitwall.llm.queries import benchmark_contamination, read_corpus_table
from pitwall.llm.words import PUNCTUATION_SPLIT_TABLE, split_words
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    run_sql,
    generate_words,
)
from tests.tables import make_dataframe

ITEM_SCHEMA = "item_id long, text string"
LONG_ITEM_WORDS = generate_words(1, 14)
BENCHMARK = [
    (10, " ".join(LONG_ITEM_WORDS)),
    (9, " ".join(LONG_ITEM_WORDS[2:12])),
    (2, "Tiny item"),
    (None, "nameless"),
    (3, None),
    (4, "?"),
]
CONTAMINATION_ROWS = [
    (1, f"🏁 é, {' - '.join(LONG_ITEM_WORDS[1:13]).replace('a', 'A')}. end"),
    (2, " ".join(LONG_ITEM_WORDS[:9])),
    (3, "ends with tiny"),
    (4, "item first; then TINY\nitem and nameless"),
    (5, f"{generate_text(2, 30_000)} tiny item"),
]


def test_sample_data_matches_reference_sql(spark, sample_data):
    tables = {
        name: read_corpus_table(spark, sample_data, name)
        for name in ("documents", "benchmark")
    }
    result = benchmark_contamination(spark, sample_data).toArrow()
    assert_same_rows(result, run_sql(BENCHMARK_CONTAMINATION, **tables))
    assert set(result["contaminated"].to_pylist()) == {False, True}


@pytest.mark.parametrize("max_broadcast_bytes", [1, 2**20])
def test_reports_hits_items_and_spans_regardless_of_broadcast_limit(
    spark, max_broadcast_bytes
):
    docs_df = make_documents(
        spark, CONTAMINATION_ROWS + EDGE_CASE_ROWS, "spans", "N_Hit", "other"
    )
    result_df = find_contamination(
        docs_df,
        make_dataframe(spark, ITEM_SCHEMA, BENCHMARK * 2),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "other",
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
    ]
    rows = result_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        CONTAMINATION_ROWS + EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in rows if row.n_words == 0} == {901, 902, 903, None}
    hits = {
        row.doc_id: (
            row.n_hit,
            row.item_ids,
            [row.text[s.start : s.end] for s in row.spans],
        )
        for row in rows
    }
    assert {doc_id: hit for doc_id, hit in hits.items() if any(hit)} == {
        1: (12, ["10", "9"], [CONTAMINATION_ROWS[0][1][5:-5]]),
        4: (3, ["2"], ["TINY\nitem", "nameless"]),
        5: (2, ["2"], ["tiny item"]),
    }


def test_removes_spans_or_documents_and_preserves_other_columns(spark):
    docs_df = make_documents(
        spark, CONTAMINATION_ROWS[:4] + EDGE_CASE_ROWS, "spans", "row"
    )
    benchmark_df = make_dataframe(spark, ITEM_SCHEMA, BENCHMARK)
    clean_rows = [
        (*row, "spans", "row") for row in CONTAMINATION_ROWS[1:3] + EDGE_CASE_ROWS
    ]
    redacted_rows = [
        (1, "🏁 é, . end", "spans", "row"),
        (4, "item first; then  and ", "spans", "row"),
    ]
    assert Counter(drop_contaminated(docs_df, benchmark_df).collect()) == Counter(
        clean_rows
    )
    assert Counter(
        remove_contaminated_spans(docs_df, benchmark_df).collect()
    ) == Counter(clean_rows + redacted_rows)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, size: np.zeros_like(hashes[size - 1 :]),
    )
    index = decontamination._build_benchmark_index(
        pa.table({"item_id": ["a", "b"], "text": ["x y", "y z"]}), 2
    )
    doc_words = split_words(pa.array(["q y z q"]), PUNCTUATION_SPLIT_TABLE)
    assert list(decontamination._BenchmarkIndex(index).occurrences(doc_words)) == [
        (0, 1, 2, {"b"})
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_dataframe(spark, ITEM_SCHEMA, BENCHMARK)
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_documents(spark, CONTAMINATION_ROWS),
        make_dataframe(spark, ITEM_SCHEMA, []),
    ).count() == len(CONTAMINATION_ROWS)
