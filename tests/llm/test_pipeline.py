"""Tests that each pipeline stage takes effect and leaves clean documents unchanged."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from pitwall.workspace import save
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text
from tests.tables import make_dataframe

LEAKED_TEXT = generate_text(50, 12)
CLEAN_ROWS = [
    (doc_id, f"{generate_text(doc_id, 60)}\n{generate_text(100 + doc_id, 9)}")
    for doc_id in range(20)
]
DIRTY_ROWS = [
    (20, CLEAN_ROWS[0][1]),
    (21, f"{generate_text(21, 40)}\n{generate_text(101, 9)}!"),
    (22, f"{generate_text(2, 60)} {generate_text(102, 9)} reworded"),
    (23, f"{generate_text(23, 40)} {LEAKED_TEXT}"),
]


@pytest.fixture
def data(spark, tmp_path):
    make_dataframe(
        spark, "item_id long, text string", [(1, LEAKED_TEXT)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def make_corpus(spark, rows):
    lang = when(col("doc_id") < 900, "xx")
    docs_df = make_documents(spark, rows, "source", "score", "kept")
    return docs_df.withColumns({"lang": lang, "n_chars": length("text").cast("long")})


def test_each_stage_removes_expected_documents(spark, data):
    docs_df = input_df = make_corpus(spark, CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    removed_by_stage = {}
    for name, stage in filter_stages:
        previous_df, docs_df = docs_df, save(
            stage(spark, docs_df, data), f"{data}/{name}"
        )
        assert docs_df.dtypes == input_df.dtypes
        removed_by_stage[name] = Counter(
            row.doc_id for row in previous_df.collect()
        ) - Counter(row.doc_id for row in docs_df.collect())
    assert removed_by_stage == {
        "language_id": Counter([901, 902, 903, 904, None]),
        "line_dedup": Counter([20]),
        "near_dedup": Counter([22, 907]),
        "decontamination": Counter([23]),
    }
    retained_rows = docs_df.collect()
    assert {*CLEAN_ROWS, (21, generate_text(21, 40))} <= {
        row[:2] for row in retained_rows
    }
    assert all(row.n_chars == len(row.text) for row in retained_rows)
    assert Counter(
        row.doc_id
        for row in pack_stage(spark, docs_df, data).filter("start = 0").collect()
    ) == Counter(row.doc_id for row in retained_rows)


@pytest.mark.parametrize(
    "rows", [[], CLEAN_ROWS + DIRTY_ROWS[:1]], ids=["empty", "small"]
)
def test_pipeline_runs_end_to_end(spark, data, rows):
    make_corpus(spark, rows).write.parquet(f"{data}/documents.parquet")
    assert {row.doc_id for row in corpus_pipeline.run(spark, data).collect()} == {
        doc_id for doc_id, _ in rows[:20]
    }
