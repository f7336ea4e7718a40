"""Tests for base quality counts and adaptive thresholds per language and source."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pitwall.llm.definitions import BASE_QUALITY_COUNTS
from pitwall.llm.quality import (
    filter_quality,
    evaluate_quality,
    compute_quality_metrics,
    build_quality_sketches,
    compute_thresholds,
)
from pitwall.llm.queries import quality_verdicts, read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    run_sql,
    sample_rows,
)
from tests.tables import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def make_pipe_delimited_text(seed):
    return generate_text(seed, 40).replace(" ", "| ")


@pytest.fixture(scope="module")
def two_styles(spark):
    """Build a corpus where pipe delimiters are typical only of source "tables". Documents 1000 to 1003 are outliers."""
    rows = [
        (seed, generate_text(seed, 40), "xx", [None, "prose"][seed % 2])
        for seed in range(300)
    ]
    rows += [
        (seed, make_pipe_delimited_text(seed), "xx", "tables")
        for seed in range(300, 340)
    ]
    outlier_groups = [
        ("xx", "prose"),
        ("xx", None),
        ("xx", "rare source"),
        (None, "tables"),
    ]
    return make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        rows
        + [
            (seed, make_pipe_delimited_text(seed), *group)
            for seed, group in enumerate(outlier_groups, 1000)
        ],
    )


def test_edge_case_base_counts_match_reference_sql(spark):
    rng, fragments = random.Random(1), ["a ", "a ", "a ", "b\n", "\n", "#🏁\t"]
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "".join(rng.choices(fragments, k=count)) for count in range(100)
    ]
    docs_df = make_documents(
        spark,
        enumerate(texts),
        "lang",
        "source",
        "words",
        "n_words",
        "kept",
        "limits_1",
        "level",
    )
    expected = run_sql(BASE_QUALITY_COUNTS, documents=docs_df.select("doc_id", "text"))
    result = evaluate_quality(docs_df).toArrow()
    assert_same_rows(result.select(expected.schema.names), expected)
    assert all(
        row["words"] == "words" and not (row["kept"] and row["base_failed"])
        for row in result.to_pylist()
    )


def test_uses_per_group_thresholds_with_fallback_for_small_groups(two_styles):
    result = evaluate_quality(
        two_styles.union(two_styles.filter("doc_id IN (1, 1000)"))
    ).collect()
    assert sorted(row.doc_id for row in result if not row.kept) == [
        1000,
        1000,
        1001,
        1002,
        1003,
    ]
    assert {tuple(row.outliers) for row in result} == {(), ("symbols",)}
    assert len(result) == 346


def test_sketches_merge_exactly_and_approximate_quantiles(two_styles):
    metrics_df = compute_quality_metrics(two_styles)
    partial_sketches_df = build_quality_sketches(
        metrics_df.filter("doc_id < 100")
    ).union(build_quality_sketches(metrics_df.filter("doc_id >= 100")))
    merged_thresholds = compute_thresholds(partial_sketches_df, reach=0.0).collect()
    assert Counter(merged_thresholds) == Counter(
        compute_thresholds(build_quality_sketches(metrics_df), reach=0.0).collect()
    )
    mean_word_lengths = [row.word_chars / row.n_words for row in metrics_df.collect()]
    global_limits = next(
        row.limits.word_length for row in merged_thresholds if row.level == 0
    )
    assert list(global_limits) == pytest.approx(
        np.quantile(mean_word_lengths, [0.2, 0.8], method="inverted_cdf"), rel=0.021
    )


def test_filter_leaves_rows_unchanged_and_avoids_python_udfs(two_styles):
    docs_df = two_styles.withColumn("kept", lit("own"))
    filtered_df = filter_quality(
        docs_df,
        compute_thresholds(build_quality_sketches(compute_quality_metrics(two_styles))),
    )
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter("doc_id < 1000").collect()
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "MapInArrow", "NestedLoop", "Cartesian")
    )


def test_sample_data_matches_reference_sql_and_quality_labels(spark, sample_data):
    result = quality_verdicts(spark, sample_data).toArrow()
    expected = run_sql(
        BASE_QUALITY_COUNTS, documents=read_corpus_table(spark, sample_data)
    )
    assert_same_rows(result.select(expected.schema.names), expected)
    quality_labels = dict(sample_rows(sample_data, "labels", "doc_id", "quality"))
    low_quality_kept, high_quality_kept = (
        [
            row["kept"]
            for row in result.to_pylist()
            if quality_labels.get(row["doc_id"]) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(low_quality_kept) < 0.1 and np.mean(high_quality_kept) > 0.95


def test_handles_empty_input(spark):
    assert evaluate_quality(make_dataframe(spark, DOCUMENT_SCHEMA, [])).collect() == []
