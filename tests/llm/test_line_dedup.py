"""Tests that line deduplication by deletion-neighbourhood join matches a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from pitwall.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from pitwall.llm.queries import texts_without_repeated_lines
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, sample_rows


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def reference_line_dedup(rows, max_edits, min_chars):
    seen_by_length, deduped_texts = {}, {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\v\f\r")
            candidate_lengths = (
                range(
                    max(len(stripped) - max_edits, min_chars),
                    len(stripped) + max_edits + 1,
                )
                if len(stripped) >= min_chars
                else []
            )
            is_near_duplicate = any(
                is_within_edit_distance(stripped, candidate, max_edits)
                for length in candidate_lengths
                for candidate in seen_by_length.get(length, ())
            )
            if not stripped or not (
                is_near_duplicate or stripped in seen_by_length.get(len(stripped), ())
            ):
                retained_lines.append(line)
            seen_by_length.setdefault(len(stripped), set()).add(stripped)
        deduped_texts[doc_id] = "\n".join(retained_lines)
    return deduped_texts


def mutate_line(line, rng, max_edits):
    for _ in range(rng.randint(0, max_edits)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "🏁"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_matches_brute_force_reference(spark, edits):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("aabcdé", k=rng.randint(3, 16))) for _ in range(60)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                mutate_line(rng.choice(base_lines), rng, edits + 2) for _ in range(5)
            ),
        )
        for doc_id in range(60)
    ]
    deduped_df = deduplicate_lines(
        make_documents(spark, rows[::-1]), edits, min_fuzzy_chars=6
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == reference_line_dedup(
        rows, edits, 6
    )


def test_shared_deletion_variant_does_not_imply_match(spark):
    base = "the quick brown fox jumps"
    lines = [f"x{base}", f"{base}y", f"{base}z"]
    assert deduplicate_lines(
        make_documents(spark, [(1, "\n".join(lines))])
    ).first().removed_lines == [2]


def test_handles_edge_case_rows_and_skewed_lines(spark, no_broadcasts):
    long_line = generate_text(1, 20_000)
    rows = [
        (1, f"{long_line}\n\n footer\r\n"),
        (2, f"{long_line[:70_000]}#{long_line[70_000:]}\n"),
        (None, "footer\nno id"),
    ]
    rows += [(doc_id, f"footer\n\nown {doc_id}") for doc_id in range(10, 16)]
    expected = [
        rows[0],
        (None, "no id"),
        *((doc_id, f"\nown {doc_id}") for doc_id in range(10, 16)),
        *EDGE_CASE_ROWS,
    ]
    conflicting_columns = ("removed_lines", "document_key", "row")
    result = drop_repeated_lines(
        make_documents(spark, rows + EDGE_CASE_ROWS, *conflicting_columns)
    ).collect()
    assert Counter(result) == Counter((*row, *conflicting_columns) for row in expected)


def test_sample_data_matches_reference(spark, sample_data):
    rows = sample_rows(sample_data, "documents", "doc_id", "text")
    result = texts_without_repeated_lines(spark, sample_data).collect()
    assert {row.doc_id: row.text for row in result} == reference_line_dedup(rows, 1, 20)
    assert {row.doc_id: row.n_lines for row in result} == {
        doc_id: text.count("\n") + 1 for doc_id, text in rows
    }


def test_handles_empty_input(spark):
    assert (
        deduplicate_lines(
            make_documents(spark, [], "n_lines", "removed_lines")
        ).collect()
        == []
    )
