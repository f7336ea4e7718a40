"""Tests that near-duplicate groups match the connected components of all pairs meeting the Jaccard threshold."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pitwall.llm import linking, near_dedup
from pitwall.llm.minhash import SimilarityConfig, hamming_distances
from pitwall.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from pitwall.llm.queries import near_duplicate_groups
from pitwall.llm.words import mix64
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    sample_rows,
    generate_words,
)


def reference_duplicate_groups(rows):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = (
            {b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    components = {doc_id: doc_id for doc_id in shingles}
    for (small_id, small_set), (large_id, large_set) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            small_set
            and 4 * len(small_set) >= 3 * len(large_set)
            and 7 * len(small_set & large_set) >= 3 * (len(small_set) + len(large_set))
        ):
            min_root, max_root = sorted((components[small_id], components[large_id]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    )


def replace_random_words(base_words, seed, count):
    words, rng = list(base_words), random.Random(seed)
    for i in rng.sample(range(len(base_words)), count):
        words[i] = f"new{rng.randint(0, 1)}"
    return " ".join(words)


def test_odd_sketch_distance_separates_threshold_pairs_from_dissimilar_pairs():
    config = SimilarityConfig()

    def compare_signatures(intersection_size):
        hash_pools = [mix64(np.arange(400) + 1000 * seed) for seed in range(200)]
        offset = (400 - intersection_size) // 2
        (left_bands, left_sketches), (right_bands, right_sketches) = (
            config.signatures([pool[subset] for pool in hash_pools])
            for subset in (slice(offset, None), slice(400 - offset))
        )
        return hamming_distances(left_sketches, right_sketches), (
            left_bands == right_bands
        ).any(axis=1)

    threshold_distances, shares_band = compare_signatures(300)
    assert threshold_distances.mean() == pytest.approx(config.usual_distance, rel=0.02)
    assert shares_band.all()
    assert (
        threshold_distances.max()
        <= config.max_distance
        < compare_signatures(200)[0].min()
    )
    assert not compare_signatures(400)[0].any()


def test_groups_threshold_pairs_transitive_matches_and_short_texts(spark):
    base_words = generate_words(1, 104)
    chain_words = generate_words(2, 400)
    texts = [
        " ".join(base_words),
        " ".join(base_words[:79]),
        " ".join(base_words[26:]),
        "Two words",
        "two\tWORDS",
        "two",
        "",
        "",
        None,
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    rows = list(zip(random.Random(1).sample(range(-20, 80), len(texts)), texts))
    assert sorted(
        find_near_duplicates(make_documents(spark, rows)).collect()
    ) == reference_duplicate_groups(rows)


def test_skewed_lsh_buckets_preserve_connected_components(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(near_dedup, "_MERGED_FROM_PART", 4)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 100)
    base_words = generate_words(3, 70)
    shared_prefix = generate_text(4, 60)
    texts = [
        replace_random_words(base_words, seed, 2 + seed % 3) for seed in range(150)
    ] + [generate_text(5, 30)] * 100
    texts += [
        f"{shared_prefix} {generate_text(100 + seed, 5 + seed % 30)}"
        for seed in range(90)
    ]
    rows = list(enumerate(texts))
    assert sorted(
        find_near_duplicates(make_documents(spark, rows), block_bytes=8000).collect()
    ) == reference_duplicate_groups(rows)


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    duplicates = [(None, EDGE_CASE_ROWS[6][1]), (990, f"{EDGE_CASE_ROWS[4][1]} more")]
    result = drop_near_duplicates(
        make_documents(
            spark, EDGE_CASE_ROWS + duplicates, "key", "document_key", "kept"
        )
    ).collect()
    assert Counter(result) == Counter(
        (*row, "key", "document_key", "kept") for row in set(EDGE_CASE_ROWS)
    )


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    rows = [(None, "a"), (5, "a"), (5, "a"), (5, "b"), (3, "b"), (None, "c")]
    expected = [
        (None, 1, 5, False),
        (5, 1, 5, True),
        (5, 1, 5, True),
        (5, 1, 3, False),
        (3, 1, 3, True),
    ]
    result = find_near_duplicates(make_documents(spark, rows)).collect()
    assert Counter(result) == Counter([*expected, (None, 1, None, True)])


def test_sample_data_matches_reference(spark, sample_data):
    expected = reference_duplicate_groups(
        sample_rows(sample_data, "documents", "doc_id", "text")
    )
    assert sorted(near_duplicate_groups(spark, sample_data).collect()) == expected


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
