"""Benchmark decontamination: find and remove passages from test items in training documents.

The hashes of all benchmark word windows are broadcast, and each task scans its documents with a sliding window,
so the corpus is never shuffled. Every hash match is verified against the benchmark words to rule out collisions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from pitwall.llm.batches import distinct, concat_ranges
from pitwall.llm.frames import with_arrow_columns, repartition_small_input, settle
from pitwall.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    HashSet,
    Words,
    split_words,
    window_hashes,
)

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 32 * 2**20

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row with the spans of its text that match an item in ``benchmark`` (``item_id``, ``text``).

    Text is split on ASCII punctuation and whitespace, with A to Z lowercased. A window is ``window_words`` consecutive
    words of an item, or the entire item if it is shorter. Each word in any occurrence of a window counts as a hit.
    Adds ``n_words``, ``n_hit``, the sorted distinct ``item_ids`` as strings, and the ``spans`` of matched words,
    whose ``start`` and ``end`` are zero-based code point offsets.

    A benchmark larger than ``max_broadcast_bytes`` is broadcast in parts, with one pass over the corpus per part.

    Null and empty texts have no words. Each row is scanned in full and independently, regardless of its id. Items
    with a null id still produce hits but are omitted from ``item_ids``.
    """
    df = repartition_small_input(docs)
    prev_cols = [array().cast("array<string>"), array().cast(_SPANS_TYPE)]
    for part_index, items in enumerate(_parts(benchmark, max_broadcast_bytes)):
        if part_index:
            df, prev_cols = settle(df), ["item_ids", "spans"]
        index = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(items, window_words)
        )
        df = with_arrow_columns(
            df, _make_scanner(index), _CONTAMINATION_SCHEMA, ["text", *prev_cols]
        )
    return df


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs`` in which :func:`find_contamination` finds no match, unchanged."""
    return (
        _with_contamination(docs, benchmark, options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each text, keeping all rows. Null texts stay null."""
    spans = col("spans")
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length("text")))

    def slice_text(start: Column, end: Column) -> Column:
        return substring("text", (start + 1).cast("int"), (end - start).cast("int"))

    clean_text = when(
        col("n_hit") > 0, array_join(zip_with(starts, ends, slice_text), "")
    ).otherwise(col("text"))
    annotated_df = _with_contamination(docs, benchmark, options)
    return annotated_df.select(
        col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, options: dict[str, int]
) -> DataFrame:
    return find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **options
    )


def _parts(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more parts, split by hash range.

    Each part's size is checked before it is collected. Only a single-item part may exceed ``max_bytes``.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    item_hash = xxhash64("item_id", "text")
    pending_ranges = [(-(2**63), 2**63 - 1)]
    while pending_ranges:
        part = items.filter(item_hash.between(*pending_ranges.pop()))
        total_bytes, low, high = part.agg(
            F.sum(item_bytes), F.min(item_hash), F.max(item_hash)
        ).first()
        if low == high or total_bytes <= max_bytes:
            yield part.toArrow()
        else:
            middle = (low + high) // 2
            pending_ranges += [(low, middle), (middle + 1, high)]


def _build_benchmark_index(items: pa.Table, window_words: int) -> dict:
    """Build an index of the items' words and, per window size, the sorted hashes with their starting word offsets."""
    words = split_words(items["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
    word_hashes = words.hashes()
    word_counts = np.diff(words.first)
    window_sizes = np.minimum(word_counts, window_words)
    windows = {}
    for size in distinct(window_sizes[window_sizes > 0]).tolist():
        starts = concat_ranges(
            words.first[:-1][window_sizes == size],
            word_counts[window_sizes == size] - size + 1,
        )
        hashes = window_hashes(word_hashes, size)[starts]
        order = np.argsort(hashes)
        windows[size] = hashes[order], starts[order]
    return {
        "words": vars(words),
        "windows": windows,
        "item_ids": items["item_id"].to_pylist(),
    }


class _BenchmarkIndex:
    """Wraps a broadcast benchmark index with hash sets for window lookups."""

    def __init__(self, index: dict):
        self._words = Words(**index["words"])
        self._windows = index["windows"]
        self._item_ids = index["item_ids"]
        self._sets = {
            size: HashSet(hashes) for size, (hashes, _) in self._windows.items()
        }

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield the text index, starting word offset, window size and item ids of each verified match."""
        word_hashes = words.hashes()
        find_item_ids = cache(self._items_of)
        for size, hash_set in self._sets.items():
            starts, positions = hash_set.find(window_hashes(word_hashes, size))
            for text_index, start, position in zip(
                words.text_of(starts).tolist(), starts.tolist(), positions.tolist()
            ):
                if start + size <= words.first[text_index + 1]:
                    if item_ids := find_item_ids(
                        words.phrase(start, size), size, position
                    ):
                        yield text_index, start, size, item_ids

    def _items_of(self, phrase: bytes, size: int, place: int) -> frozenset:
        hashes, starts = self._windows[size]
        candidate_starts = starts[
            place : np.searchsorted(hashes, hashes[place], side="right")
        ]
        matched_starts = [
            start
            for start in candidate_starts
            if self._words.phrase(start, size) == phrase
        ]
        return frozenset(
            self._item_ids[item_index]
            for item_index in self._words.text_of(matched_starts)
        )


def _make_scanner(index: Broadcast) -> Callable:
    index_cache = []

    def scan(texts: pa.Array, prev_item_ids: pa.Array, prev_spans: pa.Array) -> tuple:
        if not index_cache:
            index_cache.append(_BenchmarkIndex(index.value))
        words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        is_hit = np.zeros(len(words.starts), bool)
        matches_by_text = defaultdict(set)
        for text_index, start, size, matched_ids in index_cache[0].occurrences(words):
            is_hit[start : start + size] = True
            matches_by_text[text_index].add(matched_ids)
        item_ids = prev_item_ids.to_pylist()
        spans = prev_spans.to_pylist()
        for text_index, id_sets in matches_by_text.items():
            item_ids[text_index] = sorted(
                set(item_ids[text_index]).union(*id_sets) - {None}
            )
            spans[text_index] = _merge_spans(
                words, text_index, is_hit, spans[text_index]
            )
        return (
            np.diff(words.first),
            [sum(span["n_words"] for span in row) for row in spans],
            item_ids,
            spans,
        )

    return scan


def _merge_spans(
    words: Words, text: int, is_hit: np.ndarray, prev_spans: list[dict]
) -> list[dict]:
    offset = words.first[text]
    hit_mask = is_hit[offset : words.first[text + 1]]
    for span in prev_spans:
        hit_mask[span["first_word"] : span["first_word"] + span["n_words"]] = True
    begins, stops = (
        np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    return [
        {"start": start, "end": end, "first_word": begin, "n_words": stop - begin}
        for (start, end), begin, stop in zip(
            words.spans(text, offset + begins, offset + stops - 1), begins, stops
        )
    ]
