"""Corpus-wide exact and fuzzy line deduplication using a deletion-neighbourhood join.

Two lines are within ``k`` edits only if deleting at most ``k`` characters from each can make them equal (Bocek et al.,
"Fast Similarity Search in Large Dictionaries", 2007). Each deletion variant is hashed into a join key, candidate pairs
are verified by edit distance, and the later line is removed. Three optimisations reduce the cost without losing
any matches:

* Exact duplicates are first collapsed into their earliest occurrence, however many there are.
* If a line is split into ``k + 1`` segments, ``k`` edits leave at least one intact. A line that shares no segment
  with another cannot match, so no variants are generated for it.
* Whether two lines match on a variant depends only on their deletion positions. Among lines with the same variant
  and deletion positions, only the earliest is therefore used as a match candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pitwall.llm.frames import (
    with_arrow_columns,
    document_key,
    fingerprint,
    unique_column_name,
    bind_once,
    repartition_small_input,
    settle,
)
from pitwall.llm.words import mix64
from pitwall.operators.joins import broadcast_if_small, splittable

MAX_EDITS = 1
MIN_FUZZY_CHARS = 20

_DELETION_POSITION_BITS = 21
_VARIANTS_PER_BATCH = 2**18
_WHITE_SPACE = " \t\v\f\r"


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_fuzzy_chars: int = MIN_FUZZY_CHARS
) -> DataFrame:
    """Remove lines that match an earlier line from each ``text``, and add ``n_lines`` and ``removed_lines``.

    Lines are split on ``\\n``, numbered from 0, and compared in full after trimming whitespace. Two lines match if
    they are equal, or if both have at least ``min_fuzzy_chars`` characters and their Levenshtein distance is at most
    ``max_edits`` (0 to 3). Lines are ordered by ``doc_id``, then line number; the earlier match may be in the same
    document and may itself be removed. A line of ``n`` characters has about ``n ** max_edits`` variants, so values
    above 1 are only practical for short lines.

    Blank lines are always kept. A null text stays null and has no lines; a text with all lines removed becomes empty.
    Null ids sort last. Rows with the same id and text are treated as one document and get the same result; different
    texts with the same id are ordered by hash.
    """
    if not 0 <= max_edits <= 63 // _DELETION_POSITION_BITS:
        raise ValueError("max_edits must lie between 0 and 3")
    keyed_docs = docs.select("doc_id", "text", document_key().alias("key"))
    lines = settle(
        _explode_lines(repartition_small_input(keyed_docs), max_edits, min_fuzzy_chars)
    )
    distinct_lines = lines.groupBy("line_key").agg(
        F.min(struct("place", "pieces")).alias("first"), F.count("*").alias("n")
    )
    distinct_lines = settle(distinct_lines.select("line_key", "first.*", "n"))

    duplicate_keys = distinct_lines.filter("n > 1").select(
        "line_key", col("place").alias("first")
    )
    removals = (
        lines.join(duplicate_keys, "line_key").filter("place != first").select("place")
    )
    if max_edits:
        removals = removals.union(
            _find_near_duplicate_lines(
                _find_candidate_lines(distinct_lines, keyed_docs), max_edits
            )
        )
    key_col = unique_column_name(docs, "document_key")
    by_document = removals.groupBy(col("place.key").alias(key_col))
    removals = settle(
        by_document.agg(sort_array(collect_set("place.number")).alias("removed_lines"))
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), col("removed_lines")
        )
        return array_join(
            transform(retained_indices, lambda index: all_lines[index]), "\n"
        )

    split_lines = split("text", "\n")
    is_unchanged = col("removed_lines").isNull()
    output_columns = {
        "text": when(is_unchanged, col("text")).otherwise(
            bind_once(split_lines, rebuild_text)
        ),
        "n_lines": coalesce(array_size(split_lines), lit(0)).cast("long"),
        "removed_lines": coalesce("removed_lines", array()),
    }
    source_docs = docs.drop("removed_lines").withColumn(key_col, document_key())
    return (
        source_docs.join(removals, key_col, "left")
        .withColumns(output_columns)
        .drop(key_col)
    )


def drop_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Apply :func:`deduplicate_lines`, keep the columns of ``docs``, and drop documents that become blank."""
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    deduplicated = deduplicate_lines(
        docs.select(row_without_text, "doc_id", "text"), **options
    )
    retained_docs = deduplicated.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return retained_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_WHITE_SPACE))


def _place(line_number: Column) -> Column:
    """Build a sort key for a line's position in the corpus."""
    return struct(
        col("doc_id").isNull().alias("is_last"),
        "doc_id",
        "key",
        line_number.alias("number"),
    ).alias("place")


def _explode_lines(
    keyed_docs: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return one row per non-blank line with its fingerprint, position and segment hashes, but not its text."""
    numbered_lines = posexplode(
        transform(split("text", "\n"), lambda line: _trim_line(line))
    ).alias("number", "line")
    lines = (
        keyed_docs.select("doc_id", "key", numbered_lines)
        .filter("line != ''")
        .withColumn("chars", F.length("line"))
    )
    segment_hashes = array_compact(array(*_hash_segments(max_edits, min_fuzzy_chars)))
    return lines.select(
        fingerprint("line").alias("line_key"),
        _place(col("number")),
        segment_hashes.alias("pieces"),
    )


def _hash_segments(max_edits: int, min_fuzzy_chars: int) -> Iterator[Column]:
    """Yield the line's segment hashes for every possible length of the shorter line in a matching pair.

    An unedited first or last segment stays anchored to its end of the line. A middle segment shifts by at most
    ``max_edits`` positions.
    """
    line_length = col("chars")
    for length_diff in range(max_edits + 1):
        shorter_length = line_length - length_diff
        width = (shorter_length / (max_edits + 1)).cast("int")
        shifts = range(-max_edits, max_edits + 1)
        middle_segments = [
            (index, index * width + shift)
            for index in range(1, max_edits)
            for shift in shifts
        ]
        for index, start in [
            (0, lit(0)),
            *middle_segments,
            (max_edits, line_length - width),
        ]:
            segment = substring("line", start + 1, width)
            yield when(
                shorter_length >= min_fuzzy_chars,
                xxhash64(shorter_length, lit(index), segment),
            )


def _find_candidate_lines(
    distinct_lines: DataFrame, keyed_docs: DataFrame
) -> DataFrame:
    """Return the distinct lines that share a segment with another line, with their text and a ``line_id``."""
    segments = distinct_lines.select(
        "place.key", "place.number", explode(array_distinct("pieces")).alias("piece")
    )
    line_numbers = settle(
        _filter_duplicate_keys(segments, "piece")
        .groupBy("key")
        .agg(collect_set("number").alias("numbers"))
    )

    def extract_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda index: struct(_place(index), _trim_line(lines[index]).alias("line")),
        )

    candidates = keyed_docs.join(broadcast_if_small(line_numbers), "key").select(
        inline(bind_once(split("text", "\n"), extract_lines))
    )
    return settle(
        candidates.distinct().withColumn("line_id", monotonically_increasing_id())
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    return df.join(
        broadcast_if_small(
            settle(df.groupBy(key).count().filter("count > 1").select(key))
        ),
        key,
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of distinct lines that are within ``max_edits`` edits of an earlier line."""
    variants = lines.select("line_id", "line").mapInArrow(
        partial(_generate_variant_batches, max_edits),
        "line_id long, variant long, cuts long",
    )
    shared_variants = settle(
        _filter_duplicate_keys(variants, "variant").join(lines.drop("line"), "line_id")
    )
    representatives = shared_variants.groupBy("variant", "cuts").agg(
        F.min(struct("place", "line_id")).alias("first")
    )
    representatives = splittable(
        representatives.withColumnRenamed("cuts", "first_cuts")
    )
    is_match = (col("first.place") < col("place")) & (
        _count_edits("cuts", "first_cuts", max_edits) <= max_edits
    )
    pairs = (
        shared_variants.join(representatives, "variant")
        .filter(is_match)
        .select("line_id", col("first.line_id").alias("first_id"))
    )

    earlier_lines = lines.select(
        col("line_id").alias("first_id"), col("line").alias("first_line")
    )
    text_pairs = pairs.distinct().join(earlier_lines, "first_id").join(lines, "line_id")

    def verify_pairs(later_texts: pa.Array, earlier_texts: pa.Array) -> tuple:
        code_points = (
            [_to_code_points(line) for line in column.to_pylist()]
            for column in (later_texts, earlier_texts)
        )
        return (
            [
                _is_within_edit_distance(left, right, max_edits)
                for left, right in zip(*code_points)
            ],
        )

    return (
        with_arrow_columns(
            text_pairs, verify_pairs, "is_near boolean", ["line", "first_line"]
        )
        .filter("is_near")
        .select("place")
    )


def _is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether the edit distance is at most ``max_edits``. Linear in length, unlike Spark's ``levenshtein``."""
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not len(mismatches):
        return abs(len(left) - len(right)) <= max_edits
    left = left[mismatches[0] :]
    right = right[mismatches[0] :]
    suffix_pairs = (left[1:], right[1:]), (left[1:], right), (left, right[1:])
    return max_edits > 0 and any(
        _is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def _to_code_points(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le"), "<u4")


def _count_edits(left_deletions: str, right_deletions: str, max_edits: int) -> Column:
    """Count the edits between two lines sharing a variant. Deletions at the same position form one substitution."""

    def unpack_positions(packed_col: str) -> Column:
        fields = [
            shiftright(packed_col, _DELETION_POSITION_BITS * index).bitwiseAND(
                2**_DELETION_POSITION_BITS - 1
            )
            for index in range(max_edits)
        ]
        repeat_counts = [
            sum((field == previous).cast("int") for previous in fields[:index])
            for index, field in enumerate(fields)
        ]
        return array(
            *(
                when(field > 0, field * max_edits + count)
                for field, count in zip(fields, repeat_counts)
            )
        )

    return size(
        array_compact(
            array_union(
                unpack_positions(left_deletions), unpack_positions(right_deletions)
            )
        )
    )


def _generate_variant_batches(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(chunks: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*chunks)],
            ["line_id", "variant", "cuts"],
        )

    chunks, num_rows = [], 0
    for batch in batches:
        for line_id, line in zip(batch["line_id"].to_pylist(), batch["line"]):
            for hashes, deletions in _generate_deletion_variants(
                line.as_py(), max_edits
            ):
                chunks.append(
                    (np.full(len(hashes), line_id), hashes.view(np.int64), deletions)
                )
                num_rows += len(hashes)
                if num_rows >= _VARIANTS_PER_BATCH:
                    yield to_record_batch(chunks)
                    chunks, num_rows = [], 0
    if chunks:
        yield to_record_batch(chunks)


def _generate_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of all deletion variants of a line, with the deletion positions relative to each variant.

    A variant's hash is the sum of its (character, position) hashes. ``prefix_sums[n]`` holds the prefix sums for
    characters shifted left by ``n`` positions, so each variant costs only a few additions. Deletion positions are
    bit-packed as 1-based values that wrap around at the size of their field.
    """
    length = len(line)
    char_position_keys = (_to_code_points(line).astype(np.int64) << 32) + np.arange(
        length
    )
    prefix_sums = np.zeros((max_edits + 1, length + 1), np.uint64)
    np.cumsum(
        mix64(char_position_keys - np.arange(max_edits + 1)[:, None]),
        axis=1,
        out=prefix_sums[:, 1:],
    )
    hash_deltas = prefix_sums[:-1, :-1] - prefix_sums[1:, 1:]
    packed_positions = [
        ((np.arange(length) - n) % (2**_DELETION_POSITION_BITS - 1) + 1)
        << (_DELETION_POSITION_BITS * n)
        for n in range(max_edits)
    ]

    yield prefix_sums[0, -1:], np.zeros(1, np.int64)
    for last_index in range(max_edits):
        for prior_positions in combinations(range(length - 1), last_index):
            suffix = slice(prior_positions[-1] + 1 if prior_positions else 0, length)
            hashes = hash_deltas[last_index, suffix] + prefix_sums[last_index + 1, -1]
            deletions = packed_positions[last_index][suffix]
            for index, position in enumerate(prior_positions):
                hashes = hashes + hash_deltas[index, position]
                deletions = deletions + packed_positions[index][position]
            yield hashes, deletions
