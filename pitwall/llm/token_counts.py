"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

Long texts are split into overlapping chunks, which separate tasks tokenize with offsets. Tokens near a chunk's edges
may differ from those of the full text, so adjacent chunks are merged at a provably stable boundary inside their
overlap:

* Both chunks start a pre-token there. No token spans two pre-tokens and the pre-tokenizer is stateless, so from a
  true boundary onward, the right chunk produces the same tokens as the full text.
* Its distance from both chunk edges exceeds the pre-tokenizer's lookahead and the longest special token. By induction
  from the first chunk, the left chunk is correct up to that point, so it is a true boundary of the full text.
* Both chunks have the same token IDs at the same offsets on either side of it.

If any overlap has no such boundary, the text is retried with larger overlaps, in the worst case as a single chunk.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    every,
    first,
    get,
    length,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)
from tokenizers import Encoding

from pitwall.llm.batches import find_run_starts
from pitwall.llm.encoding import ENCODE_SLICE_BYTES, BroadcastEncoder
from pitwall.llm.frames import (
    with_arrow_columns,
    ddl_to_arrow_schema,
    fingerprint,
    repartition_small_input,
    settle,
)
from pitwall.operators.joins import union_by_name

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128

_OVERLAP_GROWTH_FACTOR = 8
_LOOKAHEAD_CHARS = 4
_CHUNKS_PER_BATCH = 64
_CHUNKS_SCHEMA = "text_key binary, number long, n_chunks long, start long, text string"
_BOUNDARIES_TYPE = "array<struct<proof: string, surplus: long>>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the exact token count of the full text, and ``n_chunks``, the number of chunks merged.

    No special tokens are added, and any that appear in the text get the tokenizer's default handling. Texts that fit
    in one chunk are counted directly, without splitting. Null and empty texts have zero tokens. Every row gets a
    count regardless of its ID, and duplicate long texts are encoded only once.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need a positive length")
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)
    rows_df = docs.drop("n_tokens", "n_chunks").select(struct("*").alias("row"), "text")
    is_long = coalesce(length("text"), lit(0)) > chunk_chars + overlap_chars

    def count_unchunked_tokens(texts: pa.Array) -> tuple:
        return np.diff(encoder.local().encode(texts)[1]), np.ones(len(texts), np.int64)

    short_df = repartition_small_input(rows_df.filter(~is_long))
    short_df = with_arrow_columns(
        short_df,
        count_unchunked_tokens,
        "n_tokens long, n_chunks long",
        slice_bytes=ENCODE_SLICE_BYTES,
    )
    long_df = rows_df.filter(is_long).withColumn("text_key", fingerprint("text"))
    long_counts_df = _count_tokens_in_chunks(
        long_df.select("text_key", "text"), encoder, chunk_chars, overlap_chars
    )
    counts_df = union_by_name(
        df.select("row", "n_tokens", "n_chunks")
        for df in (short_df, long_df.join(long_counts_df, "text_key"))
    )
    return counts_df.select("row.*", "n_tokens", "n_chunks")


def _count_tokens_in_chunks(
    texts_df: DataFrame, encoder: BroadcastEncoder, stride: int, overlap: int
) -> DataFrame:
    attempts, pending_df = [], texts_df
    while True:
        # A chunk's head and tail overlaps must be disjoint, or its two boundaries could be out of order.
        stride = max(stride, overlap)
        attempts.append(
            settle(
                _merge_chunk_counts(
                    _encode_chunks(pending_df, encoder, stride, overlap)
                )
            )
        )
        unaligned_df = attempts[-1].filter("NOT is_aligned")
        if unaligned_df.isEmpty():
            return union_by_name(attempts).filter("is_aligned")
        pending_df = texts_df.join(unaligned_df, "text_key", "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _encode_chunks(
    texts_df: DataFrame, encoder: BroadcastEncoder, stride: int, overlap: int
) -> DataFrame:
    def encode_batch(chunks: pa.Array, starts: pa.Array) -> tuple:
        tokenizer = encoder.local().tokenizer
        special_tokens = tokenizer.get_added_tokens_decoder().values()
        margin = _LOOKAHEAD_CHARS + max(
            (len(token.content) for token in special_tokens), default=0
        )
        counts, heads, tails = [], [], []
        for chunk, start in zip(chunks.to_pylist(), starts.to_pylist()):
            encoding = tokenizer.encode(chunk, add_special_tokens=False)
            search_ranges = (margin, overlap - margin), (
                stride + margin,
                len(chunk) - margin,
            )
            head, tail = _find_token_boundaries(encoding, start, search_ranges)
            counts.append(len(encoding))
            heads.append(head)
            tails.append(
                [
                    (signature, len(encoding) - token_index)
                    for signature, token_index in tail
                ]
            )
        return counts, heads, tails

    chunks_df = texts_df.mapInArrow(
        partial(
            _split_into_chunks, stride, overlap, ddl_to_arrow_schema(_CHUNKS_SCHEMA)
        ),
        _CHUNKS_SCHEMA,
    ).distinct()
    return with_arrow_columns(
        chunks_df,
        encode_batch,
        f"n_tokens long, head {_BOUNDARIES_TYPE}, tail {_BOUNDARIES_TYPE}",
        ["text", "start"],
    )


def _split_into_chunks(
    stride: int, overlap: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, value in zip(batch["text_key"].to_pylist(), batch["text"]):
            text = value.as_py()
            starts = range(0, max(len(text) - overlap, 1), stride)
            for batch_offset in range(0, len(starts), _CHUNKS_PER_BATCH):
                batch_starts = np.array(
                    starts[batch_offset : batch_offset + _CHUNKS_PER_BATCH]
                )
                chunks = [
                    text[start : start + stride + overlap] for start in batch_starts
                ]
                columns = [
                    [key] * len(batch_starts),
                    batch_starts // stride,
                    [len(starts)] * len(batch_starts),
                    batch_starts,
                    chunks,
                ]
                yield pa.record_batch(columns, schema=schema)


def _find_token_boundaries(
    encoding: Encoding, chunk_start: int, search_ranges: tuple[tuple[int, int], ...]
) -> Iterator[list[tuple[str, int]]]:
    """Yield the pre-token boundaries in each range as (signature of adjacent tokens, preceding token count) pairs."""

    def format_token(token_index: int) -> str:
        start, end = encoding.token_to_chars(token_index)
        return f"{token_ids[token_index]}@{chunk_start + start}-{chunk_start + end}"

    def get_char_offset(token_index: int) -> int:
        return encoding.token_to_chars(token_index)[0]

    token_ids = encoding.ids
    pretoken_starts = find_run_starts(np.array(encoding.word_ids))[1:].tolist()
    for low, high in search_ranges:
        boundaries = pretoken_starts[
            bisect_left(pretoken_starts, low, key=get_char_offset) : bisect_left(
                pretoken_starts, high, key=get_char_offset
            )
        ]
        yield [
            (
                f"{format_token(token_index - 1)} {format_token(token_index)}",
                token_index,
            )
            for token_index in boundaries
        ]


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum the chunk token counts for each text, subtracting the tokens beyond the selected boundaries.

    ``seam`` number ``n`` is the overlap between the head of chunk ``n`` and the tail of the previous chunk.
    """
    unpivot_expr = "stack(2, number, n_tokens, head, NULL, number + 1, 0L, NULL, tail) AS (seam, n_tokens, head, tail)"
    overlaps_df = (
        chunks_df.selectExpr("text_key", "n_chunks", unpivot_expr)
        .filter("seam < n_chunks")
        .groupBy("text_key", "n_chunks", "seam")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            *(first(side, True).alias(side) for side in ("head", "tail")),
        )
    )
    shared_boundary = get(array_intersect("head.proof", "tail.proof"), 0)
    head_surplus, tail_surplus = (
        try_element_at(map_from_entries(side), shared_boundary)
        for side in ("head", "tail")
    )
    surplus = when(col("seam") == 0, 0).otherwise(head_surplus + tail_surplus)
    return overlaps_df.groupBy("text_key", "n_chunks").agg(
        F.sum(col("n_tokens") - surplus).alias("n_tokens"),
        every(surplus.isNotNull()).alias("is_aligned"),
    )
