"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

Two n-gram models are trained, one on a target corpus and one on all documents. They use the same order and
Witten-Bell smoothing, and share a closed vocabulary: the tokenizer's ids plus a text boundary token. Neither model
can therefore gain an advantage by treating more tokens as out of vocabulary.

Both models are stored in one table with a row per n-gram, which is never pruned, collected or broadcast. Documents
are processed in blocks of a few megabytes, and each block looks up the losses of its distinct n-grams. An n-gram is
thus shuffled once per block regardless of its frequency, and tokens are never shuffled as individual rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftright

from pitwall.llm.batches import (
    to_binary_array,
    concat_bytes,
    concat_ranges,
    find_run_starts,
    iter_byte_slices,
)
from pitwall.llm.encoding import ENCODE_SLICE_BYTES, BroadcastEncoder
from pitwall.llm.frames import ddl_to_arrow_schema, repartition_small_input, settle

NGRAM_ORDER = 2

_MODELS = ("target", "background")
_BLOCKS_SCHEMA = "block long, doc_id long, ids binary"
_COUNTS_SCHEMA = "block long, gram long, occurrences long"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class _NgramCodec:
    """Packs n-grams into integers, using ``bits`` bits per token with the predicted token in the lowest bits.

    ``mark`` is the boundary token, which has the highest id.
    """

    order: int
    mark: int

    @property
    def bits(self) -> int:
        return self.mark.bit_length()

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.mark)

    def of(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed n-gram for every token and end of text, and each document's offset into that array."""
        data, offsets = concat_bytes(documents)
        offsets = offsets // self.id_type.itemsize
        ids = np.insert(np.frombuffer(data, self.id_type), offsets[1:], self.mark)
        offsets = offsets + np.arange(len(offsets))
        ngrams = ids.astype(np.int64)
        for lag in range(1, self.order):
            lagged_ids = np.roll(ids, lag)
            lagged_ids[
                concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))
            ] = self.mark
            ngrams |= lagged_ids.astype(np.int64) << (lag * self.bits)
        return ngrams, offsets


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    tokenizer_path: str,
    order: int = NGRAM_ORDER,
    block_bytes: int = ENCODE_SLICE_BYTES,
) -> DataFrame:
    """Score each document's similarity to the ``target`` corpus relative to ``docs`` as a whole.

    Returns one row per input row: ``doc_id``, ``n_tokens``, the mean ``target_loss`` and ``background_loss`` in bits
    per token, and their difference as ``score``. A lower score means the document is closer to the target.

    The end of a text counts as a token, so null and empty texts have one token and a score. Duplicate rows are all
    counted and scored, regardless of id. If the target is empty, the target model is uniform. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)
    codec = _NgramCodec(order, encoder.id_limit)
    if not 1 <= order <= 63 // codec.bits:
        raise ValueError(
            f"with this vocabulary the order must lie between 1 and {63 // codec.bits}"
        )

    encode = _make_block_encoder(encoder, codec, block_bytes)
    count_ngrams = _make_ngram_counter(codec)
    target_docs = repartition_small_input(
        target.select(lit(None).cast("long").alias("doc_id"), "text")
    )
    # Chaining two mapInArrow calls would use two Python workers per task, and each would eventually hold an encoder.
    target_counts = target_docs.mapInArrow(
        lambda batches: count_ngrams(encode(batches)), _COUNTS_SCHEMA
    )
    target_counts = settle(
        target_counts.groupBy("gram").agg(F.sum("occurrences").alias("target"))
    )
    blocks = settle(
        repartition_small_input(
            docs.select(col("doc_id").cast("long"), "text")
        ).mapInArrow(encode, _BLOCKS_SCHEMA)
    )
    block_counts = settle(blocks.mapInArrow(count_ngrams, _COUNTS_SCHEMA))

    all_counts = block_counts.selectExpr(
        "gram", "0L AS target", "occurrences AS background"
    ).unionByName(target_counts.withColumn("background", lit(0)))
    probabilities = settle(
        _estimate_probabilities(settle(_sum_ngram_counts(all_counts)), order, codec)
    )
    return _score_documents(
        blocks, block_counts.select("block", "gram").join(probabilities, "gram"), codec
    )


def _make_block_encoder(
    encoder: BroadcastEncoder, codec: _NgramCodec, block_bytes: int
) -> Callable:
    """Return a ``mapInArrow`` function that encodes documents and groups consecutive ones into numbered blocks."""
    schema = ddl_to_arrow_schema(_BLOCKS_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part, block_id in zip(
                iter_byte_slices(batch["text"], block_bytes), block_ids
            ):
                ids, offsets = encoder.local().encode(batch["text"][part])
                packed = to_binary_array(
                    ids.astype(codec.id_type).tobytes(),
                    offsets * codec.id_type.itemsize,
                )
                yield pa.record_batch(
                    [np.full(len(packed), block_id), batch["doc_id"][part], packed],
                    schema=schema,
                )

    return encode


def _make_ngram_counter(codec: _NgramCodec) -> Callable:
    """Return a ``mapInArrow`` function that counts the n-grams in each block."""
    schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, stop in pairwise([*find_run_starts(block_ids), len(block_ids)]):
                ngrams, counts = np.unique(
                    codec.of(batch["ids"][start:stop])[0], return_counts=True
                )
                yield pa.record_batch(
                    [np.full(len(ngrams), block_ids[start]), ngrams, counts],
                    schema=schema,
                )

    return count_ngrams


def _sum_ngram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("gram").agg(*(F.sum(model).alias(model) for model in _MODELS))


def _estimate_probabilities(
    counts: DataFrame, order: int, codec: _NgramCodec
) -> DataFrame:
    """Convert both count columns to smoothed probabilities. Rows per join key are bounded by the vocabulary size."""
    context = shiftright("gram", codec.bits)
    suffix = col("gram").bitwiseAND(2 ** (codec.bits * (order - 1)) - 1)
    context_stats = counts.groupBy(context.alias("context")).agg(
        *(F.sum(model).alias(f"{model}_total") for model in _MODELS),
        *(count_if(col(model) > 0).alias(f"{model}_types") for model in _MODELS),
    )
    df = counts.withColumns({"context": context, "shorter": suffix}).join(
        context_stats, "context"
    )
    if order == 1:
        df = df.withColumns(
            {f"{model}_lower": lit(1 / (codec.mark + 1)) for model in _MODELS}
        )
    else:
        lower_order_df = _estimate_probabilities(
            _sum_ngram_counts(counts.withColumn("gram", suffix)), order - 1, codec
        )
        df = df.join(
            lower_order_df.toDF("shorter", *(f"{model}_lower" for model in _MODELS)),
            "shorter",
        )

    def build_smoothing_expr(model: str) -> str:
        interpolated = f"try_divide({model} + {model}_types * {model}_lower, {model}_total + {model}_types)"
        return f"coalesce({interpolated}, {model}_lower) AS {model}"

    return df.selectExpr("gram", *map(build_smoothing_expr, _MODELS))


def _score_documents(
    blocks: DataFrame, probabilities: DataFrame, codec: _NgramCodec
) -> DataFrame:
    schema = ddl_to_arrow_schema(_SCORES_SCHEMA)

    def score_block(documents: pa.Table, lookup: pa.Table) -> pa.Table:
        ngrams, offsets = codec.of(documents["ids"].combine_chunks())
        rows = pc.index_in(ngrams, lookup["gram"].combine_chunks()).to_numpy()
        sizes = np.diff(offsets)
        losses = [
            np.add.reduceat(-np.log2(lookup[model].to_numpy())[rows], offsets[:-1])
            / sizes
            for model in _MODELS
        ]
        return pa.table([documents["doc_id"], sizes, *losses], schema=schema)

    lookup_df = probabilities.select(col("block").alias("asker"), "gram", *_MODELS)
    scored_df = (
        blocks.groupBy("block")
        .cogroup(lookup_df.groupBy("asker"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scored_df.withColumn("score", col("target_loss") - col("background_loss"))
