"""Hierarchical packing of documents into training sequences of several context lengths.

Spark hash-partitions the documents into shards of a few megabytes, which mixes sources and spreads out duplicates.
Within a shard:

1. Each document is assigned to the shortest tier it fits in. Documents that exceed the longest tier are split into
   full-length pieces and a remainder.
2. Tiers are packed from longest to shortest, taking the longest piece first.
3. A sequence's remaining capacity is filled from its own tier, then from shorter tiers. If no whole piece fits, the
   shortest one is split and its prefix fills the gap, so only a shard's last sequence needs padding.
4. Sequences with the same tier and similar attention cost form a training step and are balanced across its ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from pitwall.llm.batches import iter_byte_slices
from pitwall.llm.encoding import ENCODE_SLICE_BYTES, BroadcastEncoder
from pitwall.llm.frames import ddl_to_arrow_schema

SEQUENCE_LENGTH_TIERS = (512, 1024, 2048)
NUM_RANKS = 8
SHARD_BYTES = 4 * 2**20

_ROW_BYTES = 32
_IDS_PER_SHARD = 2**32
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, tier int, step_id long, rank int"
)


class _Document(NamedTuple):
    shard: int
    doc_id: int | None
    ids: np.ndarray


class _Piece(NamedTuple):
    length: int
    document: int
    start: int


class _PackedSequence(NamedTuple):
    tier: int
    pieces: list[_Piece]

    @property
    def cost(self) -> int:
        """The attention cost: the sum of squared piece lengths, since attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = SEQUENCE_LENGTH_TIERS,
    ranks: int = NUM_RANKS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, and return one row per document piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and stored in ``ids`` as
    little-endian 32-bit integers. It is placed at ``offset`` in sequence ``sequence_id``, whose context length is
    ``tier``. That sequence is assigned to ``rank`` in training step ``step_id``; each rank's token budget equals the
    longest tier. The layout depends only on the input rows and arguments, so task retries are deterministic.

    A null or empty text produces only ``end_id``. Every row is packed, including those with null or duplicate ids.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    tiers = sorted(tiers)
    if not tiers or min(tiers[0], ranks, shard_bytes) < 1:
        raise ValueError("tiers, ranks and shard_bytes must be positive")
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, documents in groupby(
            _encode_documents(batches, encoder, end_id), attrgetter("shard")
        ):
            sequence_ids = count(shard * _IDS_PER_SHARD)
            step_ids = count(shard * _IDS_PER_SHARD)
            for doc_batch in _batch_documents(documents, shard_bytes):
                steps = _steps(
                    _windows([len(document.ids) for document in doc_batch], tiers),
                    tiers[-1],
                    ranks,
                )
                rows = _rows(doc_batch, zip(steps, step_ids), sequence_ids)
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=schema
                )

    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)).first()[0]
        or 1
    )
    hashed_docs = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("doc_id", "text").alias("draw")
    )
    sharded_docs = hashed_docs.withColumn(
        "shard", pmod("draw", lit(math.ceil(total_bytes / shard_bytes)))
    )
    return (
        sharded_docs.repartition("shard")
        .sortWithinPartitions("shard", "draw")
        .mapInArrow(pack_shards, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with unpadded ``ids`` and the piece ``lengths`` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("step_id", "rank", "sequence_id", "tier").agg(
        sorted_pieces
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.withColumns(
        {"lengths": col("pieces.length"), "ids": token_ids}
    ).drop("pieces")


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: BroadcastEncoder, end_id: int
) -> Iterator[_Document]:
    end_token = np.array([end_id], "<u4")
    for batch in batches:
        for row_slice in iter_byte_slices(batch["text"], ENCODE_SLICE_BYTES):
            token_ids, offsets = encoder.local().encode(batch["text"][row_slice])
            shards = batch["shard"][row_slice].to_pylist()
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            for shard, doc_id, start, stop in zip(
                shards, doc_ids, offsets, offsets[1:]
            ):
                yield _Document(
                    shard, doc_id, np.concatenate((token_ids[start:stop], end_token))
                )


def _batch_documents(
    documents: Iterable[_Document], max_tokens: int
) -> Iterator[list[_Document]]:
    """Yield a shard's documents as one batch, or several if duplicate rows or very large texts make it oversized."""
    batch, num_tokens = [], 0
    for document in documents:
        if num_tokens >= max_tokens:
            yield batch
            batch, num_tokens = [], 0
        batch.append(document)
        num_tokens += len(document.ids) + _ROW_BYTES // 4
    yield batch


def _windows(lengths: list[int], tiers: list[int]) -> Iterator[_PackedSequence]:
    """Pack documents of the given lengths into sequences. Every sequence except the last is exactly full."""
    queues: list[list[_Piece]] = [[] for _ in tiers]

    def enqueue(piece: _Piece) -> None:
        insort(queues[bisect_left(tiers, piece.length)], piece)

    def pop_best_fit(capacity: int) -> _Piece:
        for queue in reversed(queues):
            if num_fitting := bisect_right(queue, capacity, key=attrgetter("length")):
                return queue.pop(num_fitting - 1)
        shortest = next(queue for queue in queues if queue).pop(0)
        enqueue(
            _Piece(
                shortest.length - capacity, shortest.document, shortest.start + capacity
            )
        )
        return shortest._replace(length=capacity)

    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            enqueue(_Piece(min(tiers[-1], length - start), doc_index, start))
    for tier, queue in zip(reversed(tiers), reversed(queues)):
        while queue:
            pieces, capacity = [], tier
            while capacity and any(queues):
                pieces.append(pop_best_fit(capacity))
                capacity -= pieces[-1].length
            yield _PackedSequence(tier, pieces)


def _steps(
    sequences: Iterable[_PackedSequence], tokens_per_rank: int, ranks: int
) -> Iterator[list[list[_PackedSequence]]]:
    """Group sequences into training steps, each with one list of sequences per rank, balanced by attention cost."""
    for tier, tier_sequences in groupby(
        sorted(sequences, key=attrgetter("tier", "cost"), reverse=True),
        attrgetter("tier"),
    ):
        sorted_sequences, sequences_per_rank = (
            list(tier_sequences),
            tokens_per_rank // tier,
        )
        for start in range(0, len(sorted_sequences), ranks * sequences_per_rank):
            step: list[list[_PackedSequence]] = [[] for _ in range(ranks)]
            for sequence in sorted_sequences[
                start : start + ranks * sequences_per_rank
            ]:
                available_batches = (
                    rank_batch
                    for rank_batch in step
                    if len(rank_batch) < sequences_per_rank
                )
                min(
                    available_batches,
                    key=lambda rank_batch: sum(seq.cost for seq in rank_batch),
                ).append(sequence)
            yield step


def _rows(
    documents: list[_Document],
    steps: Iterable[tuple[list, int]],
    sequence_ids: Iterator[int],
) -> Iterator[tuple]:
    for step, step_id in steps:
        for rank, rank_batch in enumerate(step):
            for sequence, sequence_id in zip(rank_batch, sequence_ids):
                offset = 0
                for length, doc_index, start in sequence.pieces:
                    _, doc_id, token_ids = documents[doc_index]
                    piece_bytes = token_ids[start : start + length].tobytes()
                    yield doc_id, start, length, piece_bytes, len(
                        token_ids
                    ), sequence_id, offset, sequence.tier, step_id, rank
                    offset += length
