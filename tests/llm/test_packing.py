"""Tests that sequence packing preserves every document and fills sequences and training steps."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm.encoding import resolve_tokenizer_path
from pitwall.llm.packing import assemble_sequences, pack_documents
from pitwall.llm.queries import WORD_TOKENIZER, packing_layout
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, sample_rows

TIERS = (16, 32, 64)


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for text in texts
    ]


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def contiguous_length(pieces, offset_column):
    *starts, end = accumulate((piece.length for piece in pieces), initial=0)
    assert [piece[offset_column] for piece in pieces] == starts
    return end


def pack(docs_df, **options):
    return pack_documents(
        docs_df, resolve_tokenizer_path(WORD_TOKENIZER), 1, TIERS, **options
    )


@pytest.fixture(scope="module")
def short_documents(spark):
    lengths = random.Random(1).choices([1, 2, 3, 4, 8, 8, 20], k=900)
    return make_documents(
        spark,
        [(seed, generate_text(seed, length)) for seed, length in enumerate(lengths)],
    )


def test_sample_data_round_trips_with_low_padding_overhead(spark, sample_data):
    pieces = packing_layout(spark, sample_data).collect()
    doc_ids, texts = zip(*sample_rows(sample_data, "documents", "doc_id", "text"))
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for doc_id, token_ids in zip(doc_ids, encode_texts(texts)):
        assert contiguous_length(pieces_by_doc[doc_id], "start") == len(token_ids)
        for piece in pieces_by_doc[doc_id]:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(token_ids[piece.start :][: piece.length]),
                len(token_ids),
            )
    lengths = [
        contiguous_length(sequence, "offset")
        for sequence in group_rows(pieces, "sequence_id", "offset").values()
    ]
    assert max(lengths) == 2048
    assert sum(
        2048 - length for length in lengths if length.bit_count() > 1
    ) < 0.005 * sum(lengths)


def test_edge_case_packing_is_lossless_and_independent_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + [EDGE_CASE_ROWS[6]] * 60
    docs_df = make_documents(spark, rows, "shard", "ids")
    pieces = pack(docs_df, shard_bytes=1000).collect()
    expected = Counter(
        (doc_id, len(token_ids), pos, token)
        for (doc_id, _), token_ids in zip(rows, encode_texts(text for _, text in rows))
        for pos, token in enumerate(token_ids.tolist())
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    sequences = group_rows(pieces, "sequence_id", "offset").values()
    assert all(
        contiguous_length(sequence, "offset") <= sequence[0].tier
        for sequence in sequences
    )
    assert Counter(pack(docs_df.repartition(5), shard_bytes=1000).collect()) == Counter(
        pieces
    )


def test_fills_tiers_and_backfills_long_sequences_with_short_documents(short_documents):
    sequences = group_rows(
        pack(short_documents).collect(), "sequence_id", "offset"
    ).values()
    assert {sequence[0].tier for sequence in sequences} == set(TIERS)
    assert (
        sum(
            contiguous_length(sequence, "offset") != sequence[0].tier
            for sequence in sequences
        )
        <= 1
    )
    assert all(
        sequence[0].tier == min(tier for tier in TIERS if tier >= sequence[0].length)
        for sequence in sequences
    )
    assert any(
        sequence[0].tier == 64 and sequence[-1].doc_tokens <= 16
        for sequence in sequences
    )


def test_steps_use_one_tier_and_balance_load_across_ranks(short_documents):
    sequences = assemble_sequences(pack(short_documents, ranks=3)).collect()
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences)
    synchronized_cost = total_cost = underfilled_steps = 0
    for step_rows in group_rows(sequences, "step_id", "rank").values():
        rank_batches = group_rows(step_rows, "rank", "sequence_id").values()
        assert len({row.tier for row in step_rows}) == 1
        underfilled_steps += [
            sum(row.tier for row in batch) for batch in rank_batches
        ] != [64] * 3
        costs = [
            sum(length**2 for row in batch for length in row.lengths)
            for batch in rank_batches
        ]
        synchronized_cost = synchronized_cost + max(costs) * len(costs)
        total_cost = total_cost + sum(costs)
    assert underfilled_steps <= len(TIERS)
    assert synchronized_cost < 1.03 * total_cost


def test_handles_empty_input(spark):
    assert pack(make_documents(spark, [])).collect() == []
