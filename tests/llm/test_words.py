"""Tests that word splitting matches Python regexes and per-word encoding matches the tokenizer library."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import encoding
from pitwall.llm.batches import iter_byte_slices
from pitwall.llm.encoding import Encoder, resolve_tokenizer_path
from pitwall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from pitwall.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    HashSet,
    mix64,
    split_words,
)

FRAGMENTS = [*"ab Z.,'\n\t\r1é\u00a0\u0085\u2003\u3000\u0301Σ中🏁\x00\x1c"]
FRAGMENTS += ["  ", "'s", "'ll", "<|endoftext|>", "longerthan8"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoder(request):
    return Encoder(
        Path(resolve_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )


def assert_matches_reference_tokenizer(encoder, texts):
    token_ids, offsets = encoder.encode(
        pa.array(["sliced away", *texts], pa.string())[1:]
    )
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    ("table", "pattern"),
    [
        (WHITESPACE_SPLIT_TABLE, rb"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_SPLIT_TABLE, rb"[0-9a-z\x80-\xFF]+"),
    ],
    ids=["space", "marks"],
)
@DETERMINISTIC_SETTINGS
@given(texts=TEXTS)
def test_split_words_matches_regex_without_hash_collisions(table, pattern, texts):
    words = split_words(pa.array(texts, pa.string()), table)
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    actual = [words.phrase(i, 1) for i in range(len(words.starts))]
    assert [
        actual[start:end] for start, end in zip(words.first, words.first[1:])
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@DETERMINISTIC_SETTINGS
@given(texts=TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert_matches_reference_tokenizer(encoder, texts)


def test_cache_eviction_does_not_affect_encoding(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 0)
    for texts in (["one two"], ["two three", "one"]):
        assert_matches_reference_tokenizer(encoder, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        Encoder(json.dumps(tokenizer_config)), ["one, two.\nthree"]
    )


def test_byte_slices_cover_input_and_isolate_oversized_values():
    values = pa.array(["aa", None, "b", "cccccc", "", "dd"])
    assert [(batch.start, batch.stop) for batch in iter_byte_slices(values, 3)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_hash_set_lookup_is_exact():
    hashes = mix64(np.arange(100_000))
    members = np.sort(hashes[::7])
    query_indices, member_indices = HashSet(members).find(hashes)
    assert query_indices.tolist() == list(range(0, 100_000, 7))
    assert (members[member_indices] == hashes[query_indices]).all()
    assert not len(HashSet(members[:0]).find(hashes)[0])
