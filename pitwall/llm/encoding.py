"""Encode texts to the same token ids as the ``tokenizers`` library, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pitwall.llm.batches import (
    to_binary_array,
    distinct,
    concat_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_byte_slices,
)

MAX_TOKENIZER_BYTES = 64 * 2**20
ENCODE_SLICE_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 24 * 2**20
_LIBRARY_CALL_BYTES = 2**14

_WORD_DELIMITERS = frozenset(" \n.,")
_DELIMITER_LOOKUP = bytes(chr(byte) in _WORD_DELIMITERS for byte in range(256))
# Normalisers that process the text on either side of a word boundary independently.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes text without added special tokens, truncation or padding, and caches the token ids of recent words.

    Texts are split into words only if the tokenizer is known never to use context across those boundaries.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cuts_words = _preserves_word_boundaries(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null texts produce no ids."""
        data, offsets = concat_bytes(texts)
        splits = distinct(
            np.concatenate((offsets, _find_word_ends(data)))
            if self._cuts_words
            else offsets
        )
        words = to_binary_array(data, splits).dictionary_encode()
        cache_indices = self._entries_of(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(splits, offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for part in iter_byte_slices(words, _LIBRARY_CALL_BYTES):
            word_batch = words[part].cast(pa.large_string()).to_pylist()
            encoded = self.tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, "<u4"))
            lengths.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )


class BroadcastEncoder:
    """Reads a tokenizer file once on the driver and broadcasts it, so executors do not need access to the file."""

    def __init__(self, spark: SparkSession, path: str):
        if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than any tokenizer should be")
        definition = Path(path).read_text(encoding="utf-8")
        self.id_limit = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def local(self) -> Encoder:
        """Return this process's encoder, stored on the broadcast value so its word cache persists across tasks."""
        broadcast_value = self._shared.value
        if "encoder" not in broadcast_value:
            broadcast_value["encoder"] = Encoder(broadcast_value["definition"])
        return broadcast_value["encoder"]


def _find_word_ends(data: bytes) -> np.ndarray:
    """Return the byte offsets of delimiters that end a word.

    These are spaces or newlines after definite non-whitespace, and periods or commas after a lowercase ASCII letter.
    """
    padded = np.frombuffer(bytes(3) + data, np.uint8)
    positions = np.flatnonzero(np.frombuffer(data.translate(_DELIMITER_LOOKUP), bool))
    third_last, second_last, last, delimiter = (
        padded[positions + shift] for shift in range(4)
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    follows_non_whitespace = (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    return positions[
        np.where(
            delimiter <= 0x20,
            follows_non_whitespace,
            (last >= ord("a")) & (last <= ord("z")),
        )
    ]


def _preserves_word_boundaries(definition: dict) -> bool:
    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    def may_cross_boundary(token: dict) -> bool:
        return (
            token["rstrip"]
            or token["single_word"]
            or not _WORD_DELIMITERS.isdisjoint(token["content"])
        )

    pre_tokenizers = get_steps(definition.get("pre_tokenizer"), "pretokenizers")
    byte_level = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ][:1]
    uses_byte_level_regex = pre_tokenizers == byte_level and any(
        step.get("use_regex", True) for step in byte_level
    )
    return (
        (uses_byte_level_regex or pre_tokenizers == [_WORD_SPLITTER, *byte_level])
        and all(
            step in _LOCAL_NORMALISERS
            for step in get_steps(definition.get("normalizer"), "normalizers")
        )
        and not any(map(may_cross_boundary, definition.get("added_tokens", [])))
    )
