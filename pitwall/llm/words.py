"""Vectorised word tokenisation and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pitwall.llm.batches import concat_bytes, lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Constants from the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Both tables also lowercase A-Z. Non-ASCII characters are always treated as word characters.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. Text ``i`` starts at byte ``offsets[i]`` and word index ``first[i]``."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.load(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        block_hashes = mix64(
            self.load(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
            + mix64(offsets)
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def load(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        unaligned_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_idx, side="right") - 1

    def phrase(self, word_idx: int, count: int) -> bytes:
        """Return ``count`` words starting at ``word_idx``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[word_idx] : self.ends[word_idx + count - 1]].split()
        )

    def spans(
        self, text_idx: int, first_words: np.ndarray, last_words: np.ndarray
    ) -> list[tuple[int, int]]:
        """Convert word ranges within one text to half-open code point ranges."""
        text_start = self.offsets[text_idx]
        text_bytes = np.frombuffer(self.data, np.uint8)[
            text_start : self.offsets[text_idx + 1]
        ]
        char_idx = lengths_to_offsets(text_bytes & 0xC0 != 0x80)
        starts = char_idx[self.starts[first_words] - text_start]
        ends = char_idx[self.ends[last_words] - text_start]
        return list(zip(starts.tolist(), ends.tolist()))


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Tokenise texts using ``WHITESPACE_SPLIT_TABLE`` or ``PUNCTUATION_SPLIT_TABLE``. Null texts yield no words."""
    data, offsets = concat_bytes(texts, b" ")
    data = data.translate(table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + _GAMMA
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words, indexed by its first word."""
    count = max(len(hashes) - size + 1, 0)
    windows = hashes[:count].copy()
    for offset in range(1, size):
        windows *= _GAMMA
        windows += hashes[offset : offset + count]
    return windows


class HashSet:
    """Sorted hashes with a prefilter on their leading bits that rejects most non-members in one lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        prefix_bits = max(len(sorted_hashes).bit_length() + 3, 18)
        self._ordered = sorted_hashes
        self._shift = 64 - prefix_bits
        self._is_used = np.zeros(2**prefix_bits, bool)
        self._is_used[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` found in the set, and the first index of each in the sorted array."""
        candidates = np.flatnonzero(
            self._is_used[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self._ordered, hashes[candidates]), len(self._ordered) - 1
        )
        is_member = self._ordered[positions] == hashes[candidates]
        return candidates[is_member], positions[is_member]
