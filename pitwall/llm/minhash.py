"""Shingling, MinHash signatures and odd sketches for estimating Jaccard similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit per MinHash sample. Shared samples cancel in the
XOR of two sketches, so its popcount estimates how many samples differ. The estimate is most precise when few do.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pitwall.llm.batches import distinct, lengths_to_offsets
from pitwall.llm.words import WHITESPACE_SPLIT_TABLE, mix64, split_words, window_hashes

_SHINGLES_PER_BATCH = 256
_SAFETY_DEVIATIONS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a 1 in 760,000 chance of sharing no band, and is even less
    likely to fail the sketch filter. At a similarity of 0.8, the false negative rate is 1 in 400 million. A lower
    ``percent`` requires more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    band_samples: int = 5
    samples: int = 512
    sketch_bits: int = 2048

    def __post_init__(self):
        if (
            self.bands * self.band_samples > self.samples
            or self.sketch_bits % 64
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "bands must fit the samples, sketches fill whole words, and percent lie in 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = split_words(texts, WHITESPACE_SPLIT_TABLE)
        word_hashes = words.hashes()
        shingle_size = self.shingle_words
        shingles = mix64(window_hashes(word_hashes, shingle_size))
        return [
            (
                distinct(shingles[start : end - shingle_size + 1])
                if end - start >= shingle_size
                else mix64(window_hashes(word_hashes[start:end], max(end - start, 1)))
            )
            for start, end in pairwise(words.first.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and the odd sketches (as 64-bit words), each with one row per shingle set."""
        sample_indices = np.arange(self.samples, dtype=np.uint64)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        multipliers = mix64(sample_indices).astype(np.uint32) | 1
        min_hashes = np.full((len(sets), self.samples), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                np.minimum(
                    row,
                    (odd_hashes[start : start + _SHINGLES_PER_BATCH] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        samples = mix64(min_hashes + (sample_indices << 32))
        bands = samples[:, : self.bands * self.band_samples].reshape(
            len(sets), self.bands, self.band_samples
        )

        bit_indices = (samples % self.sketch_bits).view(
            np.int64
        ) + self.sketch_bits * np.arange(len(sets))[:, None]
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(sets) * self.sketch_bits
        )
        sketches = (
            np.packbits(flip_counts.astype(np.uint8) & 1)
            .view(np.int64)
            .reshape(len(sets), -1)
        )
        return bands.sum(axis=2).view(np.int64), sketches

    @property
    def usual_distance(self) -> float:
        """The expected Hamming distance between the sketches of two sets at the similarity threshold."""
        return self.sketch_bits / 2 * (1 - math.exp(-2 * self._flips_per_bit))

    @property
    def max_distance(self) -> int:
        """The Hamming distance above which two sets are almost certainly below the similarity threshold."""
        load_factor = self._flips_per_bit
        threshold = self.percent / 100
        collision_variance = (
            self.sketch_bits
            / 4
            * (1 - math.exp(-4 * load_factor) * (1 + 4 * load_factor))
        )
        sampling_variance = (
            4 * math.exp(-4 * load_factor) * self.samples * threshold * (1 - threshold)
        )
        return math.ceil(
            self.usual_distance
            + _SAFETY_DEVIATIONS * math.sqrt(collision_variance + sampling_variance)
        )

    @property
    def _flips_per_bit(self) -> float:
        return 2 * self.samples * (1 - self.percent / 100) / self.sketch_bits

    def are_linked(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Check which candidates meet the exact Jaccard threshold against ``query``. All sets must be non-empty."""
        sizes = np.array([len(candidate) for candidate in candidates])
        shingles = np.concatenate(candidates)
        is_shared = (
            query.take(np.searchsorted(query, shingles), mode="clip") == shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(query) + sizes - intersection_sizes
        )


def hamming_distances(sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between sketches stored as 64-bit words along the last axis."""
    return np.bitwise_count((sketches ^ other_sketches).view(np.uint64)).sum(
        axis=-1, dtype=np.int32
    )
