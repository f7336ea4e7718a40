"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample. At inference it classifies every byte of a text, and the document's
probabilities are mean-pooled over all positions. Texts are split into consecutive fixed-size windows, so about a
thousand windows can be batched into one matrix multiplication regardless of text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from pitwall.llm.batches import concat_bytes, lengths_to_offsets, concat_ranges
from pitwall.llm.frames import with_arrow_columns, repartition_small_input
from pitwall.llm.gru import (
    PAD,
    Network,
    predict_position_probabilities,
    init_network,
    train,
)
from pitwall.llm.sampling import sample_texts

UNDETERMINED = "und"
MIN_SCORE = 0.5

_LETTER = r"\p{L}"
_WINDOW_BYTES, _WINDOWS_AT_ONCE = 128, 1024
_TRAINING_WINDOW_BYTES = 48
_TRAINING_WINDOWS = 96
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: Network | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. Empty texts get all zeros."""
        data, offsets = _to_lowercase_bytes(texts)
        window_counts = -(-np.diff(offsets) // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + _WINDOW_BYTES * concat_ranges(0, window_counts)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            windows = _windows(
                data, starts[batch], offsets[text_indices[batch] + 1], _WINDOW_BYTES
            )
            np.add.at(
                sums,
                text_indices[batch],
                predict_position_probabilities(self.network, windows).sum(axis=0).T,
            )
        return np.minimum(sums / np.maximum(np.diff(offsets), 1)[:, None], 1)


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 4096,
    max_bytes: int = 16 * 2**20,
    units: int = 8,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using ``units`` units per direction and ``steps`` batches.

    The training sample is balanced across languages and capped at ``max_documents`` distinct texts and ``max_bytes``.
    Rows with no language or no letters are ignored. If no rows remain, the returned model has no languages.
    """
    training_df = labelled_docs.filter(col("text").rlike(_LETTER)).select(
        "text", col("lang").alias("label")
    )
    sample = sample_texts(
        training_df, max_documents, max_bytes, balanced=True
    ).toArrow()
    if not len(sample):
        return LanguageModel((), None)
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    languages, counts = np.unique(sample["label"].to_numpy(), return_counts=True)
    data, offsets = _to_lowercase_bytes(sample["text"].combine_chunks())
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        """Sample windows at random offsets. Some are truncated so the network also learns very short texts."""
        labels = rng.integers(len(languages), size=_TRAINING_WINDOWS)
        text_indices = lengths_to_offsets(counts)[labels] + rng.integers(counts[labels])
        lengths = np.minimum(
            rng.integers(4, 3 * _TRAINING_WINDOW_BYTES, len(text_indices)),
            _TRAINING_WINDOW_BYTES,
        )
        lengths = np.minimum(lengths, offsets[text_indices + 1] - offsets[text_indices])
        starts = rng.integers(
            offsets[text_indices], offsets[text_indices + 1] - lengths, endpoint=True
        )
        return _windows(data, starts, starts + lengths, _TRAINING_WINDOW_BYTES), labels

    network = init_network(units, len(languages), rng)
    train(network, sample_batch, steps, _LEARNING_RATE)
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language as ``lang_pred`` and its mean-pooled probability as ``score``.

    Each row is classified independently, using only its full text. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties go to the first language in
    alphabetical order.
    """

    def predict_batch(texts: pa.Array) -> tuple:
        if not model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        probabilities = model.probabilities(texts)
        predictions = np.array(model.languages, object)[probabilities.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            probabilities.max(axis=1) * has_letter,
        )

    return with_arrow_columns(
        repartition_small_input(docs), predict_batch, "lang_pred string, score double"
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text is in a known language with a probability of at least ``min_score``.

    A model with no languages cannot classify anything, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = concat_bytes(texts)
    return np.frombuffer(data.lower(), np.uint8), offsets


def _windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = starts + np.arange(width)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.int16(PAD))
