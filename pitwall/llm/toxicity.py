"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document labels alone.

A sentence's score is a logistic function of its words and their byte prefixes (stems), which match inflected forms.
A document is toxic if any sentence is, so its score is the noisy-OR ``1 - prod(1 - p)`` over all its sentences.
Training maximises the likelihood of the document labels under that model. An L1 penalty, stronger for features
with less evidence, favours a sparse set of features that explain many documents. A per-document leak term absorbs
toxic labels that no feature explains; without it, such labels would make every long text score as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, log, when, xxhash64

from pitwall.llm.adam import Adam
from pitwall.llm.batches import (
    distinct,
    concat_bytes,
    lengths_to_offsets,
    iter_byte_slices,
)
from pitwall.llm.frames import with_arrow_columns, repartition_small_input, settle
from pitwall.llm.sampling import sample_texts
from pitwall.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    HashSet,
    Words,
    mix64,
    split_words,
)

THRESHOLD = 0.3

_WORD_CHARACTER = r"[0-9A-Za-z]|[^\x00-\x7F]"
_STEM_BYTES = (4, 5, 6, 7, 8)
_COUNTING_SLICE_BYTES = 2 * 2**20
_MIN_TOXIC_DOCUMENTS, _MIN_EVIDENCE = 2, 3.0
_STEPS, _LEARNING_RATE, _PENALTY = 300, 0.2, 100.0
_FIRST_BIAS, _FIRST_LEAK = -7.0, -6.0
_TOXICITY_SCHEMA = "score double, n_sentences long, offending array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (``cues``), their weights, and the log-odds of a sentence with no matching feature."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 128 * 2**20,
    max_features: int = 8192,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and the texts of those documents.

    The training sample is limited to ``max_documents`` distinct labelled texts and ``max_bytes``. Spark selects the
    ``max_features`` words and stems most associated with the toxic label, and only their occurrences are collected.
    Null ids, null labels and texts without words are ignored, and an id with both labels counts as toxic. If there
    are no toxic examples, the model scores every text 0.
    """
    labels_by_doc = (
        labels.select("doc_id", col("toxic").cast("int")).dropna().groupBy("doc_id")
    )
    sampled_labels = (
        labels_by_doc.agg(F.max("toxic").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled = settle(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    sample = settle(
        sample_texts(
            labelled.filter(col("text").rlike(_WORD_CHARACTER)),
            max_documents,
            max_bytes,
        )
    )
    toxic_rate = sample.agg(avg("label")).first()[0]
    if not toxic_rate:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    vocabulary, evidence = _select_cues(sample, toxic_rate, max_features)
    return ToxicityModel(
        vocabulary,
        *_fit_noisy_or(
            _build_sentence_bags(sample, vocabulary), _PENALTY / evidence**3
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each text's ``score``, ``n_sentences``, and ``offending`` sentence spans with their scores.

    Sentences end at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace. ``offending`` lists those that
    reach ``threshold``, or the top-scoring one if only the whole text does; ``start`` and ``end`` are 0-based code
    point offsets. Each row is scored independently, using only its full text. Null texts and texts without words score 0.
    """

    def score_batch(texts: pa.Array) -> tuple:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.find(model.cues)
        logits = model.bias + np.bincount(
            sentence_idx, model.weights[feature_idx], len(sentences.owners)
        )
        hazards = np.logaddexp(0, logits)
        scores = -np.expm1(
            -np.bincount(sentences.owners, hazards, len(texts)).astype(float)
        )
        offending: list[list] = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero((scores >= threshold) & (scores > 0)):
            probs = -np.expm1(
                -hazards[sentences.first[text_idx] : sentences.first[text_idx + 1]]
            )
            flagged = np.flatnonzero(probs >= min(threshold, probs.max()))
            offending[text_idx] = [
                (*span, prob)
                for span, prob in zip(
                    sentences.spans(text_idx, flagged), probs[flagged]
                )
            ]
        return scores, np.diff(sentences.first), offending

    return with_arrow_columns(
        repartition_small_input(docs), score_batch, _TOXICITY_SCHEMA
    )


class _Sentences:
    """Sentence boundaries for a batch of texts. Text ``i`` starts at sentence index ``first[i]``."""

    def __init__(self, texts: pa.Array):
        self._words = words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        raw = np.frombuffer(concat_bytes(texts, b"\n")[0], np.uint8)
        terminators = np.flatnonzero(
            (raw == ord(".")) | (raw == ord("!")) | (raw == ord("?"))
        )
        ends = np.concatenate(
            (
                [0],
                terminators[raw[terminators + 1] <= ord(" ")],
                np.flatnonzero(raw == ord("\n")),
            )
        )
        self._first_words = distinct(np.searchsorted(words.starts, ends))
        self.owners = words.text_of(self._first_words[:-1])
        self.first = np.searchsorted(self._first_words, words.first)

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and vocabulary index of every feature match, in text order."""
        features = _extract_features(self._words)
        matches, feature_idx = HashSet(vocabulary).find(features.ravel())
        return (
            np.searchsorted(
                self._first_words, matches // features.shape[1], side="right"
            )
            - 1,
            feature_idx,
        )

    def spans(self, text_idx: int, local_idx: np.ndarray) -> list[tuple[int, int]]:
        """Return the code point spans of the given sentences of one text, from first word to last."""
        sentence_idx = self.first[text_idx] + local_idx
        return self._words.spans(
            text_idx,
            self._first_words[sentence_idx],
            self._first_words[sentence_idx + 1] - 1,
        )


def _extract_features(words: Words) -> np.ndarray:
    """Return one row per word: the word hash, then each stem hash (0 if the word is shorter than the stem)."""
    lengths = words.ends - words.starts
    prefixes = words.load(words.starts, lengths)
    stems = [
        mix64(prefixes << (64 - 8 * size)) * (lengths >= size) for size in _STEM_BYTES
    ]
    return np.stack((words.hashes(), *stems), axis=1)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each feature, per label and input slice."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for chunk in iter_byte_slices(texts, _COUNTING_SLICE_BYTES):
                words = split_words(texts[chunk], PUNCTUATION_SPLIT_TABLE)
                features = _extract_features(words)
                doc_features = np.concatenate(
                    [
                        distinct(features[start:end])
                        for start, end in pairwise(words.first)
                    ]
                )
                values, counts = np.unique(
                    doc_features[doc_features != 0].view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    [values, counts, counts * label],
                    names=["feature", "documents", "toxic"],
                )


def _select_cues(
    sample: DataFrame, toxic_rate: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly associated with the toxic label, and their log-likelihood ratios."""
    partial = sample.mapInArrow(
        _count_features, "feature long, documents long, toxic long"
    )
    counts = partial.groupBy("feature").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    documents = col("documents")
    toxic = col("toxic")
    evidence = sum(
        when(count > 0, count * log(count / (documents * rate))).otherwise(0.0)
        for count, rate in ((toxic, toxic_rate), (documents - toxic, 1 - toxic_rate))
    )
    doubles_odds = toxic * (1 - toxic_rate) > 2 * toxic_rate * (documents - toxic)
    is_predictive = (
        (toxic >= _MIN_TOXIC_DOCUMENTS) & doubles_odds & (evidence >= _MIN_EVIDENCE)
    )
    ranked = (
        counts.filter(is_predictive)
        .select("feature", evidence.alias("evidence"))
        .orderBy(desc("evidence"), "feature")
    )
    features, evidence = (
        column.to_numpy() for column in ranked.limit(max_features).toArrow().columns
    )
    order = np.argsort(features.view(np.uint64))
    return features.view(np.uint64)[order], evidence[order]


def _build_sentence_bags(sample: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """Collect one bag per document: its label, sentence count, and the sentence and feature index of each match."""

    def match_features(texts: pa.Array) -> tuple:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.find(vocabulary)
        offsets = np.searchsorted(sentence_idx, sentences.first)
        local_idx = sentence_idx - sentences.first[sentences.owners[sentence_idx]]
        return np.diff(sentences.first), *(
            pa.ListArray.from_arrays(offsets, values)
            for values in (local_idx, feature_idx)
        )

    bags = with_arrow_columns(
        sample,
        match_features,
        "n_sentences long, sentences array<int>, cues array<int>",
    )
    return bags.drop("text").toArrow().sort_by("draw")


def _fit_noisy_or(bags: pa.Table, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the bias. Sentences with no features share one score, so only their count is used."""
    is_toxic = bags["label"].to_numpy() == 1
    bag_sizes = bags["n_sentences"].to_numpy()
    sentence_lists = bags["sentences"].combine_chunks()
    feature_idx = bags["cues"].combine_chunks().flatten().to_numpy()
    bag_offsets = lengths_to_offsets(bag_sizes)
    global_idx = (
        bag_offsets[sentence_lists.value_parent_indices().to_numpy()]
        + sentence_lists.flatten().to_numpy()
    )
    matched_sentences, sentence_idx = np.unique(global_idx, return_inverse=True)
    bag_idx = np.searchsorted(bag_offsets, matched_sentences, side="right") - 1
    unmatched_counts = bag_sizes - np.bincount(bag_idx, minlength=len(bag_sizes))

    weights = np.zeros(len(penalties))
    bias = np.array([_FIRST_BIAS])
    leak = np.array([_FIRST_LEAK])
    optimiser = Adam([weights, bias, leak])
    for step in range(_STEPS):
        # The hazard is -log(1 - p), so a document's hazard is the sum of its sentence hazards.
        hazards = np.logaddexp(
            0, bias + np.bincount(sentence_idx, weights[feature_idx])
        )
        base_hazard = np.logaddexp(0, bias)
        totals = (
            np.bincount(bag_idx, hazards, len(bag_sizes))
            + unmatched_counts * base_hazard
            + np.exp(leak)
        )
        d_totals = np.where(is_toxic, np.exp(-totals) / np.expm1(-totals), 1.0)
        d_logits = d_totals[bag_idx] * -np.expm1(-hazards)
        d_bias = d_logits.sum() + (d_totals * unmatched_counts).sum() * -np.expm1(
            -base_hazard
        )
        d_weights = (
            np.bincount(feature_idx, d_logits[sentence_idx], len(weights)) + penalties
        )
        optimiser.step(
            [d_weights, d_bias, d_totals.sum() * np.exp(leak)],
            _LEARNING_RATE * (1 - step / _STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
