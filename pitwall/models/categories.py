"""Multinomial naive Bayes classification of race-control messages.

The model is a table of counts per word and category, and messages are scored by joining against it, so there is
no limit on the number of categories or words. Nearly every category shares a common word with nearly every
message, so candidates are pruned using an upper bound on their score before exact scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    log2,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from pitwall.models.holdout import ScoredPredictions, report, split_sessions
from pitwall.operators.joins import splittable
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise

SMOOTHING = 0.01

# Similarly sized categories form a tier with shared bounds. Finer tiers prune more but do not change results.
_TIERS_PER_DOUBLING = 4
# Well above the rounding error of a score, so ties are never pruned.
_TOLERANCE_PER_WORD = 1e-6


def classify_messages(messages: DataFrame) -> ScoredPredictions:
    """Train on the earlier sessions and predict categories for all held-out and unlabelled messages.

    Each message gets the most likely category that shares a word with it, falling back to the majority class.
    """
    tokenised = messages.filter(col("message") != "").select(
        "id", "session_key", "category", _words().alias("words")
    )
    examples = materialise(tokenised.join(split_sessions(messages), "session_key"))
    is_training = ~col("is_held_out") & isnotnull("category")
    training = examples.filter(is_training)
    to_predict = examples.filter(~is_training)
    category_stats = materialise(
        training.groupBy("category").agg(
            count("*").alias("messages"), F.sum(size("words")).alias("all_words")
        )
    )
    majority_class = lit(
        category_stats.agg(
            min_by("category", struct(-col("messages"), "category"))
        ).first()[0]
    )

    top_categories = _predict_top_category(
        to_predict.select("words").distinct(), training, category_stats
    )
    predicted = to_predict.join(splittable(top_categories), "words", "left")
    role = when(isnull("category"), "unlabelled").otherwise("test").alias("role")
    predicted_category = coalesce("likeliest", majority_class).alias(
        "predicted_category"
    )
    predictions = materialise(
        predicted.select("id", "session_key", role, "category", predicted_category)
    )
    prediction_columns = col("predicted_category"), majority_class
    errors = (
        (~col("category").eqNullSafe(column)).cast("double")
        for column in prediction_columns
    )
    return ScoredPredictions(
        predictions,
        report(
            "share of wrong categories", predictions.filter("role = 'test'"), *errors
        ),
    )


def control_category_classifier(spark: SparkSession, data: str) -> DataFrame:
    """Impute missing message categories; the baseline always predicts the majority class.

    Returns one row per ``unlabelled`` message and per held-out ``test`` message. Both error rates are logged.
    """
    return classify_messages(read_table(spark, data, "stored_control")).predictions


def _words() -> Column:
    """Tokenise the full message into distinct case-folded words, mapping all numbers to one token."""
    normalised = regexp_replace(lower(upper("message")), r"\p{N}+", "0")
    return sort_array(
        array_distinct(regexp_extract_all(normalised, lit(r"[\p{L}\p{M}]+|\S"), 0))
    )


def _predict_top_category(
    texts: DataFrame, training: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Return the highest-scoring category for each text, breaking ties by ascending category.

    The most frequent category for each word is scored first. The best such score is the lower bound for pruning.
    """
    model = _fit_naive_bayes(training, category_stats)
    texts = materialise(texts.withColumn("text", monotonically_increasing_id()))
    tokens = texts.select(
        "text", size("words").alias("length"), explode("words").alias("word")
    )
    top_per_word = model.groupBy("word").agg(
        max_by("category", struct("gain", "category")).alias("category")
    )
    initial_scores = _score_candidates(
        tokens.join(splittable(top_per_word), "word"), tokens, model
    )
    lower_bound = F.max(col("score") - col("length") * _TOLERANCE_PER_WORD).alias(
        "floor"
    )
    lower_bounds = materialise(initial_scores.groupBy("text").agg(lower_bound))
    scores = _score_candidates(
        _find_candidate_categories(tokens.join(lower_bounds, "text"), model),
        tokens,
        model,
    )
    top_category = min_by("category", struct(-col("score"), "category")).alias(
        "likeliest"
    )
    return (
        scores.groupBy("text")
        .agg(top_category)
        .join(texts, "text")
        .select("words", "likeliest")
    )


def _fit_naive_bayes(training: DataFrame, category_stats: DataFrame) -> DataFrame:
    """Return the scoring terms for each (word, category) pair seen in training.

    ``top_gain`` is an upper bound on a category's per-word gain: that of a word present in all its messages.
    """
    counts = materialise(
        training.select("category", explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    vocabulary_size = counts.agg(count_distinct("word")).scalar()
    size_buckets = (
        floor(log2(name) * _TIERS_PER_DOUBLING).alias(name)
        for name in ("messages", "all_words")
    )
    terms = [
        log("messages").alias("prior"),
        log(SMOOTHING / (col("all_words") + SMOOTHING * vocabulary_size)).alias(
            "unseen"
        ),
        _log_likelihood_gain("count").alias("gain"),
        _log_likelihood_gain("messages").alias("top_gain"),
        struct(*size_buckets).alias("tier"),
    ]
    return materialise(
        counts.join(category_stats, "category").select("word", "category", *terms)
    )


def _log_likelihood_gain(count_column: str) -> Column:
    # Decimal sums are order-independent, which keeps predictions deterministic.
    return log1p(col(count_column) / SMOOTHING).cast("decimal(14, 9)")


def _category_score(total_gain: Column) -> Column:
    """Compute a category's score as if all words were unseen, then add the gains of the words seen in training."""
    return col("prior") + col("length") * col("unseen") + total_gain


def _score_candidates(
    candidates: DataFrame, tokens: DataFrame, model: DataFrame
) -> DataFrame:
    """Compute the exact ``score`` of each distinct (``text``, ``category``) candidate pair."""
    pairs = _repartition_by_text(candidates.select("text", "category")).distinct()
    matched = _repartition_by_text(
        pairs.join(tokens, "text").join(model, ["word", "category"])
    )
    return matched.groupBy("text", "length", "category", "prior", "unseen").agg(
        _category_score(F.sum("gain")).alias("score")
    )


def _find_candidate_categories(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Return a superset of the categories that share a word with each text and reach its lower bound, ``floor``.

    Each category is found via the rarest word it shares with the text, since only that word and more frequent ones
    can add to its score. A (word, tier) pair is pruned if even the tier's maximum terms cannot reach the bound.
    """
    max_terms = (
        F.max(term).alias(term) for term in ("prior", "unseen", "gain", "top_gain")
    )
    tiers = model.groupBy("word", "tier").agg(
        count("*").alias("categories"), *max_terms
    )
    can_reach_bound = _category_score(
        col("length") * col("top_gain").cast("double")
    ) >= col("floor")
    candidate_tiers = _repartition_by_text(
        tokens.join(splittable(tiers), "word").filter(can_reach_bound)
    )
    frequency_window = Window.partitionBy("text", "tier").orderBy(
        desc("categories"), "word"
    )
    bounded = candidate_tiers.withColumn(
        "ceiling", _category_score(F.sum("gain").over(frequency_window))
    )
    return (
        bounded.filter("ceiling >= floor")
        .select("text", "word", "tier")
        .join(model, ["word", "tier"])
    )


def _repartition_by_text(joined: DataFrame) -> DataFrame:
    """Rebalance join output before aggregation, since the join's tasks are sized for its smaller inputs.

    A plain repartition would be optimised away after a broadcast join whose input is already partitioned by text.
    """
    return joined.hint("rebalance", "text")
