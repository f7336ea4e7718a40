"""Quality filters with adaptive thresholds per language and source, implemented in pure Spark SQL.

Each quality signal is aggregated into a per-group quantile sketch: a histogram with geometrically growing buckets
(Masson et al., "DDSketch", VLDB 2019). Sketches merge losslessly by summing counts, so they support map-side
aggregation, roll up from source to language, and can be stored and merged with those of the next crawl. A document
is an outlier if any signal falls far outside the interquantile range of its group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_count,
    ceil,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    grouping_id,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pitwall.llm.frames import (
    unique_column_name,
    bind_once,
    prepare_skew_join_lookup,
    repartition_small_input,
    settle,
)

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
# Adjacent bucket bounds differ by 2%. All values up to _SMALLEST fall into bucket 0.
_GROWTH, _SMALLEST = 1.02, 1e-4


class Signal(NamedTuple):
    """A ratio of two counts. ``least_spread`` is a floor on its interquantile range, for low-variance groups."""

    part: str
    whole: str
    least_spread: float
    may_be_too_low: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 1.0, may_be_too_low=True),
    "symbols": Signal("n_symbols", "word_chars", 0.01),
    "capitals": Signal("n_capitals", "word_chars", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.08),
}


def evaluate_quality(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS, **options: float
) -> DataFrame:
    """Compute quality metrics, fit thresholds on them, and return all rows with quality flags and without ``text``.

    See :func:`compute_quality_metrics`, :func:`compute_thresholds` (which receives ``options``) and
    :func:`apply_thresholds`. Null group keys form their own group. Null or blank text fails the base rules.
    Duplicate rows are all counted and evaluated.
    """
    metrics_df = settle(
        compute_quality_metrics(repartition_small_input(docs)).drop("text")
    )
    return apply_thresholds(
        metrics_df,
        settle(
            compute_thresholds(
                build_quality_sketches(metrics_df, group_cols), group_cols, **options
            )
        ),
        group_cols,
    )


def filter_quality(
    docs: DataFrame, thresholds_df: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return the unmodified rows that pass the base rules and the thresholds from :func:`compute_thresholds`."""
    row_col = unique_column_name(docs, "row")
    metrics_df = compute_quality_metrics(
        docs.select(struct("*").alias(row_col), "text", *group_cols)
    ).drop("text")
    return (
        apply_thresholds(metrics_df, thresholds_df, group_cols)
        .filter("kept")
        .select(f"{row_col}.*")
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the full-text counts used by the quality rules. Words are split on ASCII whitespace; null text has none.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 8-gram that occurs more than once.
    """
    text = coalesce("text", lit(""))
    words_col = unique_column_name(docs, "words")
    lines_col = unique_column_name(docs, "lines")
    split_exprs = {
        words_col: regexp_extract_all(text, lit(_WORD), 0),
        lines_col: F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)),
    }
    counts = {
        "n_words": size(words_col),
        "word_chars": length(array_join(words_col, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines_col),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": bind_once(col(words_col), _count_repeated_words),
    }
    long_counts = {name: count.cast("long") for name, count in counts.items()}
    return (
        docs.withColumns(split_exprs)
        .withColumns(long_counts)
        .drop(words_col, lines_col)
    )


def build_quality_sketches(
    metrics_df: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Count ``documents`` per group, ``signal`` and ``bucket``, excluding documents with no words."""
    signal_values = create_map(
        *(
            item
            for name, signal in SIGNALS.items()
            for item in (lit(name), _signal_ratio(signal))
        )
    )
    signals_df = metrics_df.filter("n_words > 0").select(
        *group_cols, explode(signal_values).alias("signal", "value")
    )
    bucket = ceil(log(greatest(col("value") / _SMALLEST, lit(1.0))) / math.log(_GROWTH))
    return signals_df.groupBy(*group_cols, "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("documents")
    )


def compute_thresholds(
    sketches: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    tail: float = 0.2,
    reach: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Merge any union of sketches and return the ``limits`` of each group with at least ``min_documents``.

    A signal's limits are its ``tail`` and ``1 - tail`` quantiles, each extended by ``reach`` times the range between
    them. ``level`` is the number of group columns a row is grouped by; level 0 is the whole corpus.
    """
    level = (len(group_cols) - bit_count(grouping_id())).alias("level")
    columns = ["signal", "bucket", *group_cols]
    grouping_sets = [columns[: 2 + depth] for depth in range(len(group_cols) + 1)]
    merged_df = sketches.groupingSets(grouping_sets, *columns).agg(
        level, F.sum("documents").alias("documents")
    )

    sketch_window = Window.partitionBy("level", *group_cols, "signal")
    running_total = F.sum("documents").over(sketch_window.orderBy("bucket"))
    total = F.sum("documents").over(sketch_window)
    ranked_df = merged_df.withColumns(
        {"rank": running_total / total, "total": total}
    ).filter(col("total") >= min_documents)
    low, high = (
        _SMALLEST * F.pow(_GROWTH, F.min(when(col("rank") >= quantile, col("bucket"))))
        for quantile in (tail, 1 - tail)
    )
    min_spreads = create_map(
        *(
            lit(item)
            for name, signal in SIGNALS.items()
            for item in (name, signal.least_spread)
        )
    )
    margin = reach * greatest(high - low, min_spreads[col("signal")])
    bounds = struct((low - margin).alias("low"), (high + margin).alias("high")).alias(
        "fences"
    )
    bounds_df = ranked_df.groupBy("level", *group_cols, "signal").agg(bounds)
    pivoted_bounds = (
        F.max(when(col("signal") == name, col("fences"))).alias(name)
        for name in SIGNALS
    )
    return bounds_df.groupBy("level", *group_cols).agg(
        struct(*pivoted_bounds).alias("limits")
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds_df: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (the out-of-range signals) and ``kept`` (true if both checks pass).

    Each row uses the thresholds of its most specific group that has them. If none does, only the base rules apply.
    """
    joined_df = metrics_df
    limit_cols = [
        unique_column_name(metrics_df, f"limits_{level}")
        for level in range(len(group_cols) + 1)
    ]
    global_limits = thresholds_df.filter("level = 0").select("limits").scalar()
    for level in range(1, len(group_cols) + 1):
        join_keys = [
            unique_column_name(metrics_df, f"group_{index}") for index in range(level)
        ]
        level_limits_df = (
            thresholds_df.filter(col("level") == level)
            .select(*group_cols[:level], "limits")
            .toDF(*join_keys, limit_cols[level])
        )
        join_condition = [
            col(group_col).eqNullSafe(col(key))
            for group_col, key in zip(group_cols, join_keys)
        ]
        joined_df = joined_df.join(
            prepare_skew_join_lookup(level_limits_df), join_condition, "left"
        ).drop(*join_keys)
    joined_df = joined_df.withColumn(
        limit_cols[0], coalesce(*reversed(limit_cols[1:]), global_limits)
    )

    def is_outlier(name: str, signal: Signal) -> Column:
        value = _signal_ratio(signal)
        bounds = col(limit_cols[0])[name]
        return (value > bounds["high"]) | (
            (value < bounds["low"]) & lit(signal.may_be_too_low)
        )

    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    outliers = array_compact(
        array(*(when(is_outlier(*entry), entry[0]) for entry in SIGNALS.items()))
    )
    flagged_df = joined_df.withColumns(
        {"base_failed": base_failed, "outliers": outliers}
    ).drop(*limit_cols)
    return flagged_df.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def _signal_ratio(signal: Signal) -> Column:
    return try_divide(signal.part, signal.whole)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Most texts have no duplicate n-gram hashes and skip the exact comparison."""
    ngram_size = REPEAT_WINDOW_WORDS
    ngram_count = size(words) - ngram_size + 1
    starts = sequence(lit(1), ngram_count)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, ngram_size)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, index - 1)["words"],
                get(sorted_ngrams, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, index: least(
                lit(ngram_size), start - get(duplicate_starts, index - 1)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    exact_count = bind_once(
        bind_once(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(ngram_count < 2, 0)
        .when(size(array_distinct(hashes)) == ngram_count, 0)
        .otherwise(exact_count)
    )
