"""Tests that the models beat their baselines on held-out sessions without target leakage."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pitwall.definitions import get_query_sql
from pitwall.models.categories import SMOOTHING, classify_messages
from pitwall.models.lap_time import forecast_lap_times
from pitwall.models.place_gain import forecast_place_gains
from pitwall.schemas import LANDED_SCHEMAS, LAP_KEY
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.tables import make_dataframe

CUTOFF_LAP = 6


def held_out_sessions(data_dir, table):
    keys = run_sql(
        data_dir, f"SELECT session_key FROM {table} GROUP BY 1 ORDER BY min(id)"
    )["session_key"].to_pylist()
    return keys[-math.ceil(len(keys) / 5) :]


def train_and_predict_categories(spark, train_set, test_messages):
    """Train on (category, message) pairs and return the predicted category for each test message."""
    examples = [
        *((1, *pair) for pair in train_set),
        *((2, None, message) for message in test_messages),
    ]
    rows = [
        (row_id, key, None, category, None, message)
        for row_id, (key, category, message) in enumerate(examples)
    ]
    predictions_df = classify_messages(
        make_dataframe(spark, LANDED_SCHEMAS["stored_control"], rows)
    ).predictions
    return [row["predicted_category"] for row in predictions_df.orderBy("id").collect()]


def reference_naive_bayes(train_set, test_messages):
    """Classify with unpruned naive Bayes, scoring each test message against every category it shares a word with."""
    message_counts = Counter(category for category, _ in train_set)
    word_counts = Counter(
        (category, word)
        for category, message in train_set
        for word in set(message.split())
    )
    word_totals = Counter(category for category, _ in word_counts.elements())
    vocabulary_size = len({word for _, word in word_counts})

    def sort_key(category, words):
        log_ratio = (
            sum(
                round(math.log1p(word_counts[category, word] / SMOOTHING) * 1e9)
                for word in words
            )
            / 1e9
        )
        unseen_log_prob = math.log(
            SMOOTHING / (word_totals[category] + SMOOTHING * vocabulary_size)
        )
        score = (
            math.log(message_counts[category])
            + len(words) * unseen_log_prob
            + log_ratio
        )
        return (
            (0, -score, category)
            if log_ratio
            else (1, -message_counts[category], category)
        )

    return [
        min(sort_key(category, set(text.split())) for category in message_counts)[-1]
        for text in test_messages
    ]


def max_output_rows(plan):
    """Return the largest ``numOutputRows`` metric of any node in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return max_output_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return max_output_rows(plan.plan())
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    row_count = metric.get().value() if metric.isDefined() else 0
    return max(
        [
            row_count,
            *(
                max_output_rows(children.apply(index))
                for index in range(children.size())
            ),
        ]
    )


@pytest.mark.parametrize(
    ("model", "table", "allowed_share"),
    [
        (forecast_lap_times, "stored_laps", 0.9),
        (forecast_place_gains, "stored_laps", 0.97),
        (classify_messages, "stored_control", 0.5),
    ],
)
def test_model_beats_baseline_regardless_of_partitioning(
    spark, sample_data, model, table, allowed_share
):
    df = read_table(spark, sample_data, table)
    predictions_df, score = model(df)
    assert score.rows >= 100
    assert score.model_error <= allowed_share * score.baseline_error
    assert to_sorted_rows(model(df.repartition(5)).predictions) == to_sorted_rows(
        predictions_df
    )


def test_lap_times_are_predicted_for_held_out_laps_after_a_timed_lap(
    spark, awkward_data, tiny_slices
):
    predictions_df = forecast_lap_times(
        read_table(spark, awkward_data, "stored_laps")
    ).predictions
    expected_sql = f"""
        WITH timed AS ({get_query_sql("timed_laps")})
        SELECT session_key, driver_number, lap.lap_number,
            lap.lap_duration AS actual_duration, earlier.lap_duration AS previous_duration
        FROM timed AS lap JOIN timed AS earlier USING (session_key, driver_number)
        WHERE lap.lap_number - 1 = earlier.lap_number
            AND session_key IN {held_out_sessions(awkward_data, "stored_laps")}
    """
    assert_same_rows(
        predictions_df.drop("predicted_duration"), run_sql(awkward_data, expected_sql)
    )
    assert all(
        0 < row["predicted_duration"] < math.inf for row in predictions_df.collect()
    )


def test_gains_are_predicted_for_held_out_laps_with_a_next_lap(spark, awkward_data):
    predictions_df = forecast_place_gains(
        read_table(spark, awkward_data, "stored_laps")
    ).predictions
    expected_sql = f"""
        SELECT session_key, driver_number, lap.lap_number, lap.position, later.position < lap.position AS gained
        FROM stored_laps AS lap JOIN stored_laps AS later USING (session_key, driver_number)
        WHERE lap.lap_number = later.lap_number - 1 AND session_key IN {held_out_sessions(awkward_data, "stored_laps")}
    """
    assert_same_rows(
        predictions_df.drop("gain_probability"), run_sql(awkward_data, expected_sql)
    )
    assert all(0 <= row["gain_probability"] <= 1 for row in predictions_df.collect())


def test_predicted_category_depends_only_on_message_text(spark, awkward_data):
    predictions_df = classify_messages(
        read_table(spark, awkward_data, "stored_control")
    ).predictions
    expected = run_sql(
        awkward_data,
        f"""
        SELECT id, session_key, if(category IS NULL, 'unlabelled', 'test') AS role, category, upper(message) AS words
        FROM stored_control
        WHERE message <> '' AND (category IS NULL OR session_key IN {held_out_sessions(awkward_data, "stored_control")})
        """,
    )
    assert_same_rows(
        predictions_df.drop("predicted_category"), expected.drop_columns("words")
    )
    text_by_id = dict(to_sorted_rows(expected.select(["id", "words"])))
    distinct_predictions = {
        (text_by_id[row["id"]], row["predicted_category"])
        for row in predictions_df.collect()
    }
    assert len(distinct_predictions) == len(set(text_by_id.values()))
    assert all(category is not None for _, category in distinct_predictions)


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (forecast_lap_times, "predicted_duration"),
        (forecast_place_gains, "gain_probability"),
    ],
)
def test_forecast_does_not_leak_future_data(spark, sample_data, model, prediction):
    laps_df = read_table(spark, sample_data, "stored_laps")
    is_held_out = col("session_key").isin(held_out_sessions(sample_data, "stored_laps"))

    def perturb(column, from_lap, expr):
        return when(
            is_held_out & (col("lap_number") >= from_lap), F.expr(expr)
        ).otherwise(col(column))

    perturbed_laps_df = laps_df.withColumns(
        {
            "lap_duration": perturb(
                "lap_duration", CUTOFF_LAP, "lap_duration * (2 + driver_number)"
            ),
            "st_speed": perturb("st_speed", CUTOFF_LAP, "driver_number"),
            "position": perturb("position", CUTOFF_LAP + 1, "100 - position"),
            "date_start": perturb("date_start", CUTOFF_LAP + 1, "NULL"),
        }
    )
    expected_df, actual_df = (
        model(df)
        .predictions.filter(col("lap_number") <= CUTOFF_LAP)
        .select(*LAP_KEY, prediction)
        for df in (laps_df, perturbed_laps_df)
    )
    assert to_sorted_rows(expected_df) == to_sorted_rows(actual_df) != []


def test_classifier_learns_hundreds_of_categories(spark):
    labels = ["".join(letters) for letters in product("abcdefghi", repeat=3)]
    pairs = enumerate(product(range(5), labels))
    rows = [
        (row_id, session, None, label, None, f"NOTE {row_id} ON {label}")
        for row_id, (session, label) in pairs
    ]
    score = classify_messages(
        make_dataframe(spark, LANDED_SCHEMAS["stored_control"], rows)
    ).score
    assert (score.rows, score.model_error) == (len(labels), 0)


@pytest.mark.parametrize("common_messages", [0, 1000])
def test_common_words_do_not_cause_join_explosion(spark, monkeypatch, common_messages):
    labels = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    # The messages are synthetic.
    messages = [f"NOTE ON CAR {label}" for label in labels]
    train_set = [
        *zip(labels, messages, strict=True),
        *[("Other", "NOTE ON CAR 1 AT THE PIT EXIT")] * common_messages,
    ]
    row_counts = []

    def materialise_spy(df):
        materialised_df = materialise(df)
        row_counts.append(max_output_rows(df._jdf.queryExecution().executedPlan()))
        return materialised_df

    monkeypatch.setattr("pitwall.models.categories.materialise", materialise_spy)
    assert train_and_predict_categories(spark, train_set, messages) == labels
    total_words = sum(
        len(message.split())
        for message in [*messages, *(message for _, message in train_set)]
    )
    assert len(labels) <= max(row_counts) <= 2 * total_words


@pytest.mark.parametrize("seed", [1, 2])
def test_category_pruning_does_not_change_predictions(spark, seed):
    rng = random.Random(seed)
    vocabulary = ["".join(letters) for letters in product("abcdefg", repeat=2)]

    def make_text():
        """Generate a synthetic message from Zipf-distributed words, so that a few words are common."""
        weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
        return " ".join(
            rng.choices(vocabulary, weights, k=rng.choice([1, 2, 4, 7, 30]))
        )

    train_set = [
        (f"kind {rank}", make_text())
        for rank in range(1, 150)
        for _ in range(1 + 100 // rank)
    ]
    ties = [
        (rng.choice(["Twin", "twin"]) + category, text)
        for category, text in train_set[-40:]
    ]
    messages = [
        *(make_text() + rng.choice(["", " new"]) for _ in range(600)),
        *(text for _, text in ties),
        "new",
        " ",
    ]
    train_set += [*ties, ("wordless", " ")]
    assert train_and_predict_categories(
        spark, train_set, messages
    ) == reference_naive_bayes(train_set, messages)
