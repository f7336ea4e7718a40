"""Tests comparing the generic operators with brute-force results, using keys skewed enough to be split."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pitwall.operators import slices as slicing
from pitwall.operators.asof import asof_join
from pitwall.operators.components import find_component_roots
from pitwall.operators.intervals import interval_join
from pitwall.operators.joins import (
    MAX_PUSHED_RANGES,
    MAX_PUSHED_VALUES,
    semi_join,
    salted_join,
)
from pitwall.operators.latest import filter_changed_rows
from pitwall.operators.median import exact_medians, with_median_and_spread
from pitwall.operators.nearby import WINDOW_BLOCK_SIZE, with_bounded_window
from pitwall.operators.running import (
    WindowFrame,
    greatest,
    least,
    nearest,
    total,
    with_running_aggregates,
)
from pitwall.operators.runs import aggregate_consecutive_runs
from pitwall.operators.slices import (
    SKEW_THRESHOLD_CONF,
    SLICE_COLUMN,
    SLICE_ROWS_CONF,
    find_slices,
)
from tests.tables import at, make_dataframe

pytestmark = pytest.mark.usefixtures("tiny_slices")

KEYED_SCHEMA = "key string, step int, value int"


@pytest.fixture
def keyed_rows():
    """Return unordered rows that include a hot key, a null key and a single-row key."""
    rng = random.Random(3)
    steps = rng.sample(range(-500, 500), 300)
    rows = [
        (rng.choice(["hot"] * 5 + ["b", None]), step, rng.choice([None, *range(9)]))
        for step in steps
    ]
    return [*rows, ("alone", 1000, 4)]


@pytest.mark.parametrize("span", WindowFrame)
def test_running_aggregates_match_brute_force(spark, keyed_rows, span):
    agg_funcs = {
        "total": total,
        "greatest": greatest,
        "least": least,
        "nearest": nearest,
    }
    aggregates = {
        name: agg_func(col("value"), span) for name, agg_func in agg_funcs.items()
    }
    result = with_running_aggregates(
        make_dataframe(spark, KEYED_SCHEMA, keyed_rows), ["key"], ["step"], **aggregates
    ).collect()
    assert len(result) == len(keyed_rows)
    for key, step, _, *actual in result:
        frames = {
            WindowFrame.BEFORE: range(-999, step),
            WindowFrame.THROUGH: range(-999, step + 1),
            WindowFrame.AFTER: range(step + 1, 9999),
        }
        frame_rows = [
            row
            for row in keyed_rows
            if row[0] == key and row[1] in frames[span] and row[2] is not None
        ]
        values = [
            row[2] for row in sorted(frame_rows, key=lambda row: abs(row[1] - step))
        ]
        assert actual == (
            [sum(values), max(values), min(values), values[0]] if values else [None] * 4
        )


def test_skewed_key_is_split_into_small_slices(spark):
    spark.conf.set(SLICE_ROWS_CONF, "1000")
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id div 30) AS key", "0 AS time", "id"
    )
    slices = find_slices(df, ["key"], ["time", "id"])
    assert (
        slices.numbered(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 3000
    )
    assert df.filter(slices.is_cut).select("key").distinct().collect() == [(-1,)]


def test_only_keys_above_default_skew_threshold_are_split(spark):
    spark.conf.set(SLICE_ROWS_CONF, "1000")
    spark.conf.unset(SKEW_THRESHOLD_CONF)
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id % 10) AS key", "id")
    assert df.filter(find_slices(df, ["key"], ["id"]).is_cut).select(
        "key"
    ).distinct().collect() == [(-1,)]


def test_narrow_projection_of_large_input_is_still_split(spark):
    spark.conf.set(SLICE_ROWS_CONF, "1000")
    wide_df = spark.range(100_000).selectExpr(
        "id", "explode(array(parse_json(string(id)))) AS wide"
    )
    assert find_slices(
        wide_df.selectExpr("is_variant_null(wide) AS key", "id"), ["key"], ["id"]
    ).cuts


def test_split_point_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_CUTS", 20)
    df = spark.range(10_000)
    slices = find_slices(df, [], ["id"])
    assert len(slices.cuts) == 20
    assert (
        slices.numbered(df).groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 2000
    )


def test_asof_join_selects_latest_version_at_or_before_each_event(spark):
    versions = [
        (1, at(1), 1, 5),
        (1, at(3), 2, 7),
        (1, at(2), 3, 9),
        (1, at(3), 4, 4),
        (1, at(40), 5, None),
    ]
    versions += [(None, at(0), 6, 8), (1, None, 7, 8)]
    expected = {
        (1, 0): None,
        (1, 2): (9,),
        (1, 3): (4,),
        (1, 30): (4,),
        (1, 50): (None,),
    }
    expected |= dict.fromkeys([(2, 9), (None, 9), (1, None)])
    events = [
        (car, None if second is None else at(second), 0, second)
        for car, second in expected
    ]
    joined_df = asof_join(
        make_dataframe(spark, "car int, start timestamp, seq int, second int", events),
        make_dataframe(
            spark, "car int, date timestamp, seq int, position int", versions
        ),
        *(["car"], "start", "date", ["seq"], ["position"]),
    )
    assert {
        (row["car"], row["second"]): row["version"] for row in joined_df.collect()
    } == expected


def test_filter_changed_rows_drops_only_consecutive_duplicates(spark):
    df = make_dataframe(
        spark,
        KEYED_SCHEMA,
        [
            ("lap", step, value)
            for step, value in enumerate([9, 9, 8, 9, None, None], 1)
        ],
    )
    assert sorted(
        row["step"]
        for row in filter_changed_rows(df, ["key"], ["step"], ["value"]).collect()
    ) == [1, 3, 4, 5]


def test_medians_are_exact(spark, keyed_rows):
    medians = dict(
        exact_medians(
            make_dataframe(spark, KEYED_SCHEMA, keyed_rows), ["key"], "step", "median"
        ).collect()
    )
    keys = {row[0] for row in keyed_rows}
    assert medians == {
        key: statistics.median(row[1] for row in keyed_rows if row[0] == key)
        for key in keys
    }


def test_median_absolute_deviations_are_exact(spark, keyed_rows):
    valid_rows = [row for row in keyed_rows if row[0]]
    result = with_median_and_spread(
        make_dataframe(spark, KEYED_SCHEMA, valid_rows),
        ["key"],
        "step",
        "median",
        "spread",
    ).collect()
    assert len(result) == len(valid_rows)
    for key, _, _, median, mad in result:
        steps = [row[1] for row in valid_rows if row[0] == key]
        assert (median, mad) == (
            statistics.median(steps),
            statistics.median(abs(step - median) for step in steps),
        )


def test_bounded_window_spans_block_boundaries(spark):
    steps = [
        step
        for edge in (0, WINDOW_BLOCK_SIZE)
        for step in range(edge - 4, edge + 4)
        if step != edge + 1
    ]
    df = make_dataframe(spark, KEYED_SCHEMA, [("car", step, step) for step in steps])
    sums_df = with_bounded_window(
        df,
        ["key"],
        "step",
        2,
        1,
        lambda window: {"sum": F.sum("value").over(window.rangeBetween(-2, 1))},
    )
    expected = [
        (step, sum(other for other in steps if step - 2 <= other <= step + 1))
        for step in steps
    ]
    assert sorted(sums_df.select("step", "sum").collect()) == expected


def test_consecutive_runs_end_at_gaps(spark):
    df = make_dataframe(
        spark,
        KEYED_SCHEMA,
        [("car", step, 0) for step in [*range(-3, 20), 21, *range(30, 50)]],
    )
    runs_df = aggregate_consecutive_runs(
        df, ["key"], "step", first=F.min("step"), last=F.max("step")
    )
    assert sorted(runs_df.collect()) == [
        ("car", -3, 19),
        ("car", 21, 21),
        ("car", 30, 49),
    ]


def test_interval_join_matches_each_pair_once_for_any_interval_length(spark):
    seconds = [-2e9, -1, 0, 0.001, 89.999, 90, 255, 256, 5000, 9e5, 3e8, 9e9]
    lengths_ms = [0, 1, 90_000, 4_090_000, 4_100_000, 10**9, 10**12, 10**15, 2**63 - 1]
    intervals = [
        (1, at(start), length, start)
        for start in (-2e9, 0.0, 255.5)
        for length in lengths_ms
    ]
    events = [(key, at(second), second) for key in (1, 2, None) for second in seconds]
    joined_df = interval_join(
        make_dataframe(
            spark,
            "key int, start timestamp, length bigint, start_second double",
            intervals,
        ),
        make_dataframe(spark, "key int, date timestamp, second double", events),
        *(["key"], "start", "length", "date"),
    )
    expected = [
        (row[3], row[2], time)
        for row in intervals
        for time in seconds
        if 0 <= (time - row[3]) * 1e3 < row[2]
    ]
    assert sorted(
        joined_df.select("start_second", "length", "second").collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    "sessions", [0, 3, MAX_PUSHED_RANGES, MAX_PUSHED_RANGES + 1, MAX_PUSHED_VALUES + 1]
)
def test_semi_join_is_correct_across_pushdown_limits(spark, sessions):
    df = spark.range(70_000).selectExpr("id div 5 AS session", "int(id % 5) AS car")
    expected = [(3 * session, car) for session in range(sessions) for car in (0, 3)]
    keys_df = make_dataframe(
        spark, "session bigint, car int", [*expected, *expected, (None, 1), (1, None)]
    )
    assert sorted(semi_join(df, keys_df).collect()) == expected


def test_salted_join_does_not_drop_or_duplicate_rows(spark, keyed_rows):
    labels_df = make_dataframe(
        spark,
        "key string, label string",
        [("hot", "HOT"), ("alone", "ALONE"), ("unused", "UNUSED")],
    )
    joined_df = salted_join(
        make_dataframe(spark, KEYED_SCHEMA, keyed_rows), labels_df, ["key"], "step"
    )
    expected = [
        (*row, row[0].upper()) for row in keyed_rows if row[0] in ("hot", "alone")
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def test_salted_left_join_keeps_unmatched_rows_with_int_and_bigint_keys(spark):
    df = spark.range(300).selectExpr("nullif(int(id % 3), 2) AS key", "id")
    joined_df = salted_join(
        df,
        make_dataframe(spark, "key bigint, label string", [(0, "zero")]),
        ["key"],
        "id",
        "left",
    )
    assert sorted(joined_df.select("id", "label").collect()) == [
        (i, None if i % 3 else "zero") for i in range(300)
    ]


def test_connected_components_handle_long_chains_cycles_and_stars(spark):
    chain = random.Random(5).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
        *((50, leaf) for leaf in range(20, 40)),
    ]
    roots = dict(
        find_component_roots(
            make_dataframe(spark, "a int, b int", edges), "a", "b"
        ).collect()
    )
    assert roots == {2: 1, 3: 1} | dict.fromkeys(
        [*range(21, 40), 50], 20
    ) | dict.fromkeys(range(101, 160), 100)
