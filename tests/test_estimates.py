"""Tests that approximate quantiles stay within their error bounds and ratings match the exact solution."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from pitwall.catalog import JOBS
from pitwall.definitions import get_query_sql
from pitwall.plans.season import ratings as rating_job
from pitwall.plans.season.ratings import DAMPING_FACTOR, compute_strength_ratings
from pitwall.sources.tables import read_table
from tests.comparing import to_sorted_rows, run_sql
from tests.tables import make_data_folder


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, probabilities, values, rank_error):
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (
            probability + rank_error
        ) * len(values)
        assert sum(value <= estimate for value in values) >= (
            probability - rank_error
        ) * len(values)


def test_lap_time_quantiles(spark, data):
    groups = defaultdict(list)
    for session, duration in to_sorted_rows(
        run_sql(data, get_query_sql("timed_laps")).select(
            ["session_key", "lap_duration"]
        )
    ):
        groups["session", session].append(duration)
        groups["all", None].append(duration)
    for scope, session, count, minimum, maximum, *estimates in JOBS[
        "lap_time_quantiles_approx"
    ](spark, data).collect():
        durations = groups.pop((scope, session))
        assert (count, minimum, maximum) == (
            len(durations),
            min(durations),
            max(durations),
        )
        assert_quantiles(estimates, [0.1, 0.5, 0.9], durations, 0.01)
    assert not groups


def test_arrival_delay_quantiles(spark, data):
    delays_sql = f"""
        SELECT source_table, date_trunc('month', arrived_at)::DATE,
            list(trunc((epoch_us(arrived_at) - epoch_us(event_time)) / 1000)::BIGINT)
        FROM ({get_query_sql("arrivals")}) WHERE event_time IS NOT NULL GROUP BY ALL
    """
    groups = {
        (table, month): delays
        for table, month, delays in to_sorted_rows(run_sql(data, delays_sql))
    }
    for table, month, count, maximum, *estimates in JOBS[
        "arrival_delay_quantiles_approx"
    ](spark, data).collect():
        delays = groups.pop((table, month))
        assert (count, maximum) == (len(delays), max(delays))
        assert_quantiles(estimates, [0.5, 0.95, 0.99], delays, 0.002)
    assert not groups


def assert_ratings_match_all_pairs(ratings_df, data_dir):
    finishers_sql = """
        SELECT session_key, lower(trim(name_acronym)) AS driver, position FROM stored_laps
        QUALIFY lap_number = max(lap_number) OVER (PARTITION BY session_key, driver_number) AND driver <> ''
    """
    finishers_by_session = defaultdict(list)
    for session, *finisher in to_sorted_rows(run_sql(data_dir, finishers_sql)):
        finishers_by_session[session].append(finisher)
    pairs = (
        pair
        for finishers in finishers_by_session.values()
        for pair in permutations(finishers, 2)
    )
    win_counts = Counter(
        (a, b)
        for (a, position_a), (b, position_b) in pairs
        if a != b and position_a < position_b
    )
    drivers = sorted({driver for matchup in win_counts for driver in matchup})
    wins = np.array(
        [[win_counts[winner, loser] for loser in drivers] for winner in drivers]
    )
    losses, n = wins.sum(axis=0), len(drivers)
    transition_matrix = np.where(losses > 0, wins / np.maximum(losses, 1), 1 / n)
    expected = np.linalg.solve(
        np.eye(n) - DAMPING_FACTOR * transition_matrix,
        np.full(n, (1 - DAMPING_FACTOR) / n),
    )

    result = sorted(ratings_df.collect())
    assert [row[:3] for row in result] == list(zip(drivers, wins.sum(axis=1), losses))
    assert [row["rating"] for row in result] == pytest.approx(expected, rel=1e-9)


def test_strength_ratings(spark, data):
    assert_ratings_match_all_pairs(JOBS["driver_strength_ratings"](spark, data), data)


def test_ratings_handle_unbeaten_tied_and_duplicate_drivers(spark, tmp_path):
    finishes = [(1, "A", 1), (1, "B", 2), (1, "b ", 3), (1, "C", 3), (1, None, 4)]
    finishes += [(2, "C", 1), (2, "D", 2), (3, "E", 1)]
    laps = [
        {
            "session_key": session,
            "driver_number": car,
            "lap_number": 1,
            "name_acronym": name,
            "position": position,
        }
        for car, (session, name, position) in enumerate(finishes)
    ]
    data_dir = make_data_folder(
        tmp_path, stored_laps=[{**lap, "id": lap["driver_number"]} for lap in laps]
    )
    assert_ratings_match_all_pairs(
        compute_strength_ratings(read_table(spark, data_dir, "stored_laps")), data_dir
    )


def make_head_to_head_laps(matchups):
    """Create lap records with one two-car session per (winner, loser) pair."""
    cars = [
        (session, name, position)
        for session, pair in enumerate(matchups)
        for position, name in enumerate(pair, 1)
    ]
    columns = (
        "id",
        "session_key",
        "driver_number",
        "lap_number",
        "name_acronym",
        "position",
    )
    return [
        dict(zip(columns, (row_id, session, position, 1, name, position)))
        for row_id, (session, name, position) in enumerate(cars)
    ]


def test_ratings_converge_on_long_chain_with_high_fan_in(spark, tmp_path):
    chain = [(f"c{i + 1}", f"c{i}") for i in range(20)]
    data_dir = make_data_folder(
        tmp_path,
        stored_laps=make_head_to_head_laps(
            chain + [("c0", f"f{i}") for i in range(50)]
        ),
    )
    assert_ratings_match_all_pairs(
        compute_strength_ratings(read_table(spark, data_dir, "stored_laps")), data_dir
    )


def test_ratings_converge_quickly_for_loosely_connected_groups(
    spark, tmp_path, monkeypatch
):
    matchups = 30 * [("a", "b"), ("b", "a"), ("x", "y"), ("y", "x")] + [("a", "x")]
    data_dir = make_data_folder(tmp_path, stored_laps=make_head_to_head_laps(matchups))
    monkeypatch.setattr(rating_job, "_MAX_PASSES", 24)
    assert_ratings_match_all_pairs(
        compute_strength_ratings(read_table(spark, data_dir, "stored_laps")), data_dir
    )
