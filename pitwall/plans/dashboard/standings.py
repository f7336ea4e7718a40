"""Session standings: the leaderboard, the lap-by-lap race trace and overtakes.

Window partitions here hold one row per car, so their size is bounded by the number of cars
in a session, regardless of the number of laps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    isnotnull,
    lag,
    min_by,
    row_number,
    try_subtract,
)

from pitwall.functions.times import millis_between
from pitwall.operators.latest import get_latest_per_key
from pitwall.operators.nearby import with_bounded_window
from pitwall.schemas import CAR_KEY, DRIVER_DETAILS, LAP_KEY
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise

_SESSION_LAP_KEYS = ["session_key", "lap_number"]


def leaderboard(laps: DataFrame) -> DataFrame:
    """Rank cars as of their latest lap, by highest lap number, then position, then driver number."""
    latest_laps = get_latest_per_key(
        laps.select(*LAP_KEY, "position", *DRIVER_DETAILS),
        CAR_KEY,
        ["lap_number"],
        laps=count("*"),
        start_position=min_by("position", "lap_number"),
        best_position=F.min("position"),
    )
    standings_window = Window.partitionBy("session_key").orderBy(
        desc("lap_number"), "position", "driver_number"
    )
    return latest_laps.select(
        *CAR_KEY,
        row_number().over(standings_window).alias("standing"),
        "laps",
        col("lap_number").alias("last_lap_number"),
        *("position", "start_position", "best_position"),
        try_subtract("start_position", "position").alias("places_gained"),
        *DRIVER_DETAILS,
    )


def session_leaderboard(spark: SparkSession, data: str) -> DataFrame:
    """Compute each car's standing and places gained per session.

    Returns one row per car. Standings have no ties, even if two cars report the same position.
    """
    return leaderboard(read_table(spark, data, "stored_laps"))


def trace(laps: DataFrame) -> DataFrame:
    """Rank cars by start time on each lap, with their gaps to the leader and to the car ahead."""
    lap_window = Window.partitionBy(*_SESSION_LAP_KEYS).orderBy(
        "date_start", "driver_number"
    )
    start_times = {
        "leader_start": first("date_start").over(lap_window),
        "start_ahead": lag("date_start").over(lap_window),
    }
    laps_with_start = laps.filter(isnotnull("date_start"))
    return laps_with_start.withColumns(start_times).select(
        *LAP_KEY,
        "position",
        row_number().over(lap_window).alias("road_order"),
        millis_between("leader_start", "date_start").alias("gap_to_leader_ms"),
        lag("driver_number").over(lap_window).alias("car_ahead"),
        millis_between("start_ahead", "date_start").alias("interval_ms"),
    )


def race_trace(spark: SparkSession, data: str) -> DataFrame:
    """List each car's position lap by lap, with its gap to the leader and to the car ahead.

    Returns one row per lap with a start time. Gaps follow the on-track order, not the reported positions.
    """
    return trace(read_table(spark, data, "stored_laps"))


def passes(laps: DataFrame) -> DataFrame:
    """Find all pairs of cars whose order by position is strictly reversed between consecutive laps.

    An equi-join on rank avoids a cross join of all cars. In every overtake, either the passed car ends at a rank
    that the other moved up through, or the passing car starts at a rank that the other moved down through. Each
    such rank matches one candidate, and the total rank displacement is at most twice the number of overtakes.
    """
    position_changes = materialise(
        _compute_position_changes(laps).filter("passes_someone OR is_passed")
    )

    def explode_join_keys(alias: str, condition: str, ranks_expr: str) -> DataFrame:
        return position_changes.filter(condition).selectExpr(
            *_SESSION_LAP_KEYS,
            f"explode({ranks_expr}) AS place",
            f"struct(*) AS {alias}",
        )

    # Negate previous-lap ranks so that they do not collide with current-lap ranks in the join key.
    gained_ranks_expr = (
        "if(to_place < from_place, sequence(to_place + 1, from_place), array())"
    )
    lost_ranks_expr = "if(to_place > from_place + 1, sequence(-from_place - 1, 1 - to_place), array())"
    passing_cars = explode_join_keys(
        "passing", "passes_someone", f"concat(array(-from_place), {gained_ranks_expr})"
    )
    passed_cars = explode_join_keys(
        "passed", "is_passed", f"concat(array(to_place), {lost_ranks_expr})"
    )
    candidate_pairs = passing_cars.join(passed_cars, [*_SESSION_LAP_KEYS, "place"])
    return candidate_pairs.filter(
        "passing.from_place > passed.from_place AND passing.to_place < passed.to_place"
    ).select(
        *_SESSION_LAP_KEYS,
        col("passing.driver_number").alias("passing_driver"),
        col("passed.driver_number").alias("passed_driver"),
        *("passing.from_position", "passing.to_position", "passing.date_start"),
    )


def overtakes(spark: SparkSession, data: str) -> DataFrame:
    """List every pair of cars that swapped order between consecutive laps, regardless of the cause.

    Returns one row per overtake, attributed to the later lap, so passing three cars produces three rows.
    """
    return passes(read_table(spark, data, "stored_laps"))


def _compute_position_changes(laps: DataFrame) -> DataFrame:
    """Return each car's previous and current lap positions, with consecutive ranks among cars present on both laps.

    Position ties are broken by the position on the other lap, so that only strict swaps reverse the ranks.
    """

    def get_previous_position(car_window: WindowSpec) -> dict[str, Column]:
        return {
            "from_position": F.max("to_position").over(car_window.rangeBetween(-1, -1))
        }

    positions = laps.select(
        *LAP_KEY, "date_start", col("position").alias("to_position")
    )
    position_changes = with_bounded_window(
        positions, CAR_KEY, "lap_number", 1, 0, get_previous_position
    ).filter(isnotnull("from_position"))
    lap_window = Window.partitionBy(*_SESSION_LAP_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_window = lap_window.orderBy(
        "from_position", "to_position", "driver_number"
    )
    current_window = lap_window.orderBy("to_position", "from_position", "driver_number")
    return position_changes.withColumns(
        {
            "from_place": row_number().over(previous_window),
            "to_place": row_number().over(current_window),
            "passes_someone": F.max("to_position").over(previous_window)
            > col("to_position"),
            "is_passed": F.max("from_position").over(current_window)
            > col("from_position"),
        }
    )
