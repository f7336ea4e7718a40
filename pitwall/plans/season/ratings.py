"""Driver ratings from head-to-head results, using PageRank: each loss transfers rating to the winner.

Sessions are read once and aggregated into win counts per driver pair. The iterations run on that table, which
scales with the number of drivers rather than sessions. Plain iteration converges slowly when groups of drivers
rarely meet, so every few iterates are combined into a better starting vector (reduced rank extrapolation).
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from pitwall.functions.values import normalize_name
from pitwall.operators.latest import get_latest_per_key
from pitwall.schemas import CAR_KEY, LAP_KEY
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise

DAMPING_FACTOR = 0.85
TOLERANCE = 1e-11

_ITERATIONS_PER_CHECKPOINT = 8
_MAX_PASSES = math.ceil(math.log(TOLERANCE * (1 - DAMPING_FACTOR), DAMPING_FACTOR))
_ITERATION_COLUMNS = [f"after_{i}" for i in range(_ITERATIONS_PER_CHECKPOINT + 1)]
_RESIDUAL_EXPRS = [
    f"({current} - {previous})" for previous, current in pairwise(_ITERATION_COLUMNS)
]


def compute_strength_ratings(laps: DataFrame) -> DataFrame:
    """Compute ``wins``, ``losses`` and ``rating`` for every driver with a win or a loss. Ratings sum to 1.

    The base rating and the rating of unbeaten drivers (dangling nodes) are both distributed uniformly, so it is
    enough to solve ``strength = 1 + DAMPING_FACTOR * incoming(strength)`` and normalize the solution.
    """
    matchups = materialise(_count_head_to_head_wins(laps))
    results = matchups.selectExpr(
        "stack(2, winner, duels, 0L, loser, 0L, duels) AS (driver, wins, losses)"
    )
    drivers = materialise(
        results.groupBy("driver").agg(
            F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
        )
    )
    loss_edges = matchups.join(drivers, expr("loser = driver")).selectExpr(
        "driver", "winner", "duels / losses AS share"
    )
    # Zero-weight self-loops keep drivers with no wins in every iteration.
    edges = materialise(loss_edges.union(drivers.selectExpr("driver", "driver", "0D")))
    strengths = drivers.join(
        _iterate_strengths(edges, drivers.select("driver")), "driver"
    )
    total = strengths.agg(F.sum("strength")).scalar()
    return strengths.select(
        "driver", "wins", "losses", (col("strength") / total).alias("rating")
    )


def driver_strength_ratings(spark: SparkSession, data: str) -> DataFrame:
    """Rate drivers across all sessions, giving more weight to wins over strong opponents.

    A car's last lap determines its finishing position and the acronym that identifies its driver.
    """
    return compute_strength_ratings(read_table(spark, data, "stored_laps"))


def _count_head_to_head_wins(laps: DataFrame) -> DataFrame:
    """Count how often each ``winner`` finished ahead of each ``loser``, by self-joining one row per session and car."""
    last_laps = get_latest_per_key(
        laps.select(*LAP_KEY, "position", "name_acronym"), CAR_KEY, ["lap_number"]
    )
    cars = last_laps.select(
        "session_key", "position", normalize_name("name_acronym").alias("driver")
    ).filter("driver != ''")
    winners = cars.toDF("session_key", "ahead", "winner")
    losers = cars.toDF("session_key", "behind", "loser")
    pairs = winners.join(losers, "session_key").filter(
        "ahead < behind AND winner != loser"
    )
    return pairs.groupBy("winner", "loser").agg(count("*").alias("duels"))


def _iterate_strengths(edges: DataFrame, drivers: DataFrame) -> DataFrame:
    """Iterate until the relative change in every strength is at most ``TOLERANCE``."""
    initial = drivers.withColumn(_ITERATION_COLUMNS[0], lit(1 / (1 - DAMPING_FACTOR)))
    unconverged_expr = (
        f"count_if(abs{_RESIDUAL_EXPRS[-1]} > {TOLERANCE} * {_ITERATION_COLUMNS[-1]})"
    )
    product_exprs = [
        f"sum({left} * {right})"
        for i, left in enumerate(_RESIDUAL_EXPRS)
        for right in _RESIDUAL_EXPRS[i:]
    ]
    for _ in range(0, _MAX_PASSES, _ITERATIONS_PER_CHECKPOINT):
        iterates = materialise(_run_iterations(edges, initial))
        n_unconverged, *inner_products = iterates.selectExpr(
            unconverged_expr, *product_exprs
        ).first()
        if not n_unconverged:
            break
        initial = _select_best_iterate(iterates, _solve_mixing_weights(inner_products))
    return iterates.select("driver", col(_ITERATION_COLUMNS[-1]).alias("strength"))


def _run_iterations(edges: DataFrame, strengths: DataFrame) -> DataFrame:
    """Add one column per iteration. Earlier columns are carried forward through each driver's self-loop."""
    for i in range(1, len(_ITERATION_COLUMNS)):
        previous_exprs = (
            f"max(if(winner = driver, {name}, NULL)) AS {name}"
            for name in _ITERATION_COLUMNS[:i]
        )
        update_expr = f"1 + {DAMPING_FACTOR}D * sum({_ITERATION_COLUMNS[i - 1]} * share) AS {_ITERATION_COLUMNS[i]}"
        # Each iteration leaves the strengths partitioned by driver, so with this join it needs only one shuffle.
        contributions = edges.join(strengths.hint("shuffle_hash"), "driver")
        strengths = contributions.groupBy(col("winner").alias("driver")).agg(
            *map(expr, (*previous_exprs, update_expr))
        )
    return strengths


def _solve_mixing_weights(inner_products: list[float]) -> list[float]:
    """Solve for weights that sum to 1 and minimise the combined residual's L2 norm, given pairwise inner products."""
    upper = np.zeros((len(_RESIDUAL_EXPRS), len(_RESIDUAL_EXPRS)))
    upper[np.triu_indices_from(upper)] = inner_products
    gram = upper + np.triu(upper, 1).T
    basis = (np.eye(len(gram)) - np.eye(len(gram))[-1])[:-1]
    free_weights = np.linalg.lstsq(
        basis @ gram @ basis.T, -basis @ gram[-1], rcond=None
    )[0].tolist()
    return [*free_weights, 1 - sum(free_weights)]


def _select_best_iterate(iterates: DataFrame, weights: list[float]) -> DataFrame:
    """Return the extrapolated iterate if its L1 residual is smaller, otherwise the last iterate.

    The fallback preserves the convergence bound of plain iteration.
    """

    def weighted_sum(terms: list[str]) -> Column:
        return sum(weight * expr(term) for weight, term in zip(weights, terms))

    is_better = iterates.select(
        F.sum(F.abs(weighted_sum(_RESIDUAL_EXPRS)))
        < expr(f"sum(abs{_RESIDUAL_EXPRS[-1]})")
    ).first()[0]
    strength = (
        weighted_sum(_ITERATION_COLUMNS[1:])
        if is_better
        else col(_ITERATION_COLUMNS[-1])
    )
    return iterates.select("driver", strength.alias(_ITERATION_COLUMNS[0]))
