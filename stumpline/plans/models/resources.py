"""Resource model that estimates expected runs from the overs and wickets remaining."""

from collections.abc import Iterable
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from stumpline.functions import scoring
from stumpline.functions.scoring import OVERS_PER_INNINGS, WICKETS_PER_INNINGS
from stumpline.plans.cricket.scorecards import over_scores
from stumpline.plans.records import get_current_balls
from stumpline.sources.datasets import create_local_df

_EXPECTED_RUNS_SCHEMA = (
    "over int, wickets_lost int, observations bigint, expected_runs double"
)


def first_innings_overs(deliveries: DataFrame) -> DataFrame:
    """Return each first-innings over with its runs, wickets and ``wickets_lost`` at its start."""
    cumulative_window = Window.partitionBy("match_id").orderBy("over")
    return (
        get_current_balls(deliveries)
        .filter((col("inning") == 1) & scoring.in_regular_over())
        .transform(over_scores)
        .withColumn(
            "wickets_lost", F.sum("wickets").over(cumulative_window) - col("wickets")
        )
    )


def expected_runs_table(overs: DataFrame) -> DataFrame:
    """Return the expected remaining runs at the start of each over, by wickets lost."""
    return create_local_df(
        overs.sparkSession,
        compute_expected_runs(count_state_transitions(overs)),
        _EXPECTED_RUNS_SCHEMA,
    )


def count_state_transitions(overs: DataFrame, *group_cols: str) -> list[Row]:
    """Collect state transition counts and run totals: at most 20 x 10 x 11 rows per group."""
    next_lost = least(col("wickets_lost") + col("wickets"), lit(WICKETS_PER_INNINGS))
    return (
        overs.filter(col("wickets_lost") < WICKETS_PER_INNINGS)
        .groupBy("over", "wickets_lost", next_lost.alias("next_lost"), *group_cols)
        .agg(count("*").alias("times"), F.sum("runs").alias("runs"))
        .collect()
    )


def compute_expected_runs(
    transitions: Iterable[Row],
) -> list[tuple[int, int, int, float]]:
    """Compute (over, wickets lost, observations, expected runs) per state by backward induction."""
    expected_runs, states = {}, []
    for (over, wickets_lost), group in groupby(
        sorted(transitions, reverse=True), lambda row: row[:2]
    ):
        observations = runs = 0
        for row in group:
            observations += row.times
            runs += row.runs + row.times * expected_runs.get(
                (over + 1, row.next_lost), 0.0
            )
        expected_runs[over, wickets_lost] = runs / observations
        states.append(
            (over, wickets_lost, observations, expected_runs[over, wickets_lost])
        )
    return states


def fit_curves(states: list[tuple[int, int, int, float]]) -> tuple[float, list[float]]:
    """Fit the decay b, and a strength f for each number of wickets lost, by grid search.

    Remaining runs are modelled as proportional to ``f * (1 - exp(-b * overs left / f))``, following
    Duckworth and Lewis (1998). The curves provide estimates for sparse and unobserved states. With
    too few states, fall back to runs proportional to overs and strength to wickets in hand.
    """
    over, wickets_lost, weight, runs = np.array(states, dtype=float).reshape(-1, 4).T
    decay_grid = np.linspace(1e-4, 0.2, 2000)
    overs_left = OVERS_PER_INNINGS - over
    no_wickets_lost = wickets_lost == 0
    strengths = 1 - np.arange(WICKETS_PER_INNINGS) / WICKETS_PER_INNINGS
    if no_wickets_lost.sum() < 2:
        return float(decay_grid[0]), strengths.tolist()

    curves = -np.expm1(-np.outer(decay_grid, overs_left))
    scales = (
        (curves * runs)
        @ (weight * no_wickets_lost)
        / (curves**2 @ (weight * no_wickets_lost))
    )
    best_idx = np.argmin(
        (scales[:, None] * curves - runs) ** 2 @ (weight * no_wickets_lost)
    )
    strength_grid = np.linspace(0.005, 1, 200)[:, None]
    errors = (
        scales[best_idx]
        * strength_grid
        * -np.expm1(-decay_grid[best_idx] * overs_left / strength_grid)
        - runs
    ) ** 2
    for wickets in np.unique(wickets_lost[~no_wickets_lost]).astype(int):
        strengths[wickets] = strength_grid[
            np.argmin(errors @ (weight * (wickets_lost == wickets))), 0
        ]
    return float(decay_grid[best_idx]), np.minimum.accumulate(strengths).tolist()
