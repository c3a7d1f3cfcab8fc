"""Revised targets for rain-shortened chases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expm1,
    floor,
    get,
    greatest,
    lit,
    when,
)

from stumpline.functions import scoring
from stumpline.functions.numbers import lenient_int, safe_ratio
from stumpline.functions.scoring import (
    BALLS_PER_OVER,
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
)
from stumpline.functions.times import utc_day
from stumpline.operators.joins import lookup
from stumpline.operators.latest import latest_per_key
from stumpline.plans.models import resources
from stumpline.plans.records import current_matches, had_rain
from stumpline.sources.datasets import create_local_df
from stumpline.sources.schemas import BALL_KEY
from stumpline.sources.workspace import checkpoint_df

_FULL_INNINGS_BALLS = BALLS_PER_OVER * OVERS_PER_INNINGS


def rain_revised_targets(
    matches: DataFrame,
    deliveries: DataFrame,
    stoppages: DataFrame,
    margin: float = 0.15,
    min_runs: int = 5,
) -> DataFrame:
    """Compute a fair target for each rain-affected chase and a ``verdict`` on the stated target.

    The fair target scales the first-innings total by the ratio of the two teams' resource shares,
    using curves fitted to unshortened matches from earlier years. If the recorded stoppages
    account for every ball lost from a chase, each stoppage's resource loss is computed from the
    match state at the time and ``by_stoppages`` is true. Otherwise, the chase is assumed to have
    been shortened before it started.

    A stated target is ``too_high`` or ``too_low`` if the difference exceeds both ``margin`` (a
    fraction of the fair target) and ``min_runs``. The ``no_*`` verdicts identify a missing input.
    """
    fixtures = current_matches(matches).select(
        "match_id",
        F.year(coalesce("match_day", utc_day("sent_at"))).alias("year"),
        had_rain().alias("had_rain"),
        (~had_rain() & ~col("result").eqNullSafe("no result")).alias("is_unshortened"),
        lenient_int("target_runs").alias("stated_target"),
        scoring.overs_as_balls(col("target_overs")).alias("balls_allowed"),
    )
    overs = checkpoint_df(
        resources.first_innings_overs(deliveries).join(fixtures, "match_id")
    )
    chases = _with_historical_curves(
        fixtures.filter("had_rain"), overs.filter("is_unshortened")
    )
    first_innings = overs.groupBy("match_id").agg(
        F.sum("runs").alias("first_innings_runs"),
        (_FULL_INNINGS_BALLS - (F.max("over") + 1) * BALLS_PER_OVER).alias(
            "balls_unused"
        ),
        F.sum("wickets").alias("wickets_lost"),
    )

    unused_share = _remaining_resource_share(col("balls_unused"), col("wickets_lost"))
    by_stoppages = (
        col("balls_lost") == _FULL_INNINGS_BALLS - col("balls_allowed")
    ).eqNullSafe(True)
    starting_share = _remaining_resource_share(col("balls_allowed"), lit(0))
    par_score = safe_ratio(
        col("first_innings_runs") * col("chase_share"), "first_share"
    )
    return (
        chases.join(first_innings, "match_id", "left")
        .join(_compute_stoppage_losses(stoppages, chases), "match_id", "left")
        .select(
            "match_id",
            "stated_target",
            "balls_allowed",
            "first_innings_runs",
            when(unused_share < 1, 1 - unused_share).alias("first_share"),
            when(by_stoppages, 1 - col("lost"))
            .otherwise(starting_share)
            .alias("chase_share"),
            by_stoppages.alias("by_stoppages"),
        )
        .withColumn("fair_target", floor(par_score) + 1)
        .withColumn("excess_runs", col("stated_target") - col("fair_target"))
        .withColumn("verdict", _classify_stated_target(margin, min_runs))
    )


def _with_historical_curves(chases: DataFrame, overs: DataFrame) -> DataFrame:
    """Add ``decay`` and ``strengths`` parameters fitted to the years before each chase."""
    transitions = resources.count_state_transitions(overs, "year")
    curves = []
    for (year,) in chases.select("year").distinct().collect():
        states = resources.compute_expected_runs(
            row for row in transitions if row.year < year
        )
        curves.append((year, *resources.fit_curves(states)))
    schema = "year int, decay double, strengths array<double>"
    return chases.join(
        broadcast(create_local_df(chases.sparkSession, curves, schema)), "year"
    )


def _compute_stoppage_losses(stoppages: DataFrame, chases: DataFrame) -> DataFrame:
    """Sum the balls and resource share lost to valid stoppages in each chase."""
    balls_before, balls_after, wickets = map(
        col, ("balls_left", "balls_left_after", "wickets_lost")
    )
    return (
        latest_per_key(stoppages.filter(col("inning") == 2), BALL_KEY)
        .filter(
            balls_after.between(0, balls_before) & (balls_before <= _FULL_INNINGS_BALLS)
        )
        .filter(wickets.between(0, WICKETS_PER_INNINGS - 1))
        .transform(lookup, chases, ["match_id"], "inner")
        .groupBy("match_id")
        .agg(
            F.sum(balls_before - balls_after).alias("balls_lost"),
            F.sum(
                _remaining_resource_share(balls_before, wickets)
                - _remaining_resource_share(balls_after, wickets)
            ).alias("lost"),
        )
    )


def _remaining_resource_share(balls_left: Column, wickets_lost: Column) -> Column:
    """Return a team's remaining scoring resources as a fraction of a full innings."""
    strength = get("strengths", wickets_lost.cast("int"))
    decay = col("decay")
    remaining = strength * expm1(-decay * (balls_left / BALLS_PER_OVER) / strength)
    share = remaining / expm1(-decay * OVERS_PER_INNINGS)
    return when(wickets_lost >= WICKETS_PER_INNINGS, 0.0).otherwise(share)


def _classify_stated_target(margin: float, min_runs: int) -> Column:
    excess = col("excess_runs")
    tolerance = greatest(col("fair_target") * margin, lit(min_runs))
    return (
        when(col("balls_allowed").isNull(), "no_overs")
        .when(col("fair_target").isNull(), "no_first_innings")
        .when(col("stated_target").isNull(), "no_target")
        .when(excess > tolerance, "too_high")
        .when(-excess > tolerance, "too_low")
        .otherwise("fair")
    )
