"""Team, venue and season statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    max_by,
    posexplode,
    struct,
    when,
)

from stumpline.functions import scoring
from stumpline.functions.numbers import lenient_int, safe_ratio, total
from stumpline.operators.ordered import running_sum, with_running_aggregates
from stumpline.operators.ranking import with_rank
from stumpline.plans.cricket.scorecards import over_scores
from stumpline.plans.records import (
    get_current_balls,
    current_matches,
    explode_matches_by_team,
)

POINTS_FOR_WIN = 2
POINTS_FOR_NO_DECISION = 1


def phase_scoring(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Roll up scoring by season, team and phase. ``level`` is the number of grouping columns."""
    rollup_cols = ("season", "batting_team", "phase")
    agg_exprs = {
        "balls": count("*"),
        "runs": total("total_runs"),
        "wickets": count_if(scoring.is_wicket()),
        "boundaries": count_if(scoring.is_boundary()),
    }
    level = len(rollup_cols) - bit_count(grouping_id())
    return (
        get_current_balls(
            deliveries, current_matches(matches).select("match_id", "season"), "left"
        )
        .filter(scoring.in_regular_innings() & scoring.in_regular_over())
        # Pre-aggregate, because a rollup replicates its input once per grouping level.
        .groupBy("match_id", "season", "batting_team", scoring.phase().alias("phase"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .rollup(*rollup_cols)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in agg_exprs))
        .select("level", *rollup_cols, *agg_exprs)
    )


def scoring_by_over(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return run and wicket statistics by season for each over of the first and second innings."""
    return (
        get_current_balls(
            deliveries, current_matches(matches).select("match_id", "season"), "left"
        )
        .filter(scoring.in_regular_innings() & scoring.in_regular_over())
        .transform(over_scores, "season")
        .groupBy("season", "inning", "over")
        .agg(
            count("*").alias("overs"),
            avg("runs").alias("mean_runs"),
            F.max("runs").alias("most_runs"),
            avg("wickets").alias("mean_wickets"),
        )
    )


def rain_impact(matches: DataFrame) -> DataFrame:
    """Compare rain-affected and unaffected matches in each season."""
    return (
        current_matches(matches)
        .groupBy("season", "rained")
        .agg(
            count("*").alias("matches"),
            count_if(col("result") == "wickets").alias("chases_won"),
            count_if(col("result") == "runs").alias("defences_won"),
            avg(lenient_int("target_runs")).alias("mean_target_runs"),
            avg(lenient_int("target_overs")).alias("mean_target_overs"),
        )
    )


def venue_toss_record(matches: DataFrame) -> DataFrame:
    """Count wins for the toss winner and the home team by venue and toss decision."""
    winner = col("winner")
    host_won = winner == col("team1")
    has_winner = host_won | (winner == col("team2"))
    return (
        current_matches(matches)
        .groupBy("venue", "toss_decision")
        .agg(
            count("*").alias("matches"),
            count_if(has_winner).alias("decided"),
            count_if(has_winner & (winner == col("toss_winner"))).alias(
                "toss_winner_wins"
            ),
            count_if(host_won).alias("host_wins"),
        )
        .withColumn("toss_win_rate", safe_ratio("toss_winner_wins", "decided"))
    )


def points_table(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build each season's league standings. Teams with equal points share a position."""
    batting_totals = (
        get_current_balls(deliveries)
        .filter(scoring.in_regular_innings())
        .groupBy("match_id", "batting_team", "bowling_team")
        .agg(
            total("total_runs").alias("runs"),
            count_if(scoring.is_legal()).alias("balls"),
        )
    )
    metric_exprs = {
        f"{metric}_{side}": when(col("side") == index, col(metric))
        for index, side in enumerate(("for", "against"))
        for metric in ("runs", "balls")
    }
    sides = posexplode(array("batting_team", "bowling_team")).alias("side", "team")
    team_totals = (
        batting_totals.select("*", sides)
        .groupBy("match_id", "team")
        .agg(*(F.sum(expr).alias(name) for name, expr in metric_exprs.items()))
    )
    points = (
        when(col("is_won"), POINTS_FOR_WIN)
        .when(col("is_lost"), 0)
        .otherwise(POINTS_FOR_NO_DECISION)
    )
    standings = (
        explode_matches_by_team(matches)
        .filter(col("match_type") == "League")
        .join(team_totals, ["match_id", "team"], "left")
        .groupBy("season", "team")
        .agg(
            *_result_aggregates("won", "lost"),
            F.sum(points).alias("points"),
            scoring.run_rate(F.sum("runs_for"), F.sum("balls_for")).alias("rate_for"),
            scoring.run_rate(F.sum("runs_against"), F.sum("balls_against")).alias(
                "rate_against"
            ),
        )
    )
    return with_rank(standings, ["season"], "points", descending=True).select(
        "season",
        "team",
        "played",
        "won",
        "lost",
        "points",
        "position",
        "rate_for",
        "rate_against",
        (col("rate_for") - col("rate_against")).alias("net_run_rate"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the head-to-head record for each pair of opponents. ``team_a`` sorts first by name."""
    return (
        explode_matches_by_team(matches)
        .filter(col("team") < col("opponent"))
        .groupBy(col("team").alias("team_a"), col("opponent").alias("team_b"))
        .agg(
            *_result_aggregates("a_wins", "b_wins"),
            count_if(~col("is_won") & ~col("is_lost")).alias("undecided"),
            F.max("match_day").alias("last_met"),
        )
    )


def winning_streaks(matches: DataFrame) -> DataFrame:
    """Find each team's longest winning streak (the earliest if tied) and its current streak.

    Uses gaps and islands: wins with the same running count of non-wins belong to the same streak.
    """
    order_cols = ["match_day", "match_id"]
    is_won = col("is_won")
    dated_results = (
        explode_matches_by_team(matches)
        .filter(col("match_day").isNotNull())
        .select("team", *order_cols, is_won)
    )
    streaks = (
        with_running_aggregates(
            dated_results,
            ["team"],
            order_cols,
            setbacks=running_sum((~is_won).cast("int")),
        )
        .groupBy("team", "setbacks")
        .agg(
            count_if(is_won).alias("wins"),
            F.min(when(is_won, col("match_day"))).alias("first_day"),
            F.max(when(is_won, col("match_day"))).alias("last_day"),
        )
    )
    longest = F.max(struct("wins", -col("setbacks"), "first_day", "last_day"))
    return (
        streaks.groupBy("team")
        .agg(
            longest.alias("longest"), max_by("wins", "setbacks").alias("current_streak")
        )
        .select(
            "team",
            col("longest.wins").alias("longest_streak"),
            "longest.first_day",
            "longest.last_day",
            "current_streak",
        )
    )


def _result_aggregates(wins_alias: str, losses_alias: str) -> list[Column]:
    return [
        count("*").alias("played"),
        count_if("is_won").alias(wins_alias),
        count_if("is_lost").alias(losses_alias),
    ]
