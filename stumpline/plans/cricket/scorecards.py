"""Scorecard statistics for each innings.

Every transformation is scoped to a match, so its windows and aggregations reuse one partitioning
by match. Only hot matches, which are too large for a single task, are split across partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    least,
    min_by,
    posexplode,
    struct,
    when,
)

from stumpline.functions import scoring
from stumpline.functions.numbers import total
from stumpline.operators.latest import all_not_null
from stumpline.operators.ordered import (
    row_position,
    sum_after,
    running_sum,
    with_running_aggregates,
)
from stumpline.plans.records import (
    get_current_balls,
    current_matches,
    apply_with_skew_split,
)
from stumpline.sources.schemas import BALL_KEY, BALL_ORDER, INNINGS_KEY, OVER_KEY


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Return each innings' totals and run rate, labelled with its most frequent batting team."""
    agg_exprs = {
        "runs": total("total_runs"),
        "extras": total("extra_runs"),
        "wickets": count_if(scoring.is_wicket()),
        "fours": count_if(scoring.batter_runs() == 4),
        "sixes": count_if(scoring.batter_runs() == 6),
        "legal_balls": count_if(scoring.is_legal()),
    }
    most_frequent_team = min_by("batting_team", struct(-col("votes"), "batting_team"))
    return (
        get_current_balls(deliveries)
        .groupBy(*INNINGS_KEY, "batting_team")
        .agg(
            count("batting_team").alias("votes"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .groupBy(*INNINGS_KEY)
        .agg(
            most_frequent_team.alias("batting_team"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
        .withColumn("run_rate", scoring.run_rate("runs", "legal_balls"))
    )


def batting_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return batting position, runs and dismissal per innings for every striker and non-striker."""
    roles = ("batter", "non_striker", "player_dismissed")
    on_strike, is_dismissed = (
        col("role") == roles.index(r) for r in ("batter", "player_dismissed")
    )
    dismissal_cols = [
        when(is_dismissed, col(name)).alias(name)
        for name in ("dismissal_kind", "bowler")
    ]
    arrival_sort_key = when(~is_dismissed, struct("first_ball", "role"))
    dismissal = when(is_dismissed, struct("first_ball", "dismissal_kind", "bowler"))
    agg_exprs = {
        "runs": F.sum("batter_runs"),
        "balls_faced": count_if(scoring.is_faced()),
        "fours": count_if(scoring.batter_runs() == 4),
        "sixes": count_if(scoring.batter_runs() == 6),
    }

    def build_scorecards(balls: DataFrame, hot: bool) -> DataFrame:
        appearances = (
            balls.select("*", posexplode(array(*roles)).alias("role", "player"))
            .filter(col("player").isNotNull())
            .groupBy(*INNINGS_KEY, "player", "role", *dismissal_cols)
            .agg(
                F.min(scoring.ball_sort_key()).alias("first_ball"),
                *(expr.alias(name) for name, expr in agg_exprs.items()),
            )
        )
        players = (
            appearances.groupBy(*INNINGS_KEY, "player")
            .agg(
                F.min(arrival_sort_key).alias("arrival"),
                F.min(dismissal).alias("dismissal"),
                *(total(when(on_strike, col(name))).alias(name) for name in agg_exprs),
            )
            .filter(col("arrival").isNotNull())
        )
        return with_running_aggregates(
            players, INNINGS_KEY, ["arrival"], hot, position=row_position()
        )

    return apply_with_skew_split(deliveries, build_scorecards).select(
        *INNINGS_KEY,
        "player",
        col("position").cast("int"),
        *agg_exprs,
        col("dismissal").isNotNull().alias("is_out"),
        "dismissal.dismissal_kind",
        "dismissal.bowler",
    )


def bowling_figures(deliveries: DataFrame) -> DataFrame:
    """Return legal balls, maidens, runs conceded, wickets and economy per bowler and innings."""
    is_maiden = (col("legal_balls") >= scoring.BALLS_PER_OVER) & (
        col("runs_conceded") == 0
    )
    return (
        get_current_balls(deliveries)
        .filter(col("bowler").isNotNull())
        .groupBy(*OVER_KEY, "bowler")
        .agg(
            count_if(scoring.is_legal()).alias("legal_balls"),
            F.sum(scoring.runs_conceded()).alias("runs_conceded"),
            count_if(scoring.is_bowlers_wicket()).alias("wickets"),
        )
        .groupBy(*INNINGS_KEY, "bowler")
        .agg(
            F.sum("legal_balls").alias("legal_balls"),
            count_if(is_maiden).alias("maidens"),
            F.sum("runs_conceded").alias("runs_conceded"),
            F.sum("wickets").alias("wickets"),
        )
        .withColumn("economy", scoring.run_rate("runs_conceded", "legal_balls"))
    )


def over_progression(deliveries: DataFrame) -> DataFrame:
    """Return the cumulative innings score after each over.

    In a chase, ``runs_ahead`` is the lead over the first-innings score after the same over.
    """
    first_innings_flag = (col("inning") == 1).cast("int")

    def compute_running_scores(balls: DataFrame, hot: bool) -> DataFrame:
        overs = with_running_aggregates(
            over_scores(balls),
            INNINGS_KEY,
            ["over"],
            hot,
            runs_so_far=running_sum("runs"),
            wickets_so_far=running_sum("wickets"),
        )
        return with_running_aggregates(
            overs,
            ["match_id"],
            ["over", "inning"],
            hot,
            first_score=running_sum(first_innings_flag * col("runs")),
            first_overs=running_sum(first_innings_flag),
            first_overs_left=sum_after(first_innings_flag),
        )

    is_chase = (col("inning") == 2) & (col("first_overs") + col("first_overs_left") > 0)
    return (
        apply_with_skew_split(deliveries, compute_running_scores)
        .withColumn(
            "runs_ahead", when(is_chase, col("runs_so_far") - col("first_score"))
        )
        .drop("first_score", "first_overs", "first_overs_left")
    )


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Split each innings into partnerships by wicket, with the batting pair and closing score."""
    batter_cols = ("batter", "non_striker")
    batting_pair = when(all_not_null(batter_cols), struct(*BALL_ORDER, *batter_cols))
    wicket_no = (col("fallen") - col("fell") + 1).cast("int").alias("wicket_no")

    def aggregate_partnerships(balls: DataFrame, hot: bool) -> DataFrame:
        wicket_flag = scoring.is_wicket().cast("int").alias("fell")
        balls = balls.select(*BALL_KEY, *batter_cols, "total_runs", wicket_flag)
        by_wicket = (
            with_running_aggregates(
                balls, INNINGS_KEY, BALL_ORDER, hot, fallen=running_sum("fell")
            )
            .groupBy(*INNINGS_KEY, wicket_no)
            .agg(
                F.min(batting_pair).alias("pair"),
                total("total_runs").alias("runs"),
                count("*").alias("balls"),
                (F.max("fell") == 0).alias("unbroken"),
            )
        )
        score = running_sum("runs")
        return with_running_aggregates(
            by_wicket, INNINGS_KEY, ["wicket_no"], hot, score_at_end=score
        )

    return apply_with_skew_split(deliveries, aggregate_partnerships).select(
        *INNINGS_KEY,
        "wicket_no",
        least("pair.batter", "pair.non_striker").alias("player_a"),
        greatest("pair.batter", "pair.non_striker").alias("player_b"),
        "runs",
        "balls",
        "score_at_end",
        "unbroken",
    )


def chase_progress(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return runs needed, balls and wickets left, and required rate after each ball of a chase.

    Matches with a missing or unparseable target are excluded.
    """
    targets = (
        current_matches(matches)
        .select(
            "match_id",
            scoring.parse_target(col("target_runs")).alias("target"),
            scoring.overs_as_balls(col("target_overs")).alias("allowed"),
        )
        .dropna()
    )

    def compute_chase_totals(balls: DataFrame, hot: bool) -> DataFrame:
        second_innings = balls.filter(col("inning") == 2).select(
            *BALL_KEY, "total_runs", "extras_type", "is_wicket", "target", "allowed"
        )
        return with_running_aggregates(
            second_innings,
            INNINGS_KEY,
            BALL_ORDER,
            hot,
            scored=running_sum("total_runs"),
            bowled=running_sum(scoring.is_legal().cast("int")),
            lost=running_sum(scoring.is_wicket().cast("int")),
        )

    runs_needed = col("target") - col("scored")
    balls_left = col("allowed") - col("bowled")
    return apply_with_skew_split(deliveries, compute_chase_totals, targets).select(
        "match_id",
        *BALL_ORDER,
        runs_needed.alias("runs_needed"),
        balls_left.alias("balls_left"),
        (scoring.WICKETS_PER_INNINGS - col("lost")).alias("wickets_left"),
        when(
            (runs_needed > 0) & (balls_left > 0),
            scoring.run_rate(runs_needed, balls_left),
        ).alias("required_rate"),
    )


def over_scores(balls: DataFrame, *match_columns: str) -> DataFrame:
    """Aggregate ``runs`` and ``wickets`` for each over in ``balls``, keeping ``match_columns``."""
    return balls.groupBy(*OVER_KEY, *match_columns).agg(
        total("total_runs").alias("runs"),
        count_if(scoring.is_wicket()).alias("wickets"),
    )
