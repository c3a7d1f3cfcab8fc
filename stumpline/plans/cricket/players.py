"""Player statistics. Deliveries are pre-aggregated by match before aggregating by player."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from stumpline.functions import scoring
from stumpline.functions.numbers import lenient_int, safe_ratio, total
from stumpline.functions.times import is_year
from stumpline.operators.latest import all_not_null
from stumpline.operators.ordered import (
    max_before,
    row_position,
    running_sum,
    with_previous_values,
    with_running_aggregates,
)
from stumpline.operators.ranking import top_n_per_group, with_rank
from stumpline.plans.cricket.scorecards import bowling_figures
from stumpline.plans.records import (
    get_current_balls,
    current_matches,
    get_current_players,
    apply_with_skew_split,
)
from stumpline.sources.schemas import BALL_ORDER, INNINGS_KEY

FIFTY = 50
HUNDRED = 100
FIVE_WICKETS = 5


def season_leaders(
    deliveries: DataFrame, matches: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each season's ``top_n`` players by runs, sixes and wickets, including ties."""
    categories = {
        "runs": ("batter", scoring.batter_runs()),
        "sixes": ("batter", scoring.batter_runs() == 6),
        "wickets": ("bowler", scoring.is_bowlers_wicket()),
    }
    category_structs = (
        struct(
            lit(category).alias("category"),
            col(player_col).alias("player"),
            metric.cast("int").alias("total"),
        )
        for category, (player_col, metric) in categories.items()
    )
    seasons = (
        current_matches(matches).filter(is_year("season")).select("match_id", "season")
    )
    totals = (
        get_current_balls(deliveries, seasons)
        .filter(scoring.in_regular_innings())
        .select("season", inline(array(*category_structs)))
        .filter(col("player").isNotNull() & (col("total") != 0))
        .groupBy("season", "category", "player")
        .agg(F.sum("total").alias("total"))
        .filter(col("total") >= 1)
    )
    return top_n_per_group(
        totals, ["season", "category"], [desc("total")], top_n, with_ties=True
    )


def batting_careers(deliveries: DataFrame) -> DataFrame:
    """Aggregate career statistics for each batter.

    A run-out at the non-striker's end counts as a dismissal; retiring hurt does not.
    """
    dismissed_player = when(
        ~col("dismissal_kind").eqNullSafe("retired hurt"), col("player_dismissed")
    )
    on_strike = col("role") == 0
    score = col("score")
    return (
        get_current_balls(deliveries)
        .filter(scoring.in_regular_innings())
        .select(
            "*", posexplode(array("batter", dismissed_player)).alias("role", "player")
        )
        .filter(col("player").isNotNull())
        .groupBy(*INNINGS_KEY, "player")
        .agg(
            F.sum(when(on_strike, scoring.batter_runs())).alias("score"),
            count_if(on_strike & scoring.is_faced()).alias("balls_faced"),
            count_if(~on_strike).alias("outs"),
        )
        .groupBy(col("player").alias("batter"))
        .agg(
            count(score).alias("innings"),
            F.sum(score).alias("runs"),
            F.max(score).alias("high_score"),
            count_if((score >= FIFTY) & (score < HUNDRED)).alias("fifties"),
            count_if(score >= HUNDRED).alias("hundreds"),
            F.sum("balls_faced").alias("balls_faced"),
            F.sum("outs").alias("outs"),
        )
        .filter(col("innings") > 0)
        .withColumn("average", safe_ratio("runs", "outs"))
        .withColumn("strike_rate", scoring.strike_rate("runs", "balls_faced"))
    )


def bowling_careers(deliveries: DataFrame) -> DataFrame:
    """Aggregate career statistics for each bowler.

    The best innings is the one with the most wickets, with ties broken by fewest runs conceded.
    """
    best_innings = F.min(struct(-col("wickets"), "runs_conceded"))
    sum_cols = ("legal_balls", "maidens", "runs_conceded", "wickets")
    return (
        bowling_figures(deliveries.filter(scoring.in_regular_innings()))
        .groupBy("bowler")
        .agg(
            count("*").alias("innings"),
            *(F.sum(name).alias(name) for name in sum_cols),
            count_if(col("wickets") >= FIVE_WICKETS).alias("five_wicket_innings"),
            F.max("wickets").alias("best_wickets"),
            best_innings["runs_conceded"].alias("best_runs"),
        )
        .withColumn("average", safe_ratio("runs_conceded", "wickets"))
        .withColumn("economy", scoring.run_rate("runs_conceded", "legal_balls"))
    )


def fielding_records(deliveries: DataFrame) -> DataFrame:
    """Count each player's catches, stumpings and run-outs.

    A caught-and-bowled dismissal counts as a catch for the bowler.
    """
    dismissal_kind = col("dismissal_kind")
    conditions = {
        "catches": dismissal_kind.isin("caught", "caught and bowled"),
        "stumpings": dismissal_kind == "stumped",
        "run_outs": dismissal_kind == "run out",
    }
    fielder = when(dismissal_kind == "caught and bowled", col("bowler")).otherwise(
        col("fielder")
    )
    return (
        get_current_balls(deliveries)
        .filter(
            scoring.in_regular_innings()
            & fielder.isNotNull()
            & reduce(or_, conditions.values())
        )
        .groupBy(fielder.alias("fielder"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            count("*").alias("dismissals"),
        )
    )


def batter_form(
    deliveries: DataFrame, matches: DataFrame, window_size: int = 5
) -> DataFrame:
    """Return each batter's runs per match and rolling average over ``window_size`` matches."""
    order_cols = ["match_day", "match_id"]
    scores = (
        get_current_balls(
            deliveries, current_matches(matches).select(*order_cols).dropna()
        )
        .filter(scoring.in_regular_innings() & col("batter").isNotNull())
        .groupBy("batter", *order_cols)
        .agg(total("batter_runs").alias("runs"))
    )
    careers = with_running_aggregates(
        scores,
        ["batter"],
        order_cols,
        match_no=row_position(),
        previous_day=max_before("match_day"),
        previous_best=max_before("runs"),
    )
    recent_runs = aggregate("recent", col("runs"), lambda acc, runs: acc + runs)
    return with_previous_values(
        careers, ["batter"], "match_no", "runs", window_size - 1, "recent"
    ).select(
        "batter",
        "match_id",
        "match_day",
        "runs",
        (recent_runs / (size("recent") + 1)).alias("form"),
        datediff("match_day", "previous_day").alias("days_since_last"),
        coalesce(col("runs") > col("previous_best"), lit(True)).alias("career_best"),
    )


def batter_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """Aggregate head-to-head statistics for each batter-bowler pair."""
    agg_exprs = {
        "balls_faced": count_if(scoring.is_faced()),
        "dots": count_if(scoring.is_faced() & (scoring.batter_runs() == 0)),
        "runs": total("batter_runs"),
        "dismissals": count_if(
            scoring.is_bowlers_wicket() & (col("player_dismissed") == col("batter"))
        ),
    }
    return (
        get_current_balls(deliveries)
        .filter(all_not_null(["batter", "bowler"]))
        .groupBy("match_id", "batter", "bowler")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .groupBy("batter", "bowler")
        .agg(
            count("*").alias("matches"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
        .withColumn("strike_rate", scoring.strike_rate("runs", "balls_faced"))
    )


def player_of_match_awards(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Rank players by player-of-the-match awards. Unmatched IDs are kept with a null name."""
    awards = (
        current_matches(matches)
        .withColumn("player_id", lenient_int("player_id").cast("bigint"))
        .filter(col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            count("*").alias("awards"),
            count_if(col("match_type") == "Final").alias("final_awards"),
        )
    )
    return (
        with_rank(awards, [], "awards", descending=True)
        .join(get_current_players(players), "player_id", "left")
        .select("player_id", "name", "team", "awards", "final_awards", "position")
    )


def fastest_fifties(deliveries: DataFrame) -> DataFrame:
    """Return the ball on which each fifty and hundred was reached, ranked by balls faced."""
    batter_innings_key = [*INNINGS_KEY, "batter"]

    def find_milestones(balls: DataFrame, hot: bool) -> DataFrame:
        faced_flag = scoring.is_faced().cast("int").alias("faced")
        scores = with_running_aggregates(
            balls.dropna(subset="batter").select(
                *batter_innings_key, *BALL_ORDER, "batter_runs", faced_flag
            ),
            batter_innings_key,
            BALL_ORDER,
            hot,
            score=running_sum("batter_runs"),
            balls_faced=running_sum("faced"),
        )
        return (
            scores.withColumn("milestone", explode(lit([FIFTY, HUNDRED])))
            .filter(col("score") >= col("milestone"))
            .groupBy(*batter_innings_key, "milestone")
            .agg(F.min(struct(*BALL_ORDER, "balls_faced")).alias("reached"))
            .select(*batter_innings_key, "milestone", "reached.*")
        )

    milestones = apply_with_skew_split(deliveries, find_milestones)
    return with_rank(milestones, ["milestone"], "balls_faced", descending=False)
