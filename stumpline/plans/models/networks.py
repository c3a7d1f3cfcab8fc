"""Ratings and connected components for the match, dismissal and partnership graphs.

The number of teams and players grows with the data, so every step uses DataFrame joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, lit, log

from stumpline.functions.numbers import total
from stumpline.functions.scoring import is_bowlers_wicket
from stumpline.operators.components import (
    connected_components,
    distinct_edges,
    bidirectional_edges,
)
from stumpline.operators.fixed_point import solve_fixed_point
from stumpline.operators.joins import lookup
from stumpline.plans.records import (
    get_current_balls,
    explode_matches_by_team,
    with_known_text,
)
from stumpline.sources.workspace import materialised

# Prior: each team has two wins in four pseudo-matches against a reference team of strength 1.
PRIOR_WINS = 2
PRIOR_MATCHES = 4
# All ratings update simultaneously, so a full step could make two opponents overshoot each other.
STEP_SIZE = 0.8

# PageRank damping factor: the fraction of a player's score sent to the bowlers who dismissed them.
DAMPING = 0.85
BASE_SCORE = 1 - DAMPING
# Number of propagation hops between writes of the scores.
HOPS_PER_STEP = 3


def team_strength(matches: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Fit Bradley-Terry strengths: a team of strength s beats one of strength t with odds s : t.

    The strengths make every team's expected wins equal its actual wins, to within a relative error
    of about ``tolerance``. The prior puts disconnected leagues on a common scale and keeps the
    strengths of unbeaten teams finite.
    """
    fixtures = materialised(
        explode_matches_by_team(matches)
        .filter(col("is_won") | col("is_lost"))
        .groupBy("team", "opponent")
        .agg(count("*").alias("games"), count_if("is_won").alias("wins"))
    )
    initial_state = (
        fixtures.groupBy("team")
        .agg(F.sum("games").alias("played"), F.sum("wins").alias("won"))
        .withColumns({"value": lit(0.0), "weight": col("played") + PRIOR_MATCHES})
    )

    rating, games = col("value"), col("weight")
    expected_fixture_wins = F.sum(
        col("games") * _win_probability(rating - col("rival"))
    ).alias("real_wins")
    expected = col("real_wins") + PRIOR_MATCHES * _win_probability(rating)
    actual = col("won") + PRIOR_WINS
    log_odds_diff = log(actual / (games - actual)) - log(expected / (games - expected))
    # The team with the largest rating error has a win residual at least as large as the prior's
    # contribution to it, so the largest residual gives an error bound for all ratings.
    sensitivity = PRIOR_MATCHES * _win_probability(rating) * _win_probability(-rating)
    update_columns = {
        "proposal": rating + STEP_SIZE * log_odds_diff,
        "error": F.abs(actual - expected) / sensitivity,
    }

    def update_ratings(teams: DataFrame) -> DataFrame:
        ratings = teams.select("team", "value")
        rated_fixtures = lookup(fixtures, ratings, ["team"])
        rated_fixtures = lookup(
            rated_fixtures, ratings.toDF("opponent", "rival"), ["opponent"]
        )
        predicted_wins = rated_fixtures.groupBy("team").agg(expected_fixture_wins)
        return (
            teams.join(predicted_wins, "team")
            .withColumns(update_columns)
            .drop("real_wins")
        )

    solution = solve_fixed_point(initial_state, update_ratings, tolerance)
    return solution.select("team", "played", "won", exp("value").alias("strength"))


def player_duel_rank(deliveries: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Compute PageRank over edges from dismissed batters to bowlers, normalised to a mean of 1.

    Most players never take a wicket, so their scores and contributions are constant. Only edges
    between wicket takers are included in the iteration.

    Redistributing the scores of dangling nodes (players never dismissed) only scales all scores by
    a constant, so it is deferred to the final normalisation, which can double the relative error.
    """
    edges = materialised(
        get_current_balls(deliveries)
        .filter(is_bowlers_wicket() & (col("player_dismissed") != col("bowler")))
        .groupBy(col("player_dismissed").alias("player"), "bowler")
        .count()
    )
    dismissal_counts = edges.groupBy("player").agg(F.sum("count").alias("outs"))
    edge_weight = DAMPING * col("count") / col("outs")
    edges = lookup(edges, _disable_broadcast(dismissal_counts), ["player"]).withColumn(
        "share", edge_weight
    )
    wicket_takers = materialised(
        edges.groupBy(col("bowler").alias("player")).agg(
            F.sum("count").alias("wickets"),
            (BASE_SCORE * F.sum("share")).alias("sure_credit"),
        )
    )
    wicket_taker_edges = lookup(
        edges,
        _disable_broadcast(wicket_takers.select("player")),
        ["player"],
        "left_semi",
    )
    contributions = _compute_rank_contributions(
        wicket_takers, materialised(wicket_taker_edges), tolerance / 2
    )

    scores = (
        contributions.unionByName(dismissal_counts, allowMissingColumns=True)
        .groupBy("player")
        .agg(
            total("wickets").alias("wickets"),
            (BASE_SCORE + total("value")).alias("score"),
        )
    )
    return scores.withColumn(
        "score", col("score") / scores.select(avg("score")).scalar()
    )


def partner_groups(deliveries: DataFrame) -> DataFrame:
    """Find connected components of batting partners, named by their alphabetically first player."""
    edges = materialised(
        distinct_edges(with_known_text(deliveries), "batter", "non_striker")
    )
    degrees = (
        bidirectional_edges(edges).groupBy("node").agg(count("*").alias("partners"))
    )
    members = materialised(degrees.join(connected_components(edges), "node"))
    components = members.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    return lookup(members, components, ["component"]).select(
        col("node").alias("player"), "partners", "group_name", "group_size"
    )


def _compute_rank_contributions(
    wicket_takers: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Compute each wicket taker's incoming PageRank as ``value``, excluding the base score."""
    base_contributions = wicket_takers.select(
        "player", col("sure_credit").alias("proposal")
    )
    edge_contribution = col("proposal") * col("share")
    # The change relative to the constant part of each score gives an error bound for all scores.
    error = F.abs(col("proposal") - col("value")) / (BASE_SCORE + col("sure_credit"))

    def propagate_contributions(state: DataFrame) -> DataFrame:
        contributions = state.select("player", col("value").alias("proposal"))
        for _ in range(HOPS_PER_STEP):
            scored_edges = lookup(
                edges, _disable_broadcast(contributions), ["player"], "inner"
            )
            incoming = scored_edges.select("bowler", edge_contribution)
            contributions = (
                base_contributions.union(incoming)
                .groupBy("player")
                .agg(F.sum("proposal").alias("proposal"))
            )
        return state.join(_disable_broadcast(contributions), "player").withColumn(
            "error", error
        )

    initial_state = wicket_takers.withColumns(
        {"value": col("sure_credit"), "weight": 1 / col("wickets")}
    )
    return solve_fixed_point(initial_state, propagate_contributions, tolerance)


def _disable_broadcast(players: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with one row per player.

    Names compress so well that Spark underestimates the table's size and would otherwise collect
    and broadcast it on every hop.
    """
    return players.hint("shuffle_hash")


def _win_probability(rating_diff: Column) -> Column:
    return 1 / (1 + exp(-rating_diff))
