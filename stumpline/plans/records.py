"""Deduplicated views of the feeds, with corrections applied.

Feeds contain duplicates, and corrections arrive as new records with a higher ``record_id``. These
views keep the latest record for each match, ball and player, trim strings and convert missing-value
markers to null. Spark prunes any columns that the downstream job doesn't use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from stumpline.functions.text import MISSING_AS_NULL_SQL, normalize_text
from stumpline.functions.times import is_year, parse_day
from stumpline.operators.cleaning import flag_equals, map_string_columns, year_from_text
from stumpline.operators.joins import lookup
from stumpline.operators.latest import latest_per_key
from stumpline.operators.merge import range_buckets
from stumpline.operators.skew import KeyedJob, apply_per_key
from stumpline.sources.schemas import BALL_KEY
from stumpline.sources.tables import Partitioning

# Sized for tables of up to 100 million matches.
MATCHES_PER_BUCKET = 8192


def with_known_text(rows: DataFrame) -> DataFrame:
    """Trim every string column, and convert empty strings and ``NA`` to null."""
    return map_string_columns(rows, MISSING_AS_NULL_SQL)


def current_matches(matches_df: DataFrame) -> DataFrame:
    """Return the latest record for each ``match_id``.

    Includes ``season`` as the load derives it, ``match_day`` and a boolean ``rained`` flag.
    """
    return (
        latest_per_key(matches_df, ["id"])
        .transform(year_from_text)
        .transform(flag_equals)
        .transform(with_known_text)
        .withColumns(
            {"rained": col("rained").isNotNull(), "match_day": parse_day("date")}
        )
        .withColumnRenamed("id", "match_id")
    )


def get_current_players(players_df: DataFrame) -> DataFrame:
    """Return the latest record for each ``player_id``."""
    return with_known_text(latest_per_key(players_df, ["player_id"]))


def get_current_balls(
    deliveries_df: DataFrame, matches_df: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Return the latest record for each ball, optionally joined to ``matches_df``.

    ``matches_df`` must be unique on ``match_id``. Unless a match is a hot key, the result is
    partitioned by match, so neither the join nor a grouping within a match reshuffles the balls.
    """
    return apply_with_skew_split(
        deliveries_df, lambda balls_df, _: balls_df, matches_df, how
    )


def apply_with_skew_split(
    deliveries_df: DataFrame,
    job: KeyedJob,
    matches_df: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run ``job(balls_df, is_hot)`` on the current balls, processing hot keys separately.

    A hot key is a match too large for one task. A real match has a few hundred balls, but a faulty
    producer can send any number under one ID.
    """

    def run_on_latest_balls(records_df: DataFrame, is_hot: bool) -> DataFrame:
        balls_df = get_latest_balls(records_df)
        if matches_df is not None:
            join_fn = lookup if is_hot else DataFrame.join
            balls_df = join_fn(balls_df, matches_df, ["match_id"], how)
        return job(balls_df, is_hot)

    return apply_per_key(deliveries_df, "match_id", run_on_latest_balls)


def get_latest_balls(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest record for each ball, dropping records with a null in any key column."""
    return with_known_text(latest_per_key(deliveries_df, BALL_KEY))


def had_rain() -> Column:
    """Check whether the normalized method is ``D/L``. ``rained`` matches only one spelling."""
    return normalize_text("method").eqNullSafe("D/L")


def has_two_teams() -> Column:
    """Check whether a match has two different teams."""
    return col("team1") != col("team2")


def explode_matches_by_team(matches_df: DataFrame) -> DataFrame:
    """Explode each current match between two teams into a row per ``team``, with ``opponent``."""
    team_pairs = (
        struct(col(team_col).alias("team"), col(opponent_col).alias("opponent"))
        for team_col, opponent_col in (("team1", "team2"), ("team2", "team1"))
    )
    winner = col("winner")
    return (
        current_matches(matches_df)
        .filter(has_two_teams())
        .select("*", inline(array(*team_pairs)))
        .withColumn("is_won", winner.eqNullSafe(col("team")))
        .withColumn("is_lost", winner.eqNullSafe(col("opponent")))
    )


def by_season() -> Partitioning:
    """Partition by year. Seasons derived from malformed dates go to the ``other`` partition."""
    partition_value = when(is_year("season"), col("season")).otherwise("other")
    return Partitioning("season_year", partition_value)


def by_match(bucket_width: int = MATCHES_PER_BUCKET) -> Partitioning:
    """Partition by ``match_id`` range, for ball-level tables that are merge targets."""
    return range_buckets(col("match_id"), bucket_width)
