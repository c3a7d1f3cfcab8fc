"""A denormalized fact table with one row per ball, so dashboard queries need no joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from stumpline.functions import bitsets
from stumpline.operators.joins import lookup
from stumpline.operators.latest import all_not_null, latest_per_key
from stumpline.operators.skew import repartition_bounded, split_hot_keys
from stumpline.plans.records import (
    by_season,
    current_matches,
    get_latest_balls,
    with_known_text,
)
from stumpline.sources.schemas import BALL_KEY, OVER_KEY
from stumpline.sources.warehouse import Warehouse

_BALL_COLUMNS = (*BALL_KEY, "batting_team", "batter", "bowler", "total_runs")
_MATCH_COLUMNS = ("season", "venue", "winner")
_ROLES = ("batter", "bowler")


def ball_facts(
    deliveries: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Enrich each ball's latest record with match, batter and bowler attributes, where available.

    Deliveries reference players by name, which is not unique, so the latest player record for each
    name is used.
    """
    player_struct = struct("player_id", "batting_hand", "bowling_style").alias("record")
    player_dim = latest_per_key(with_known_text(players), ["name"]).select(
        "name", player_struct
    )
    match_dim = current_matches(matches).select("match_id", *_MATCH_COLUMNS)

    regular_deliveries, hot_deliveries = split_hot_keys(deliveries, "match_id")
    facts = _join_by_line_up(regular_deliveries, match_dim, player_dim)
    if hot_deliveries is not None:
        facts = facts.unionByName(_join_by_name(hot_deliveries, match_dim, player_dim))
    return facts.select(
        *_BALL_COLUMNS,
        *_MATCH_COLUMNS,
        col("batter_record.player_id").alias("batter_id"),
        "batter_record.batting_hand",
        col("bowler_record.player_id").alias("bowler_id"),
        "bowler_record.bowling_style",
    )


def check_one_row_per_ball(facts: DataFrame, deliveries: DataFrame) -> None:
    """Raise ``ValueError`` unless ``facts`` has exactly one row per source ball and no others."""
    source_keys = deliveries.filter(all_not_null(BALL_KEY)).select(
        *BALL_KEY, col("ball").alias("sent")
    )
    fact_keys = facts.select(*BALL_KEY, zeroifnull("ball").alias("stored"))
    keys_match = bitsets.bitset_agg("sent").eqNullSafe(bitsets.bitset_agg("stored"))
    is_unique = count("stored") == bit_count(bitsets.bitset_agg("stored"))
    mismatch_count = (
        source_keys.unionByName(fact_keys, allowMissingColumns=True)
        .groupBy(*OVER_KEY, bitsets.word_index("ball"))
        .agg((keys_match & is_unique).alias("sound"))
        .filter(~col("sound"))
        .count()
    )
    if mismatch_count:
        raise ValueError(
            f"In {mismatch_count} overs, balls are missing from the facts, doubled or unknown"
        )


def publish_ball_facts(
    deliveries: DataFrame, matches: DataFrame, players: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``ball_facts``, partitioned by season.

    The existing table is left unchanged if validation fails.
    """
    return warehouse.publish(
        "ball_facts",
        ball_facts(deliveries, matches, players),
        by_season(),
        check=lambda staged_facts: check_one_row_per_ball(staged_facts, deliveries),
    )


def _join_by_line_up(
    deliveries: DataFrame, match_dim: DataFrame, player_dim: DataFrame
) -> DataFrame:
    """Join the dimensions using a small per-match player map, so deliveries are shuffled once."""
    line_ups = (
        with_known_text(deliveries)
        .select("match_id", explode(array(*_ROLES)).alias("name"))
        .distinct()
        .transform(lookup, player_dim, ["name"], "inner")
        .groupBy("match_id")
        .agg(map_from_entries(collect_list(struct("name", "record"))).alias("line_up"))
    )
    return (
        get_latest_balls(repartition_bounded(deliveries, "match_id"))
        .join(match_dim, "match_id", "left")
        .join(line_ups, "match_id", "left")
        .withColumns(
            {f"{role}_record": try_element_at("line_up", role) for role in _ROLES}
        )
        .drop("line_up")
    )


def _join_by_name(
    deliveries: DataFrame, match_dim: DataFrame, player_dim: DataFrame
) -> DataFrame:
    """Join the dimensions directly for hot matches, where the number of players is unbounded."""
    balls = lookup(get_latest_balls(deliveries), match_dim, ["match_id"])
    for role in _ROLES:
        balls = lookup(balls, player_dim.toDF(role, f"{role}_record"), [role])
    return balls
