"""Point-in-time check that batters were registered with the team they played for."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    unix_micros,
    when,
)

from stumpline.functions.text import normalize_text
from stumpline.operators.joins import lookup
from stumpline.operators.ordered import max_before, min_after, with_running_aggregates
from stumpline.plans.records import get_current_balls, with_known_text
from stumpline.sources.workspace import checkpoint_df

# How closely a registration matches an appearance, from best to worst.
_MATCH_LEVELS = ("registered", "team_spelling", "no_team", "other_team")
_REGISTRATION_JOIN_KEY = ["name", "fit", "team_key"]
_END_OF_TIME = 2**63 - 1


def check_registrations(deliveries_df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Return batters who played for a team that the player feed didn't list them with at the time.

    A player record is valid from when it was sent until that player's next record. Deliveries
    identify batters by name only, so any player with that name and a valid record at the batter's
    first ball is a candidate. ``finding`` describes the best candidate:

    - ``team_spelling``: registered with that team, but the case or whitespace differs.
    - ``no_team``: registered without a team.
    - ``other_team``: registered with a different team.
    - ``unregistered``: no player with that name was registered.
    """
    appearance_key = ["match_id", "batter", "batting_team"]
    appearances_df = checkpoint_df(
        get_current_balls(deliveries_df)
        .dropna(subset=["batter", "batting_team", "bowled_at"])
        .groupBy(*appearance_key)
        .agg(F.min("bowled_at").alias("batted_at"))
    )
    keyed_appearances_df = appearances_df.select(
        "*",
        unix_micros("batted_at").alias("moment"),
        *_build_join_keys("batter", "batting_team")
    )
    registrations_df = _build_registration_intervals(players_df).select(
        "moment", "held", *_build_join_keys("name", "held.team")
    )
    registrations_df = registrations_df.filter(
        (col("fit") == _MATCH_LEVELS.index("no_team")) == isnull("held.team")
    )

    # Of the registrations started by a given time, only the last to expire needs checking:
    # it is still valid if any of them is.
    timeline_df = (
        registrations_df.unionByName(
            keyed_appearances_df.select(*_REGISTRATION_JOIN_KEY, "moment"),
            allowMissingColumns=True,
        )
        .groupBy(*_REGISTRATION_JOIN_KEY, "moment")
        .agg(F.max("held").alias("held"))
    )
    active_df = (
        with_running_aggregates(
            timeline_df, _REGISTRATION_JOIN_KEY, ["moment"], earlier=max_before("held")
        )
        .select(
            *_REGISTRATION_JOIN_KEY, "moment", greatest("held", "earlier").alias("held")
        )
        .filter(col("held.until") > col("moment"))
    )
    finding = coalesce(
        get(lit(list(_MATCH_LEVELS)), F.min("found")), lit("unregistered")
    )
    return (
        lookup(
            keyed_appearances_df,
            active_df.withColumn("found", col("fit")),
            [*_REGISTRATION_JOIN_KEY, "moment"],
        )
        .groupBy(*appearance_key, "batted_at")
        .agg(
            min_by("held.team", "found").alias("registered_team"),
            finding.alias("finding"),
        )
        .filter(col("finding") != _MATCH_LEVELS[0])
    )


def _build_registration_intervals(players_df: DataFrame) -> DataFrame:
    """Return each record's validity interval (``moment`` to ``held.until``) and ``held.team``.

    A record without a ``player_id`` is never superseded, so its interval is open-ended.
    """
    records_df = (
        with_known_text(players_df)
        .select(
            "player_id",
            "record_id",
            "name",
            "team",
            unix_micros("sent_at").alias("moment"),
        )
        .distinct()
    )
    with_next_df = with_running_aggregates(
        records_df, ["player_id"], ["record_id"], next=min_after("moment")
    )
    valid_until = coalesce(when(isnotnull("player_id"), col("next")), lit(_END_OF_TIME))
    return with_next_df.withColumn("held", struct(valid_until.alias("until"), "team"))


def _build_join_keys(name_col: str, team_col: str) -> list[Column]:
    """Build the registration-to-appearance join keys, exploding to one row per match level."""
    team_keys = array(team_col, normalize_text(team_col), lit(""), lit(""))
    return [
        normalize_text(name_col).alias("name"),
        posexplode(team_keys).alias("fit", "team_key"),
    ]
