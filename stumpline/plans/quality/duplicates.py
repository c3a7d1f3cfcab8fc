"""Detect likely duplicate player registrations."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    translate,
)

from stumpline.operators.joins import lookup
from stumpline.operators.latest import all_not_null
from stumpline.operators.similar_text import find_similar_pairs
from stumpline.operators.skew import dealt_out, with_salt
from stumpline.plans.records import get_current_players
from stumpline.sources.workspace import checkpoint_df

IDS_PER_BLOCK = 256


def duplicate_player_candidates(players: DataFrame) -> DataFrame:
    """Find all pairs of players with the same ``born`` and names within an edit distance of two.

    Millions of players can share a placeholder date, so names are deduplicated and matched through
    an index rather than pairwise. Players with the same name are salted into blocks, and the block
    pairs are distributed across tasks to avoid skew.
    """
    lowercase_name = translate("name", ascii_uppercase, ascii_lowercase)
    valid_players = checkpoint_df(
        get_current_players(players)
        .filter(all_not_null(["name", "born"]))
        .select("born", lowercase_name.alias("name"), "player_id")
    )
    name_counts = valid_players.groupBy("born", "name").count()
    exact_matches = name_counts.filter(col("count") > 1).select(
        "born",
        *(col("name").alias(col_name) for col_name in ("text_a", "text_b")),
        lit(0).alias("edits")
    )
    blocks = (
        with_salt(valid_players, ["born", "name"], "player_id", IDS_PER_BLOCK)
        .groupBy("born", "name", "part")
        .agg(collect_list("player_id"))
    )
    left_id, right_id = col("one"), col("other")
    return (
        find_similar_pairs(name_counts, ["born"], "name")
        .unionByName(exact_matches)
        .transform(
            lookup, blocks.toDF("born", "text_a", "part_a", "ids_a"), ["born", "text_a"]
        )
        .transform(
            lookup, blocks.toDF("born", "text_b", "part_b", "ids_b"), ["born", "text_b"]
        )
        .transform(dealt_out, "born", "text_a", "part_a", "text_b", "part_b")
        .select(explode("ids_a").alias("one"), "ids_b", "edits")
        .select("one", explode("ids_b").alias("other"), "edits")
        .filter((col("edits") > 0) | (left_id < right_id))
        .select(
            least(left_id, right_id).alias("player_id_a"),
            greatest(left_id, right_id).alias("player_id_b"),
            "edits",
        )
    )
