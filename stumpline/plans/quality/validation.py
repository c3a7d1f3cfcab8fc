"""Validate records before loading and quarantine those that fail."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, least, when

from stumpline.functions.scoring import in_regular_over, is_wicket
from stumpline.functions.text import known_text
from stumpline.functions.times import is_year, year_substring
from stumpline.operators.latest import all_not_null, deduplicate_records, latest_per_key
from stumpline.session import run_concurrently
from stumpline.sources.schemas import BALL_KEY
from stumpline.sources.warehouse import Warehouse

DECISIVE_RESULTS = ("runs", "wickets")
KNOWN_RESULTS = (*DECISIVE_RESULTS, "tie", "no result")


def match_rules() -> dict[str, Column]:
    """Return named conditions that flag match records likely to distort season or team stats."""
    team1, team2, winner, result = map(
        known_text, ("team1", "team2", "winner", "result")
    )
    return {
        "missing_id": col("id").isNull(),
        "bad_season": col("date").isNull() | ~is_year(year_substring("date")),
        "bad_teams": team1.isNull() | team2.isNull() | (team1 == team2),
        "foreign_winner": winner.isNotNull()
        & ~winner.eqNullSafe(team1)
        & ~winner.eqNullSafe(team2),
        "unknown_result": ~result.isin(*KNOWN_RESULTS),
        "missing_winner": result.isin(*DECISIVE_RESULTS) & winner.isNull(),
    }


def delivery_rules() -> dict[str, Column]:
    """Return named conditions that flag delivery records likely to distort per-over totals."""
    run_columns = ("batter_runs", "extra_runs", "total_runs")
    batter_runs, extra_runs, total_runs = (
        col(name).cast("bigint") for name in run_columns
    )
    batter, bowler, dismissed = map(
        known_text, ("batter", "bowler", "player_dismissed")
    )
    return {
        "missing_key": ~all_not_null(BALL_KEY),
        "bad_over": ~in_regular_over(),
        "missing_runs": ~all_not_null(run_columns),
        "negative_runs": least(*run_columns) < 0,
        "bad_total": total_runs != batter_runs + extra_runs,
        "missing_player": batter.isNull()
        | bowler.isNull()
        | (is_wicket() & dismissed.isNull()),
    }


def with_broken_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``broken_rules``, the names of the rules whose condition is true (not false or null)."""
    violations = (when(condition, name) for name, condition in rules.items())
    return df.withColumn("broken_rules", array_compact(array(*violations)))


def validate(
    df: DataFrame,
    rules: Mapping[str, Column],
    warehouse: Warehouse,
    feed: str,
    id_col: str,
) -> DataFrame:
    """Write each distinct record, unchanged, to ``quarantined_<feed>`` or ``accepted_<feed>``.

    Returns one row per rule violation, with ``record_id``, ``rule`` and the ``id_col`` column.
    """
    is_invalid = reduce(or_, rules.values()).eqNullSafe(True)

    def publish_quarantined() -> DataFrame:
        invalid_df = latest_per_key(df.filter(is_invalid), ["record_id"])
        return warehouse.publish(
            f"quarantined_{feed}", with_broken_rules(invalid_df, rules)
        )

    def publish_accepted() -> DataFrame:
        return warehouse.publish(
            f"accepted_{feed}", deduplicate_records(df, ~is_invalid)
        )

    quarantined_df, _ = run_concurrently(
        warehouse.spark, publish_quarantined, publish_accepted
    )
    return quarantined_df.select(
        "record_id", explode("broken_rules").alias("rule"), id_col
    )
