"""Cross-feed consistency checks. Feeds load independently, so consistency is not enforced."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from stumpline.functions.numbers import lenient_int, total
from stumpline.functions.scoring import (
    WICKETS_PER_INNINGS,
    in_regular_innings,
    is_wicket,
    total_runs,
)
from stumpline.functions.text import normalize_text
from stumpline.plans.quality.completeness import find_missing_balls
from stumpline.plans.records import (
    get_current_balls,
    current_matches,
    had_rain,
    with_known_text,
)


def orphan_references(
    matches: DataFrame, deliveries: DataFrame, players: DataFrame
) -> DataFrame:
    """Find match IDs and player names used in one feed but missing from the referenced feed."""
    deliveries = with_known_text(deliveries)
    player_names = with_known_text(players).select("name")
    orphan_dfs = (
        _find_orphans("unknown_match", deliveries, "match_id", matches.select("id")),
        _find_orphans(
            "match_without_balls", matches, "id", deliveries.select("match_id")
        ),
        _find_orphans("unknown_batter", deliveries, "batter", player_names),
        _find_orphans("unknown_bowler", deliveries, "bowler", player_names),
    )
    return reduce(DataFrame.unionByName, orphan_dfs)


def reconcile_targets(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each match's stated target with the one computed from first-innings deliveries."""
    computed_targets = (
        get_current_balls(deliveries)
        .filter(col("inning") == 1)
        .groupBy("match_id")
        .agg((total("total_runs") + 1).alias("counted_target"))
    )
    stated_target = col("stated_target")
    computed_target = col("counted_target")
    status = (
        when(stated_target.isNull(), "no_target")
        .when(computed_target.isNull(), "no_balls")
        .when(col("rained"), "rain")
        .when(stated_target == computed_target, "agrees")
        .otherwise("differs")
    )
    return (
        current_matches(matches)
        .select("match_id", "rained", lenient_int("target_runs").alias("stated_target"))
        .join(computed_targets, "match_id", "left")
        .select("match_id", stated_target, computed_target, status.alias("status"))
    )


def reconcile_results(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each match's stated result and margin with those computed from its deliveries.

    A match with a rain-revised target can't be validated from its innings totals. A mismatch is
    reported as ``incomplete`` if the deliveries feed has a known gap for that match.
    """
    first_total, second_total = (
        F.sum(when(col("inning") == n, total_runs())) for n in (1, 2)
    )
    wickets_in_hand = WICKETS_PER_INNINGS - count_if((col("inning") == 2) & is_wicket())
    result_type = when(first_total > second_total, "runs").when(
        first_total < second_total, "wickets"
    )
    computed_results = (
        get_current_balls(deliveries)
        .groupBy("match_id")
        .agg(
            result_type.when(first_total == second_total, "tie").alias(
                "counted_result"
            ),
            when(first_total > second_total, first_total - second_total)
            .when(first_total < second_total, wickets_in_hand)
            .alias("counted_margin"),
        )
    )
    stated_results = current_matches(matches).select(
        "match_id",
        had_rain().alias("rained"),
        col("result").alias("stated_result"),
        lenient_int("result_margin").alias("stated_margin"),
    )
    gaps = find_missing_balls(deliveries.filter(in_regular_innings()))
    gap_counts = gaps.groupBy("match_id").agg(count("*").alias("gaps"))
    computed_result = normalize_text("counted_result")
    stated_result = normalize_text("stated_result")
    same_margin = (computed_result == "TIE") | (
        col("stated_margin") == col("counted_margin")
    )
    status = (
        when(computed_result.isNull(), "no_balls")
        .when(stated_result == "NORESULT", "abandoned")
        .when(col("rained"), "rain")
        .when((computed_result == stated_result) & same_margin, "agrees")
        .when(col("gaps") > 0, "incomplete")
        .when(computed_result == stated_result, "margin_differs")
        .otherwise("result_differs")
    )
    joined = stated_results.join(computed_results, "match_id", "left").join(
        gap_counts, "match_id", "left"
    )
    return joined.withColumn("status", status).drop("rained", "gaps")


def _find_orphans(
    kind: str, df: DataFrame, key_col: str, reference_df: DataFrame
) -> DataFrame:
    """Find orphan keys by union and aggregation; a join could put all known keys in one task."""
    source_keys = df.select(
        col(key_col).alias("orphan"), "sent_at", lit(False).alias("is_known")
    )
    known_keys = reference_df.toDF("orphan").withColumn("is_known", lit(True))
    key_stats = (
        source_keys.unionByName(known_keys, allowMissingColumns=True)
        .filter(col("orphan").isNotNull())
        .groupBy("orphan")
        .agg(
            count("*").alias("row_count"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("is_known").alias("is_known"),
        )
    )
    return key_stats.filter(~col("is_known")).select(
        lit(kind).alias("kind"),
        col("orphan").cast("string"),
        "row_count",
        "first_sent_at",
    )
