"""Data quality checks on a data directory's raw feeds. ``output`` is a warehouse directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stumpline.plans.loading.feeds import MATCH_NUMERIC_COLUMNS, PLAYER_NUMERIC_COLUMNS
from stumpline.plans.quality import (
    completeness,
    consistency,
    duplicates,
    profiling,
    registrations,
)
from stumpline.plans.quality.validation import delivery_rules, match_rules, validate
from stumpline.sources.datasets import read_table_all_columns, read_table, read_tables
from stumpline.sources.schemas import BALL_KEY
from stumpline.sources.warehouse import Warehouse

# Business key columns of each raw feed.
_RAW_FEED_KEYS = {
    "matches_raw": ("id",),
    "deliveries_raw": BALL_KEY,
    "players_raw": ("player_id",),
}


def validate_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine match records that would distort seasons or team statistics."""
    matches_df = read_table_all_columns(spark, data_dir, "matches_raw")
    return validate(
        matches_df, match_rules(), Warehouse(spark, output), "matches", "id"
    )


def validate_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine delivery records that would distort per-over totals."""
    deliveries_df = read_table_all_columns(spark, data_dir, "deliveries_raw")
    return validate(
        deliveries_df,
        delivery_rules(),
        Warehouse(spark, output),
        "deliveries",
        "match_id",
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values the load jobs' integer casts keep, truncate or silently null out."""
    columns_by_table = {
        "matches_raw": MATCH_NUMERIC_COLUMNS,
        "players_raw": PLAYER_NUMERIC_COLUMNS,
    }
    report_dfs = (
        profiling.cast_loss_report(read_table(spark, data_dir, table), table, columns)
        for table, columns in columns_by_table.items()
    )
    return reduce(DataFrame.unionByName, report_dfs)


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the three feeds."""
    profile_dfs = (
        profiling.profile_text_columns(
            read_table_all_columns(spark, data_dir, table), table
        )
        for table in _RAW_FEED_KEYS
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches and players that are referenced in one feed but missing from another."""
    return consistency.orphan_references(*read_tables(spark, data_dir, *_RAW_FEED_KEYS))


def reconcile_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each match's reported target with its first-innings deliveries."""
    feed_dfs = read_tables(spark, data_dir, "matches_raw", "deliveries_raw")
    return consistency.reconcile_targets(*feed_dfs)


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each match's reported result and margin with the deliveries of both innings."""
    feed_dfs = read_tables(spark, data_dir, "matches_raw", "deliveries_raw")
    return consistency.reconcile_results(*feed_dfs)


def check_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batters who played for a team that they weren't registered with at the time."""
    feed_dfs = read_tables(spark, data_dir, "deliveries_raw", "players_raw")
    return registrations.check_registrations(*feed_dfs)


def correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and latency of corrections by feed and column."""
    report_dfs = (
        completeness.correction_report(read_table(spark, data_dir, table), table, keys)
        for table, keys in _RAW_FEED_KEYS.items()
    )
    return reduce(DataFrame.unionByName, report_dfs)


def find_missing_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overs with missing balls. Their totals are understated until those records arrive."""
    return completeness.find_missing_balls(
        read_table(spark, data_dir, "deliveries_raw")
    )


def duplicate_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players registered under two IDs with the same birth date and nearly the same name."""
    return duplicates.duplicate_player_candidates(
        read_table(spark, data_dir, "players_raw")
    )
