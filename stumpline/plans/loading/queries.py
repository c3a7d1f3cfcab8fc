"""Run individual cleaning steps or full cleaning pipelines on a data directory's raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from stumpline.operators import cleaning
from stumpline.plans.loading import feeds
from stumpline.sources.datasets import read_table
from stumpline.sources.schemas import BALL_KEY


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaned match records as they would be loaded."""
    return feeds.clean_matches(
        feeds.empty_strings_to_null(read_table(spark, data_dir, "matches_raw"))
    )


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaned ball records as they would be loaded, including over totals."""
    deliveries = read_table(spark, data_dir, "deliveries_raw")
    return feeds.clean_deliveries(feeds.empty_strings_to_null(deliveries))


def clean_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaned player records as they would be loaded."""
    return feeds.clean_players(
        feeds.empty_strings_to_null(read_table(spark, data_dir, "players_raw"))
    )


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every string column in the ball feed."""
    return cleaning.trim_strings(read_table(spark, data_dir, "deliveries_raw"))


def year_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the season from each match record's date string."""
    matches = read_table(spark, data_dir, "matches_raw")
    return cleaning.year_from_text(matches.select("record_id", "date"))


def flag_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the rain flag from each match record's ``method``."""
    matches = read_table(spark, data_dir, "matches_raw")
    return cleaning.flag_equals(matches.select("record_id", "method"))


def cast_int_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each match record's manually entered numeric values to int."""
    matches = read_table(spark, data_dir, "matches_raw").select(
        "record_id", *feeds.MATCH_NUMERIC_COLUMNS
    )
    return cleaning.cast_int_lenient(matches, feeds.MATCH_NUMERIC_COLUMNS)


def partition_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball record with the total runs of its over."""
    deliveries = read_table(spark, data_dir, "deliveries_raw")
    return feeds.with_over_totals(
        deliveries.select("record_id", *BALL_KEY, "total_runs")
    )
