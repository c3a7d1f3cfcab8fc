"""Model jobs that read raw feeds from a data directory. ``output`` is a warehouse path."""

from pyspark.sql import DataFrame, SparkSession

from stumpline.plans.models import (
    forecasts,
    networks,
    rain,
    resources,
    sketches,
    styles,
)
from stumpline.sources.datasets import read_table, read_tables
from stumpline.sources.warehouse import Warehouse


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by their results and opponent strength, so that leagues can be compared."""
    return networks.team_strength(read_table(spark, data_dir, "matches_raw"))


def player_duel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bowlers using PageRank on the dismissal graph."""
    return networks.player_duel_rank(read_table(spark, data_dir, "deliveries_raw"))


def partner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the batting partnership graph."""
    return networks.partner_groups(read_table(spark, data_dir, "deliveries_raw"))


def expected_runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected remaining runs by over and number of wickets lost."""
    overs = resources.first_innings_overs(read_table(spark, data_dir, "deliveries_raw"))
    return resources.expected_runs_table(overs)


def rain_revised_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fair targets for rain-affected chases and flag stated targets that deviate widely."""
    feeds = read_tables(
        spark, data_dir, "matches_raw", "deliveries_raw", "stoppages_raw"
    )
    return rain.rain_revised_targets(*feeds)


def approx_distinct_batters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct batters by month, year and overall."""
    monthly_sketches = sketches.monthly_batter_sketches(
        read_table(spark, data_dir, "deliveries_raw")
    )
    return sketches.distinct_batters(
        Warehouse(spark, output).publish("batter_sketches", monthly_sketches)
    )


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ball feed latency per team, to help choose streaming watermark delays."""
    return sketches.feed_delay(read_table(spark, data_dir, "deliveries_raw"))


def approx_busiest_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batters with the most ball records (heavy hitters) without counting every player."""
    return sketches.busiest_batters(read_table(spark, data_dir, "deliveries_raw"))


def chase_win_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a win probability model on past chases and score later ones after each over."""
    feeds = read_tables(spark, data_dir, "matches_raw", "deliveries_raw")
    return forecasts.chase_win_model(*feeds, Warehouse(spark, output))


def innings_score_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model to predict a first innings' final score at its halfway point."""
    deliveries = read_table(spark, data_dir, "deliveries_raw")
    return forecasts.innings_score_model(deliveries, Warehouse(spark, output))


def batter_style_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster batters into four styles by their dot-ball and boundary rates."""
    deliveries = read_table(spark, data_dir, "deliveries_raw")
    return styles.batter_style_clusters(deliveries, Warehouse(spark, output))
