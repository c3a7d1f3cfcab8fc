"""Dashboard jobs that read raw feeds from ``data_dir``. ``output`` is the warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from stumpline.plans.dashboard import facts
from stumpline.plans.loading.feeds import clean_matches
from stumpline.sources.datasets import read_table, read_tables
from stumpline.sources.warehouse import Warehouse


def publish_ball_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one denormalized row per ball, with match, batter and bowler attributes."""
    feeds = read_tables(spark, data_dir, "deliveries_raw", "matches_raw", "players_raw")
    return facts.publish_ball_facts(*feeds, Warehouse(spark, output))
