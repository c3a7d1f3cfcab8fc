"""Maintenance jobs that read feeds from a data directory. ``output`` is a warehouse path."""

from pyspark.sql import DataFrame, SparkSession

from stumpline.plans.maintenance import history, repairs
from stumpline.sources.datasets import read_table
from stumpline.sources.warehouse import Warehouse


def player_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a validity period for every change to a player's team, role or average."""
    versions = history.player_history(read_table(spark, data_dir, "players_raw"))
    return Warehouse(spark, output).publish("player_history", versions)


def repair_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag match records for which the standard load derives an incorrect season or rain flag."""
    return repairs.repair_match_dates(read_table(spark, data_dir, "matches_raw"))
