"""Entry points that compute cricket statistics from the raw feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stumpline.plans.cricket import players, scorecards, teams
from stumpline.sources.datasets import read_table, read_tables


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, wickets, extras, boundaries and run rate for each innings."""
    return scorecards.innings_totals(read_table(spark, data_dir, "deliveries_raw"))


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batting scorecard for each innings."""
    return scorecards.batting_scorecards(read_table(spark, data_dir, "deliveries_raw"))


def bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bowling scorecard for each innings."""
    return scorecards.bowling_figures(read_table(spark, data_dir, "deliveries_raw"))


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative innings score after each over."""
    return scorecards.over_progression(read_table(spark, data_dir, "deliveries_raw"))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each innings into its batting partnerships."""
    return scorecards.partnerships(read_table(spark, data_dir, "deliveries_raw"))


def chase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every run chase after each ball."""
    return scorecards.chase_progress(
        *read_tables(spark, data_dir, "deliveries_raw", "matches_raw")
    )


def phase_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring by season, team and innings phase, with subtotals."""
    return teams.phase_scoring(
        *read_tables(spark, data_dir, "deliveries_raw", "matches_raw")
    )


def scoring_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and maximum runs by season, innings and over number."""
    return teams.scoring_by_over(
        *read_tables(spark, data_dir, "deliveries_raw", "matches_raw")
    )


def rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rain-affected and unaffected matches in each season."""
    return teams.rain_impact(read_table(spark, data_dir, "matches_raw"))


def venue_toss_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's win rate by venue and toss decision."""
    return teams.venue_toss_record(read_table(spark, data_dir, "matches_raw"))


def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each season's league standings, with points and net run rate."""
    return teams.points_table(
        *read_tables(spark, data_dir, "matches_raw", "deliveries_raw")
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have played each other."""
    return teams.head_to_head(read_table(spark, data_dir, "matches_raw"))


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest and current winning streaks."""
    return teams.winning_streaks(read_table(spark, data_dir, "matches_raw"))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top five players by runs, sixes and wickets."""
    return players.season_leaders(
        *read_tables(spark, data_dir, "deliveries_raw", "matches_raw")
    )


def batting_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries into career statistics for each batter."""
    return players.batting_careers(read_table(spark, data_dir, "deliveries_raw"))


def bowling_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries into career statistics for each bowler."""
    return players.bowling_careers(read_table(spark, data_dir, "deliveries_raw"))


def fielding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's catches, stumpings and run-outs."""
    return players.fielding_records(read_table(spark, data_dir, "deliveries_raw"))


def batter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's five-match rolling average of runs."""
    return players.batter_form(
        *read_tables(spark, data_dir, "deliveries_raw", "matches_raw")
    )


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate head-to-head statistics for each batter-bowler pair."""
    return players.batter_bowler_matchups(read_table(spark, data_dir, "deliveries_raw"))


def player_of_match_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank player-of-the-match awards."""
    feeds = read_tables(spark, data_dir, "matches_raw", "players_raw")
    return players.player_of_match_awards(*feeds)


def fastest_fifties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all fifties and hundreds by balls faced."""
    return players.fastest_fifties(read_table(spark, data_dir, "deliveries_raw"))
