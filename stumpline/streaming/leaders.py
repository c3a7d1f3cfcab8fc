"""Streaming leaderboard of the top run scorers per year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, year
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions.numbers import total
from stumpline.functions.times import utc_day
from stumpline.operators.latest import all_not_null
from stumpline.operators.ranking import top_n_per_group
from stumpline.plans.loading.history import Run
from stumpline.plans.records import with_known_text
from stumpline.sources.tables import Table
from stumpline.streaming.runner import StreamRunner

SCORER_LEADERBOARD = "scorer_board"
SCORER_TOTALS = "scorer_totals"

_SCORER_KEY = ["year", "batter"]


def top_scorers(
    deliveries: DataFrame, runner: StreamRunner, k: int = 10
) -> StreamingQuery:
    """Overwrite ``scorer_board`` with the top ``k`` batters per UTC year after each batch.

    Running totals live in Spark's state store, and updated ones are upserted to ``scorer_totals``.
    """
    leaderboard = runner.warehouse.table(SCORER_LEADERBOARD)
    totals_table = runner.warehouse.table(SCORER_TOTALS)
    totals_df = (
        with_known_text(deliveries)
        .filter(all_not_null(["batter", "bowled_at"]))
        .groupBy(year(utc_day("bowled_at")).alias("year"), "batter")
        .agg(total("batter_runs").alias("runs"))
    )

    def publish(_: None, batch: Run) -> None:
        candidates_df = totals_table.written_in(totals_table.made_by(batch.name))
        if leaderboard.latest().number:
            candidates_df = _get_leaderboard_candidates(
                candidates_df, leaderboard.read().drop("position"), totals_table
            )
        leaders_df = top_n_per_group(
            candidates_df, ["year"], [desc("runs"), "batter"], k
        )
        leaderboard.replace(
            leaders_df.select("year", "position", "batter", "runs"), batch=batch.name
        )

    return runner.keep_current(
        totals_df, SCORER_LEADERBOARD, totals_table, _SCORER_KEY, then=publish
    )


def _get_leaderboard_candidates(
    updates_df: DataFrame, leaders_df: DataFrame, totals_table: Table
) -> DataFrame:
    """Return the totals that could appear on the next leaderboard.

    Only a batter whose total changed can displace a leader, so the cost of a batch doesn't grow
    with the number of batters seen. A year is read in full only if a leader's total decreased.
    """
    previous_df = leaders_df.withColumnRenamed("runs", "runs_before")
    decreased_df = updates_df.join(previous_df, _SCORER_KEY).filter(
        col("runs") < col("runs_before")
    )
    years_to_rescan = {row.year for row in decreased_df.collect()}
    candidates_df = updates_df.join(previous_df, _SCORER_KEY, "full").select(
        *_SCORER_KEY, coalesce("runs", "runs_before").alias("runs")
    )
    if not years_to_rescan:
        return candidates_df
    needs_rescan = col("year").isin(years_to_rescan)
    return candidates_df.filter(~needs_rescan).unionByName(
        totals_table.read().filter(needs_rescan)
    )
