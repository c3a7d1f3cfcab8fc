"""Streaming aggregation of live innings scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions import scoring
from stumpline.functions.numbers import total
from stumpline.operators.latest import all_not_null, latest_per_key
from stumpline.operators.merge import IS_STORED, merge_into
from stumpline.plans.loading.history import Run
from stumpline.plans.records import MATCHES_PER_BUCKET, by_match
from stumpline.sources.schemas import BALL_KEY, INNINGS_KEY
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming.runner import StreamRunner

LIVE_BALLS = "live_balls"
SCORE_UPDATES = "score_updates"


def live_scores(
    deliveries: DataFrame, runner: StreamRunner, bucket_width: int = MATCHES_PER_BUCKET
) -> StreamingQuery:
    """Append the innings scores changed by each micro-batch to ``score_updates``.

    Corrections can arrive arbitrarily late, so the latest record of every ball is retained.
    Each batch upserts the changed balls and re-aggregates only the affected innings.
    """
    warehouse = runner.warehouse
    balls_table = warehouse.table(LIVE_BALLS, by_match(bucket_width))

    def process_batch(batch_df: DataFrame, batch: Run) -> None:
        merged = merge_into(
            balls_table, batch_df, BALL_KEY, _detect_ball_changes, batch.name
        )
        scores = _aggregate_scores(merged.after(INNINGS_KEY))
        versioned_scores = scores.withColumn("update", lit(merged.version.number))
        warehouse.journal(SCORE_UPDATES).append(versioned_scores, batch.name)

    records = deliveries.filter(all_not_null(BALL_KEY)).select(
        *BALL_KEY,
        "total_runs",
        "is_wicket",
        "record_id",
        col("record_id").alias("first_record"),
    )
    return runner.for_each_batch(records, SCORE_UPDATES, process_batch)


def current_scores(warehouse: Warehouse) -> DataFrame:
    """Return the latest score published by :func:`live_scores` for each innings."""
    updates = warehouse.journal(SCORE_UPDATES).read()
    return latest_per_key(updates, INNINGS_KEY, "update").drop("update")


def _detect_ball_changes(records: DataFrame) -> DataFrame:
    """Return the balls whose latest record or correction status has changed."""
    is_stored = col(IS_STORED)
    same_latest = F.max(when(is_stored, col("record_id"))).eqNullSafe(
        F.max("record_id")
    )
    was_corrected = bool_or(is_stored & _is_corrected())
    is_corrected = F.max("record_id") != F.min("first_record")
    latest_records = records.groupBy(*BALL_KEY).agg(
        max_by("total_runs", "record_id").alias("total_runs"),
        max_by("is_wicket", "record_id").alias("is_wicket"),
        F.max("record_id").alias("record_id"),
        F.min("first_record").alias("first_record"),
        (same_latest & (was_corrected == is_corrected)).alias("is_unchanged"),
    )
    return latest_records.filter(~col("is_unchanged")).drop("is_unchanged")


def _is_corrected() -> Column:
    return col("record_id") != col("first_record")


def _aggregate_scores(balls: DataFrame) -> DataFrame:
    return balls.groupBy(*INNINGS_KEY).agg(
        total("total_runs").alias("runs"),
        count_if(scoring.is_wicket()).alias("wickets"),
        count("*").alias("balls"),
        count_if(_is_corrected()).alias("corrected_balls"),
        F.max("over").alias("last_over"),
        max_by("ball", scoring.ball_sort_key()).alias("last_ball"),
    )
