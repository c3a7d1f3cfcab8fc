"""Sessionisation of each match into continuous periods of play.

Spark's session windows must either be finalised at a watermark or emit every session in every
batch. Instead, deliveries are grouped into tumbling windows (slots) as long as the session gap.
Balls in one slot always share a session, so the stream only stores slots, and nearby slots are
merged into sessions on read. A late ball updates one slot, even if it merges two sessions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, window
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions.numbers import total
from stumpline.functions.times import seconds_between
from stumpline.operators.latest import all_not_null
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming.runner import StreamRunner

PLAY_SLOTS = "play_slots"


def play_sessions(
    deliveries: DataFrame, runner: StreamRunner, gap_seconds: int = 600
) -> StreamingQuery:
    """Maintain slots for :func:`current_sessions`. Gaps over ``gap_seconds`` split sessions."""
    slots = (
        deliveries.filter(all_not_null(["match_id", "bowled_at"]))
        .groupBy(
            "match_id", window("bowled_at", f"{gap_seconds} seconds").alias("slot")
        )
        .agg(
            F.min("bowled_at").alias("first_ball_at"),
            F.max("bowled_at").alias("last_ball_at"),
            count("*").alias("ball_rows"),
            total("total_runs").alias("runs"),
        )
    )
    table = runner.warehouse.table(PLAY_SLOTS)
    return runner.keep_current(slots, PLAY_SLOTS, table, ["match_id", "slot"])


def current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each match's sessions. A match has only a few slots per hour at any record volume."""
    match_window = Window.partitionBy("match_id").orderBy("slot")
    gap = seconds_between(lag("last_ball_at").over(match_window), "first_ball_at")
    return (
        warehouse.read(PLAY_SLOTS)
        .withColumn("after_break", gap > seconds_between("slot.start", "slot.end"))
        .withColumn("session", count_if("after_break").over(match_window))
        .groupBy("match_id", "session")
        .agg(
            F.min("first_ball_at").alias("first_ball_at"),
            F.max("last_ball_at").alias("last_ball_at"),
            F.sum("ball_rows").alias("ball_rows"),
            F.sum("runs").alias("runs"),
        )
        .drop("session")
    )
