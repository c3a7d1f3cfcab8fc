"""Per-team scoring aggregates over sliding event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor, window
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions import scoring
from stumpline.functions.numbers import total
from stumpline.functions.times import seconds_between
from stumpline.operators.latest import RECORDS_PER_BLOCK
from stumpline.plans.loading.history import Run
from stumpline.plans.records import with_known_text
from stumpline.streaming.runner import StreamRunner

SCORING_WINDOWS = "scoring_windows"
LATE_RECORDS = "late_deliveries"

WINDOW_LENGTH = "30 minutes"
WINDOW_SLIDE = "10 minutes"


def scoring_windows(
    deliveries: DataFrame, runner: StreamRunner, late_after_seconds: int = 600
) -> StreamingQuery:
    """Maintain team totals in ``scoring_windows``, using 30-minute windows with a 10-minute slide.

    Records whose delay from ``bowled_at`` to ``sent_at`` is null or exceeds ``late_after_seconds``
    go to the ``late_deliveries`` journal instead. All others count exactly once, however late they
    arrive or are resent. This rules out a watermark, so the state store retains ids and windows
    indefinitely.
    """
    delay = seconds_between("bowled_at", "sent_at")
    is_late = delay.isNull() | (delay > late_after_seconds)
    aggregates = (
        with_known_text(deliveries.filter(~is_late))
        .select("record_id", "bowled_at", "batting_team", "total_runs", "is_wicket")
        .dropDuplicates(["record_id"])
        # Records with nearby ids share windows, so co-locating them keeps partial aggregates small.
        .repartition(floor(col("record_id") / RECORDS_PER_BLOCK))
        .groupBy(window("bowled_at", WINDOW_LENGTH, WINDOW_SLIDE), "batting_team")
        .agg(
            count("*").alias("balls"),
            total("total_runs").alias("runs"),
            count_if(scoring.is_wicket()).alias("wickets"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )

    def write_late_records(batch_df: DataFrame, batch: Run) -> None:
        runner.warehouse.journal(LATE_RECORDS).append(batch_df, batch.name)

    table = runner.warehouse.table(SCORING_WINDOWS)
    key = ["window_start", "batting_team"]
    late_df = deliveries.filter(is_late)
    return runner.keep_current(
        aggregates, SCORING_WINDOWS, table, key, late_df, write_late_records
    )
