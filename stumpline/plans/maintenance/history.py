"""The player feed as a Type 2 slowly changing dimension (SCD)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stumpline.operators.ordered import (
    max_before,
    min_after,
    row_position,
    with_running_aggregates,
)
from stumpline.operators.skew import apply_per_key
from stumpline.plans.records import with_known_text


def player_history(
    players: DataFrame, tracked_columns: Sequence[str] = ("team", "role", "average")
) -> DataFrame:
    """Return one row per period in which a player's ``tracked_columns`` were unchanged."""
    keys, order_by = ["player_id"], ["record_id"]
    previous_record = max_before(struct(*order_by, "traits"))
    next_record = min_after(struct(*order_by, "sent_at"))

    def build_versions(records: DataFrame, hot: bool) -> DataFrame:
        changes = (
            with_running_aggregates(
                records.distinct(), keys, order_by, hot, previous=previous_record
            )
            .filter(~col("traits").eqNullSafe(col("previous.traits")))
            .drop("previous")
        )
        return with_running_aggregates(
            changes, keys, order_by, hot, version=row_position(), next=next_record
        )

    attributes = struct(*tracked_columns).alias("traits")
    records = with_known_text(players).select(*keys, *order_by, "sent_at", attributes)
    return apply_per_key(records, "player_id", build_versions).select(
        *keys,
        col("version").cast("int"),
        "traits.*",
        col("sent_at").alias("valid_from"),
        col("next.sent_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )
