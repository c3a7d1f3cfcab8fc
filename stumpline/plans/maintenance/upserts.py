"""Upsert batches of feed records into tables with one row per match or per ball.

The highest ``record_id`` per key is always kept, so batches can arrive out of order or be replayed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from stumpline.operators.cleaning import trim_strings
from stumpline.operators.latest import all_not_null
from stumpline.operators.merge import IS_STORED, MergeResult, merge_into, range_buckets
from stumpline.operators.ranking import top_n_per_group
from stumpline.plans.loading.feeds import empty_strings_to_null, clean_matches
from stumpline.plans.maintenance.overs import retotalled, per_over_window
from stumpline.plans.records import MATCHES_PER_BUCKET, by_match
from stumpline.sources.schemas import BALL_KEY, OVER_KEY
from stumpline.sources.tables import Partitioning
from stumpline.sources.warehouse import Warehouse

MATCH_TABLE = "current_matches"
BALL_TABLE = "current_deliveries"
MERGE_LOG = "merge_log"

IDS_PER_BUCKET = 1_048_576
# Balls are merged in blocks of consecutive matches, so a bucket gets at most one file per block.
MATCHES_PER_BLOCK = 512


def by_id(bucket_width: int = IDS_PER_BUCKET) -> Partitioning:
    """Return the match table's range partitioning on ``id``."""
    return range_buckets(col("id"), bucket_width)


def quarantine_null_keys(
    df: DataFrame, keys: Sequence[str], warehouse: Warehouse, table: str, batch: str
) -> DataFrame:
    """Append rows with a null in any key column to ``keyless_<table>`` and return the rest."""
    warehouse.journal(f"keyless_{table}").append(df.filter(~all_not_null(keys)), batch)
    return df.filter(all_not_null(keys))


def upsert_matches(
    records: DataFrame,
    warehouse: Warehouse,
    batch: str,
    bucket_width: int = IDS_PER_BUCKET,
) -> MergeResult:
    """Merge raw match records into ``current_matches`` and log the insert and update counts."""
    cleaned = clean_matches(empty_strings_to_null(records))
    table = warehouse.table(MATCH_TABLE, by_id(bucket_width))

    def select_upserts(candidates: DataFrame) -> DataFrame:
        latest_first = [desc("record_id"), desc(IS_STORED)]
        latest = top_n_per_group(candidates, ["id"], latest_first, 1, out="_place")
        return latest.filter(~col(IS_STORED)).drop("_place")

    valid_records = quarantine_null_keys(cleaned, ["id"], warehouse, "matches", batch)
    merge_result = merge_into(table, valid_records, ["id"], select_upserts, batch)
    previous_records = merge_result.before(["id"]).select(
        "id", col("record_id").alias("old_record_id")
    )
    changes = merge_result.changed().join(previous_records, "id", "left")
    counts = changes.agg(
        lit(MATCH_TABLE).alias("table_name"),
        lit(batch).alias("batch"),
        count_if(col("old_record_id").isNull()).alias("inserted"),
        count("old_record_id").alias("updated"),
        current_timestamp().alias("merged_at"),
    )
    warehouse.journal(MERGE_LOG).append(counts, batch)
    return merge_result


def merge_deliveries(
    records: DataFrame,
    warehouse: Warehouse,
    batch: str,
    bucket_width: int = MATCHES_PER_BUCKET,
) -> MergeResult:
    """Merge raw ball records into ``current_deliveries`` and recompute the affected over totals.

    Each row stores the last batch to modify it in ``changed_by`` and the change type in ``change``:
    ``inserted``, ``updated`` by a correction, or ``retotalled`` because its over total changed.
    """
    cleaned = trim_strings(empty_strings_to_null(records))
    valid_records = quarantine_null_keys(
        cleaned, BALL_KEY, warehouse, "deliveries", batch
    )
    derived_types = {
        "runs_per_over": "bigint",
        "change": "string",
        "changed_by": "string",
    }
    block_width = min(bucket_width, MATCHES_PER_BLOCK)
    return merge_into(
        warehouse.table(BALL_TABLE, by_match(bucket_width)),
        valid_records.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in derived_types.items()}
        ),
        BALL_KEY,
        lambda balls: _detect_ball_changes(
            retotalled(balls, _resolve_latest_records, block_width), batch
        ),
        batch,
        within=OVER_KEY,
        regroup=False,
    )


def read_ball_changes(warehouse: Warehouse) -> DataFrame:
    """Return every stored ball with its ``change`` type from the latest merge, or ``unchanged``."""
    table = warehouse.table(BALL_TABLE)
    version = table.latest()
    change_type = when(col("changed_by") == version.batch, col("change")).otherwise(
        "unchanged"
    )
    return table.read(version=version).select(
        *BALL_KEY,
        "record_id",
        "total_runs",
        "runs_per_over",
        change_type.alias("change"),
    )


def _resolve_latest_records(records: DataFrame, hot: bool) -> DataFrame:
    """Keep each ball's latest record, preferring the stored one on ties, and add ``_was_stored``."""
    latest_first = desc("record_id")
    if hot:
        # Deduplicate first so the window sees at most one stored and one new record per ball.
        records = top_n_per_group(
            records, [*BALL_KEY, "changed_by"], [latest_first], 1, out="_place"
        )
    ball_window = per_over_window("ball").orderBy(
        latest_first, desc_nulls_last("changed_by")
    )
    unbounded_window = ball_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "_place": row_number().over(ball_window),
        "_was_stored": count("changed_by").over(unbounded_window) > 0,
    }
    return records.withColumns(window_columns).filter(col("_place") == 1).drop("_place")


def _detect_ball_changes(balls: DataFrame, batch: str) -> DataFrame:
    change_type = (
        when(~col("_was_stored"), "inserted")
        .when(col("changed_by").isNull(), "updated")
        .when(~col("old_runs_per_over").eqNullSafe(col("runs_per_over")), "retotalled")
    )
    annotated = balls.withColumns({"change": change_type, "changed_by": lit(batch)})
    return annotated.filter(col("change").isNotNull()).drop(
        "_was_stored", "old_runs_per_over"
    )
