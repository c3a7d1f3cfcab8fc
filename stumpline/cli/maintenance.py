"""Subcommands for verifying, repairing and compacting warehouse tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from stumpline.cli.options import (
    add_bucket_option,
    add_command,
    add_csv_options,
    get_bucket_kwargs,
)
from stumpline.operators.compaction import compact_table
from stumpline.plans.loading.feeds import DELIVERIES, FEEDS, MATCHES, Feed
from stumpline.plans.maintenance import repairs, upserts
from stumpline.plans.quality.verification import verify_load
from stumpline.plans.records import by_match
from stumpline.sources.csv_files import read_csv
from stumpline.sources.tables import VERSIONS_IN_USE
from stumpline.sources.warehouse import Warehouse
from stumpline.sources.workspace import checkpoint_df
from stumpline.streaming import monitors, scores

MERGE_FUNCTIONS = {
    MATCHES.table: upserts.upsert_matches,
    DELIVERIES.table: upserts.merge_deliveries,
}
# Partitioning scheme for each partitioned table.
TABLE_PARTITIONING = {
    MATCHES.table: MATCHES.layout,
    upserts.MATCH_TABLE: upserts.by_id,
    upserts.BALL_TABLE: by_match,
    scores.LIVE_BALLS: by_match,
    monitors.LOAD_EVENTS: monitors.by_run,
}


def register(subparsers) -> None:
    """Register the maintenance subcommands."""
    merge_parser = add_command(subparsers, merge)
    reload_parser = add_command(subparsers, reload_season)
    merge_parser.add_argument("feed", choices=MERGE_FUNCTIONS)
    merge_parser.add_argument(
        "--batch", required=True, help="a name that no other batch has"
    )
    reload_parser.add_argument("season")
    verify_parser = add_command(subparsers, verify)
    verify_parser.add_argument("feed", choices=FEEDS)
    verify_parser.add_argument(
        "--labels", nargs="+", default=["record_id"], help="columns to show"
    )
    for parser in (merge_parser, reload_parser, verify_parser):
        parser.add_argument(
            "--input", required=True, help="CSV file, or folder of them"
        )
        add_csv_options(parser)

    add_command(subparsers, repair)
    compact_parser = add_command(subparsers, compact)
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--whole", action="store_true", help="rewrite large files too"
    )
    for parser in (merge_parser, compact_parser):
        add_bucket_option(parser)
    superseded_parser = add_command(subparsers, superseded)
    superseded_parser.add_argument("table")
    superseded_parser.add_argument(
        "--keep", type=int, default=VERSIONS_IN_USE, help="versions in use"
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert new and corrected records into the table of current matches or deliveries."""
    updates_df = _records(spark, options, FEEDS[options.feed])
    warehouse = Warehouse(spark, options.warehouse)
    result = MERGE_FUNCTIONS[options.feed](
        updates_df, warehouse, options.batch, **get_bucket_kwargs(options)
    )
    if result.is_repeat:
        print(f"A batch named {options.batch} was merged before; nothing was written")
    else:
        print(
            f"{result.batch_rows} records changed {result.version.rows_written} stored rows"
        )


def reload_season(spark: SparkSession, options: Namespace) -> None:
    """Overwrite one season of the matches table with corrected records."""
    matches_df = _records(spark, options, MATCHES)
    repairs.reload_season(
        matches_df, Warehouse(spark, options.warehouse), options.season
    )


def verify(spark: SparkSession, options: Namespace) -> int:
    """Verify that a serving table contains exactly the rows from a single load of the input."""
    feed = FEEDS[options.feed]
    actual_df = Warehouse(spark, options.warehouse).read(feed.table)
    expected_df = feed.clean(_records(spark, options, feed))
    mismatches_df = checkpoint_df(verify_load(expected_df, actual_df, options.labels))
    mismatches_df.show()
    return 0 if mismatches_df.isEmpty() else 1


def repair(spark: SparkSession, options: Namespace) -> None:
    """Remove duplicate records left in the deliveries table by a rerun."""
    repairs.repair_doubled_table(Warehouse(spark, options.warehouse), DELIVERIES.table)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small files into fewer, larger files."""
    partitioning = (
        TABLE_PARTITIONING[options.table](**get_bucket_kwargs(options))
        if options.table in TABLE_PARTITIONING
        else None
    )
    table = Warehouse(spark, options.warehouse).table(options.table, partitioning)
    compact_table(table, whole=options.whole)


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the directories that a table's retained versions no longer reference."""
    table = Warehouse(spark, options.warehouse).table(options.table)
    for directory in table.superseded_folders(options.keep):
        print(directory)


def _records(spark: SparkSession, options: Namespace, feed: Feed) -> DataFrame:
    return read_csv(spark, options.input, schema=feed.schema, **dict(options.csv))
