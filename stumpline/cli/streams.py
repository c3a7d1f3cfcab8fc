"""Subcommands that run streaming jobs on files arriving in a directory."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stumpline.cli.options import (
    Handler,
    add_bucket_option,
    add_command,
    add_csv_options,
    add_database_options,
    get_bucket_kwargs,
    create_serving_store,
)
from stumpline.plans.loading.feeds import FEEDS
from stumpline.plans.loading.history import build_task_tables
from stumpline.sources import schemas
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming import (
    landing,
    leaders,
    monitors,
    scores,
    sessions,
    tables,
    windows,
)
from stumpline.streaming.runner import StreamRunner, watch_folder

# Maps each job name to its function and the schema of its input feed.
FEED_JOBS = {
    "load-deliveries": (tables.load_deliveries, schemas.DELIVERIES),
    "upsert-players": (tables.upsert_players, schemas.PLAYERS),
    "live-scores": (scores.live_scores, schemas.DELIVERIES),
    "scoring-windows": (windows.scoring_windows, schemas.DELIVERIES),
    "play-sessions": (sessions.play_sessions, schemas.DELIVERIES),
}


def register(subparsers) -> None:
    """Register the streaming subcommands."""
    ingest_parser = _add_stream_command(subparsers, ingest)
    manual_parser = _add_stream_command(subparsers, ingest_hand_made)
    for parser in (ingest_parser, manual_parser):
        parser.add_argument("--archive", help="folder to move loaded files to")
    ingest_parser.add_argument("feed", choices=FEEDS)
    add_csv_options(ingest_parser)
    add_database_options(ingest_parser)

    stream_parser = _add_stream_command(subparsers, stream)
    confirm_parser = _add_stream_command(subparsers, confirm_loads)
    stream_parser.add_argument("job", choices=FEED_JOBS)
    confirm_parser.add_argument(
        "--audit", required=True, help="folder of audit entries to watch"
    )
    for parser in (stream_parser, confirm_parser):
        add_bucket_option(parser)

    leaderboard_parser = _add_stream_command(subparsers, scorer_board)
    leaderboard_parser.add_argument(
        "--places", type=int, default=10, help="number of batters per year"
    )
    for parser in (
        stream_parser,
        confirm_parser,
        leaderboard_parser,
        _add_stream_command(subparsers, alert),
    ):
        parser.add_argument(
            "--format", choices=("csv", "json", "parquet"), default="parquet"
        )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest each new CSV export of a feed once."""
    feed = FEEDS[options.feed]
    store = create_serving_store(spark, options)
    landing.ingest_new_files(
        feed,
        options.input,
        _create_runner(spark, options),
        options.archive,
        store,
        **dict(options.csv)
    ).awaitTermination()


def ingest_hand_made(spark: SparkSession, options: Namespace) -> None:
    """Ingest each new file matching INPUT/<feed>/*.csv once, regardless of its header."""
    files_df = landing.watch_csv_files(spark, options.input)
    runner = _create_runner(spark, options)
    landing.ingest_hand_made_files(files_df, runner, options.archive).awaitTermination()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table or live metric from a feed."""
    job, schema = FEED_JOBS[options.job]
    stream_df = _read_input_stream(spark, options, schema)
    runner = _create_runner(spark, options)
    bucket_kwargs = get_bucket_kwargs(options) if job is scores.live_scores else {}
    job(stream_df, runner, **bucket_kwargs).awaitTermination()


def scorer_board(spark: SparkSession, options: Namespace) -> None:
    """Maintain a leaderboard of the top run scorers per year."""
    deliveries_df = _read_input_stream(spark, options, schemas.DELIVERIES)
    leaders.top_scorers(
        deliveries_df, _create_runner(spark, options), options.places
    ).awaitTermination()


def alert(spark: SparkSession, options: Namespace) -> None:
    """Raise an alert for each run's first successful and first failed load."""
    task_runs_df = _read_input_stream(spark, options, schemas.TASK_RUNS)
    monitors.run_alerts(
        task_runs_df, build_task_tables(spark), _create_runner(spark, options)
    ).awaitTermination()


def confirm_loads(spark: SparkSession, options: Namespace) -> None:
    """Reconcile successful load tasks with their audited row counts."""
    task_runs_df = _read_input_stream(spark, options, schemas.TASK_RUNS)
    runner = _create_runner(spark, options)
    audit_df = watch_folder(spark, options.audit, schemas.LOAD_AUDIT, options.format)
    query = monitors.confirm_loads(
        task_runs_df,
        audit_df,
        build_task_tables(spark),
        runner,
        **get_bucket_kwargs(options)
    )
    query.awaitTermination()


def _add_stream_command(subparsers, handler: Handler) -> ArgumentParser:
    parser = add_command(subparsers, handler)
    parser.add_argument("--input", required=True, help="folder to watch")
    parser.add_argument(
        "--interval", help="such as '30 seconds'; else catch up and stop"
    )
    return parser


def _read_input_stream(
    spark: SparkSession, options: Namespace, schema: StructType
) -> DataFrame:
    return watch_folder(spark, options.input, schema, options.format)


def _create_runner(spark: SparkSession, options: Namespace) -> StreamRunner:
    return StreamRunner(Warehouse(spark, options.warehouse), options.interval)
