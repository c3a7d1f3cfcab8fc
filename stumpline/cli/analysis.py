"""Subcommands for data quality checks, reports and statistics."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from stumpline.catalogue import QUERIES
from stumpline.cli.options import (
    add_command,
    add_csv_options,
    add_database_options,
    create_serving_store,
)
from stumpline.plans.dashboard.serving import refresh_from_store
from stumpline.plans.landing.evolution import append_landed_files, column_usage
from stumpline.plans.loading.feeds import FEEDS
from stumpline.plans.monitoring.collection import collect_task_logs
from stumpline.plans.monitoring.runs import LOG_ROOT
from stumpline.sources.csv_files import read_csv
from stumpline.sources.datasets import read_table, write_table
from stumpline.sources.text_files import landing_files
from stumpline.sources.warehouse import Warehouse
from stumpline.sources.workspace import materialised
from stumpline.streaming.scores import current_scores
from stumpline.streaming.sessions import current_sessions

# Views over streaming outputs that are stored in a different form than readers see.
LIVE_VIEWS = {"live_scores": current_scores, "play_sessions": current_sessions}


def register(subparsers) -> None:
    """Register the analysis subcommands."""
    query_parser = add_command(subparsers, query, needs_warehouse=False)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME", help="see below")
    query_parser.add_argument("--data", required=True, help="folder of the raw tables")
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in QUERIES.items()
    )

    gather_parser = add_command(subparsers, gather, needs_warehouse=False)
    gather_parser.add_argument("kind", choices=[*FEEDS, "landing_files"])
    gather_parser.add_argument("--input", required=True, help="folder of the files")
    gather_parser.add_argument(
        "--data", required=True, help="data folder to add the table to"
    )
    add_csv_options(gather_parser)

    read_parser = add_command(subparsers, read)
    read_parser.add_argument("table")

    logs_parser = add_command(subparsers, collect_logs)
    logs_parser.add_argument(
        "--input", required=True, help="folder that the log paths start from"
    )
    logs_parser.add_argument(
        "--data", required=True, help="data folder with the task runs"
    )
    logs_parser.add_argument(
        "--log-root", default=LOG_ROOT, help="where tasks log, below INPUT"
    )

    append_parser = add_command(subparsers, append_landed)
    append_parser.add_argument(
        "--input", required=True, help="folder with a subfolder for each feed"
    )
    append_parser.add_argument(
        "--batch", required=True, help="a name that no other batch has"
    )

    dashboard_parser = add_command(subparsers, dashboard)
    add_database_options(dashboard_parser)

    for parser in (
        query_parser,
        read_parser,
        logs_parser,
        append_parser,
        dashboard_parser,
    ):
        parser.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="number of rows to show"
        )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a check, report, statistic or model against a data directory."""
    job = QUERIES[options.name]
    writes_tables = "output" in inspect.signature(job).parameters
    output_kwargs = {"output": options.warehouse} if writes_tables else {}
    _write_or_show(job(spark, options.data, **output_kwargs), options)


def gather(spark: SparkSession, options: Namespace) -> None:
    """Import a feed's CSV files or a landing directory as a table in a data directory."""
    table_name = options.kind
    if table_name == "landing_files":
        df = landing_files(spark, options.input)
    else:
        df = read_csv(
            spark, options.input, schema=FEEDS[table_name].schema, **dict(options.csv)
        )
        table_name = f"{table_name}_raw"
    write_table(df, options.data, table_name)


def read(spark: SparkSession, options: Namespace) -> None:
    """Show or export the current snapshot of a warehouse table or journal."""
    warehouse = Warehouse(spark, options.warehouse)
    view = LIVE_VIEWS.get(options.table)
    _write_or_show(view(warehouse) if view else warehouse.read(options.table), options)


def collect_logs(spark: SparkSession, options: Namespace) -> None:
    """Ingest task logs from a directory into the table used by the reports."""
    task_runs_df = read_table(spark, options.data, "task_runs")
    warehouse = Warehouse(spark, options.warehouse)
    _write_or_show(
        collect_task_logs(options.input, task_runs_df, warehouse, options.log_root),
        options,
    )


def append_landed(spark: SparkSession, options: Namespace) -> None:
    """Append manually created files to tables as string columns, with schema evolution."""
    files_df = materialised(landing_files(spark, options.input))
    warehouse = Warehouse(spark, options.warehouse)
    append_landed_files(files_df, warehouse, options.batch)
    _write_or_show(column_usage(warehouse), options)


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Refresh the dashboard tables from the serving tables, in the same warehouse or database."""
    _write_or_show(
        refresh_from_store(spark, create_serving_store(spark, options)), options
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)
