"""Subcommands for loading feeds and auditing the loads."""

from argparse import Namespace

from pyspark.sql import SparkSession

from stumpline.cli.options import (
    add_command,
    add_csv_options,
    add_database_options,
    create_serving_store,
)
from stumpline.plans.dashboard.serving import run_to_dashboard
from stumpline.plans.loading.feeds import FEEDS
from stumpline.plans.loading.history import read_history_tables
from stumpline.plans.loading.loads import load_feed
from stumpline.plans.loading.workflow import Workflow
from stumpline.plans.monitoring.reports import table_totals
from stumpline.plans.monitoring.runs import FAILED, in_state
from stumpline.sources.datasets import write_table
from stumpline.sources.warehouse import Warehouse


def register(subparsers) -> None:
    """Register the loading subcommands."""
    run_parser = add_command(subparsers, run)
    for table in FEEDS:
        run_parser.add_argument(
            f"--{table}", required=True, help=f"folder of the {table} files"
        )
    run_parser.add_argument(
        "--dashboard", action="store_true", help="refresh it if all succeed"
    )

    load_parser = add_command(subparsers, load)
    load_parser.add_argument("feed", choices=FEEDS)
    load_parser.add_argument(
        "--input", required=True, help="CSV file, or folder of them"
    )

    for parser in (run_parser, load_parser):
        parser.add_argument(
            "--run-id", type=int, required=True, help="repeat it to resume a run"
        )
        parser.add_argument(
            "--workflow", default=Workflow.dag_id, help="it numbers its own runs"
        )
        parser.add_argument(
            "--infer-schema", action="store_true", help="take types from the data"
        )
        add_csv_options(parser)
        add_database_options(parser)

    totals_parser = add_command(subparsers, totals)
    totals_parser.add_argument("tables", nargs="*", default=list(FEEDS))
    add_database_options(totals_parser)

    export_parser = add_command(subparsers, export_history)
    export_parser.add_argument(
        "--output", required=True, help="data folder to add the tables to"
    )


def run(spark: SparkSession, options: Namespace) -> int:
    """Load all three feeds and write the downstream reports."""
    warehouse = Warehouse(spark, options.warehouse)
    store = create_serving_store(spark, options)
    workflow = Workflow(
        warehouse, store, options.workflow, dict(options.csv), options.infer_schema
    )
    run_workflow = run_to_dashboard if options.dashboard else Workflow.run
    loads_df = run_workflow(
        workflow, {table: getattr(options, table) for table in FEEDS}, options.run_id
    )
    loads_df.show()
    return 0 if loads_df.filter(in_state(FAILED)).isEmpty() else 1


def load(spark: SparkSession, options: Namespace) -> None:
    """Load one feed and record its row count."""
    feed = (
        FEEDS[options.feed].inferred() if options.infer_schema else FEEDS[options.feed]
    )
    warehouse = Warehouse(spark, options.warehouse)
    store = create_serving_store(spark, options)
    row_count = load_feed(
        feed,
        options.input,
        warehouse,
        options.run_id,
        store,
        options.workflow,
        **dict(options.csv),
    )
    print(f"Run {options.run_id} added {row_count} rows to {feed.table}")


def totals(spark: SparkSession, options: Namespace) -> int:
    """Show the row count of each serving table."""
    counts_df = table_totals(
        spark, create_serving_store(spark, options).count, options.tables
    )
    counts_df.show(len(options.tables), truncate=False)
    return 0 if counts_df.filter("failed").isEmpty() else 1


def export_history(spark: SparkSession, options: Namespace) -> None:
    """Export the full run history as input tables for the monitoring queries."""
    for table_name, df in read_history_tables(
        Warehouse(spark, options.warehouse)
    ).items():
        write_table(df, options.output, table_name)
