"""CLI options shared by multiple subcommands."""

import argparse
import inspect
import os
from collections.abc import Callable

from pyspark.sql import SparkSession

from stumpline.sources.jdbc import SqlDatabase
from stumpline.sources.warehouse import ServingStore, Warehouse

# Read the password from the environment so that it never appears in a process list.
PASSWORD_ENV_VAR = "JDBC_PASSWORD"

# Runs a subcommand and optionally returns an exit code.
Handler = Callable[[SparkSession, argparse.Namespace], int | None]


def add_command(
    subparsers, handler: Handler, needs_warehouse: bool = True
) -> argparse.ArgumentParser:
    """Add a subcommand named after its handler, using the handler's docstring as help text."""
    help_text = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=help_text,
        description=help_text,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--warehouse", required=needs_warehouse, help="folder of stored tables"
    )
    parser.set_defaults(handler=handler)
    return parser


def add_csv_options(parser: argparse.ArgumentParser) -> None:
    """Add ``--csv``, which passes options to Spark's CSV reader."""
    _add_key_value_option(
        parser, "--csv", "reader option, such as sep=; or multiLine=false"
    )


def add_bucket_option(parser: argparse.ArgumentParser) -> None:
    """Add the ``--bucket-width`` option used by :func:`get_bucket_kwargs`."""
    parser.add_argument(
        "--bucket-width",
        type=int,
        help="consecutive keys per bucket; fixed by the first write",
    )


def get_bucket_kwargs(options: argparse.Namespace) -> dict[str, int]:
    """Return the ``bucket_width`` keyword argument, or an empty dict to use the job's default."""
    return {"bucket_width": options.bucket_width} if options.bucket_width else {}


def add_database_options(parser: argparse.ArgumentParser) -> None:
    """Add the JDBC options used by :func:`create_serving_store`."""
    parser.add_argument(
        "--jdbc-url",
        help=f"database that holds the serving tables; the password is ${PASSWORD_ENV_VAR}",
    )
    _add_key_value_option(
        parser, "--jdbc", "connection property, such as user=etl or batchsize=10000"
    )
    parser.add_argument(
        "--jdbc-direct",
        action="store_true",
        help="write rows once, without a staging table",
    )


def create_serving_store(
    spark: SparkSession, options: argparse.Namespace
) -> ServingStore:
    """Return a JDBC store if ``--jdbc-url`` is set, otherwise the warehouse."""
    if not options.jdbc_url:
        return Warehouse(spark, options.warehouse)
    properties = dict(options.jdbc)
    if PASSWORD_ENV_VAR in os.environ:
        properties["password"] = os.environ[PASSWORD_ENV_VAR]
    return SqlDatabase(spark, options.jdbc_url, properties, direct=options.jdbc_direct)


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help=help_text,
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
