"""The ``stumpline`` CLI. Each command module registers a group of subcommands."""

import argparse
import logging
from collections.abc import Sequence

import stumpline
from stumpline.cli import analysis, loading, maintenance, streams
from stumpline.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is non-zero if any step failed."""
    parser = argparse.ArgumentParser(prog="stumpline", description=stumpline.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (loading, streams, maintenance, analysis):
        module.register(subparsers)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(stumpline.__name__).setLevel(logging.INFO)
    return options.handler(build_session(f"stumpline {options.command}"), options) or 0
