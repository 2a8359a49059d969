"""Command-line interface with one subcommand per job; see ``python -m floodgauge --help``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

import floodgauge
from floodgauge.cli import batch, live
from floodgauge.schemas import InputError
from floodgauge.session import create_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="floodgauge", description=floodgauge.__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for command in (*batch.COMMANDS, *live.COMMANDS):
        command.add_to(subcommands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Invalid arguments exit with a usage message before Spark starts."""
    args = build_parser().parse_args(argv)
    try:
        args.run(create_session(f"floodgauge {args.command}"), args)
    except (InputError, AnalysisException) as error:
        print(f"floodgauge {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
