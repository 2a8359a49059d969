"""Run a corpus report: ``python -m floodgauge.llm NAME --data FOLDER [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from floodgauge.llm import reports
from floodgauge.session import create_session
from floodgauge.sinks.tables import overwrite_table

REPORTS = {
    name: member
    for name, member in inspect.getmembers(reports, inspect.isfunction)
    if member.__module__ == reports.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named report and write it to ``<output>/<name>``, or print its first rows."""
    parser = argparse.ArgumentParser(
        prog="floodgauge.llm", description="Run a corpus report."
    )
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="folder of the tables, as <name>.parquet"
    )
    parser.add_argument(
        "--output", help="folder to save the result in, instead of showing it"
    )
    args = parser.parse_args(argv)
    result = REPORTS[args.name](create_session(f"floodgauge {args.name}"), args.data)
    if args.output:
        overwrite_table(result, f"{args.output}/{args.name}")
    else:
        result.show()


if __name__ == "__main__":
    main()
