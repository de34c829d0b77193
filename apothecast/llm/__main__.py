"""Run a corpus query and write the result to Parquet: ``python -m apothecast.llm QUERY INPUT_FOLDER OUTPUT_FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from apothecast.llm import queries
from apothecast.session import create_session
from apothecast.sources.scratch import scratch_scope


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="apothecast.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command = commands.add_parser(name, help=query.__doc__.replace("%", "%%"))
            command.set_defaults(query=query)
            command.add_argument(
                "inputs", help="folder with the input tables as <table>.parquet"
            )
            command.add_argument("output", help="new folder for the result")
    args = parser.parse_args(arguments)
    spark = create_session()
    with scratch_scope(spark):
        args.query(spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
