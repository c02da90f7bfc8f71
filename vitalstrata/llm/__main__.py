"""Command-line interface for the corpus operators: run one report on a corpus folder and save the result."""

import argparse
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from vitalstrata.llm import queries
from vitalstrata.session import get_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the selected report as Parquet. An existing output folder is never overwritten."""
    parser = argparse.ArgumentParser(
        prog="vitalstrata.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, query in getmembers(queries, isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "corpus", help="folder of the corpus's Parquet tables"
            )
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or get_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
