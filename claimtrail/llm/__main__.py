"""CLI for the corpus operators: `python -m claimtrail.llm <query> --data <folder> --output <folder>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimtrail.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a built-in query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "claimtrail.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            not name.startswith("_")
            and "data_dir" in inspect.signature(query).parameters
        ):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="folder that holds each table as <name>.parquet",
            )
            subparser.add_argument(
                "--output",
                required=True,
                help="write the result to this new Parquet folder",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("claimtrail.llm")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
