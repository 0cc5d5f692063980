"""Run one of the predefined corpus queries: ``python -m ordermill.llm NAME DATA_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ordermill.llm import queries
from ordermill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and print its first rows, or write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="ordermill.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "data_dir", help="the folder that holds the input tables"
            )
            subparser.add_argument(
                "--output", help="a new folder to write the whole result to, as Parquet"
            )
            if "target" in inspect.signature(query).parameters:
                subparser.add_argument(
                    "--target",
                    help="the folder that keeps the files which the query writes",
                )
    arguments = vars(parser.parse_args(argv))
    query = arguments.pop("query")
    output = arguments.pop("output")
    result = query(
        SparkSession.getActiveSession() or build_session("ordermill-llm"), **arguments
    )
    if output:
        result.write.parquet(output)
    else:
        result.show()


if __name__ == "__main__":
    main()
