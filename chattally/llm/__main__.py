"""Run a built-in corpus query: ``python -m chattally.llm NAME --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chattally.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="chattally.llm", description="Corpus queries on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="NAME")
    for name, query in QUERIES.items():
        command = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        command.add_argument("--data", required=True, help="corpus folder")
        command.add_argument(
            "--out", required=True, help="new folder for the result as Parquet"
        )
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("chattally").config(
        "spark.ui.enabled", False
    )
    QUERIES[args.name](builder.getOrCreate(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
