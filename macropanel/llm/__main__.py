"""Command-line entry point: `python -m macropanel.llm <job> CORPUS_FOLDER OUTPUT_FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from macropanel.llm.jobs import JOBS
from macropanel.runtime import build_session, discard_materialized


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a corpus folder and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="macropanel.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "corpus",
            help="the folder that holds documents.parquet, labels.parquet or pages.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.job(spark, args.corpus).write.parquet(args.output)
    finally:
        discard_materialized(spark)


if __name__ == "__main__":
    main()
