"""Command-line interface: run `python -m macropanel <command>`, or pass `__main__.py` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from macropanel.indicators import FIRST_YEAR, LAST_YEAR
from macropanel.ingest.runs import start_run
from macropanel.models.staging import STAGING_MODELS
from macropanel.plans import JOBS
from macropanel.project import Project
from macropanel.quality import declared_suite
from macropanel.runtime import build_session, discard_materialized
from macropanel.sources.schemas import SCHEMAS
from macropanel.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if any check reported an error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("macropanel").setLevel(logging.INFO)
    try:
        return options.command(options)
    finally:
        if spark := SparkSession.getActiveSession():
            discard_materialized(spark)


def _list_jobs(_options: argparse.Namespace) -> int:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    """Run a job and print the first rows of its result."""
    project = _project(options)
    result_df = JOBS[options.job](project.spark, project, **dict(options.set))
    if options.save_as:
        result_df = project.warehouse.replace(options.save_as, result_df)
    result_df.show(options.show, truncate=40)
    return _exit_status(project)


def _run_checks(options: argparse.Namespace) -> int:
    """Run the checks that a TOML file declares on input tables and published tables."""
    project = _project(options)

    def read_table(name: str) -> DataFrame:
        if name in STAGING_MODELS:
            return STAGING_MODELS[name].read(project)
        return project.table(name) if name in SCHEMAS else project.warehouse.read(name)

    findings_store = project.warehouse if options.store_findings else None
    report = project.record(
        declared_suite(
            options.file.stem,
            options.file.read_text("utf-8"),
            read_table,
            findings_store,
        ).run()
    )
    report.to_frame(project.spark).show(len(report.outcomes), truncate=False)
    return _exit_status(project)


def _start_run(options: argparse.Namespace) -> int:
    """Register a new ingestion run and print the run id to use for its landed pages."""
    print(
        start_run(
            Project(_get_or_create_session(options), options.data), *options.years
        )
    )
    return 0


def _list_superseded_builds(options: argparse.Namespace) -> int:
    """Print the directories of superseded builds, for storage cleanup."""
    for build_dir in Warehouse(
        _get_or_create_session(options), options.warehouse, options.database
    ).replaced_builds():
        print(build_dir)
    return 0


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _project(options: argparse.Namespace) -> Project:
    spark = _get_or_create_session(options)
    return Project(
        spark,
        options.data,
        Warehouse(spark, options.warehouse, options.database),
        history=options.history,
    )


def _exit_status(project: Project) -> int:
    return 1 if project.report.errors else 0


def _parse_job_option(text: str) -> tuple[str, Any]:
    (option,) = tomllib.loads(text).items()
    return option


def _build_parser() -> argparse.ArgumentParser:
    session, data, target, history = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    session.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    target.add_argument(
        "--warehouse", required=True, help="folder that takes the published tables"
    )
    target.add_argument("--database", help="name of the warehouse in Spark's catalog")
    history.add_argument(
        "--no-history",
        dest="history",
        action="store_false",
        help="the input has no raw tables",
    )

    parser = argparse.ArgumentParser(prog="macropanel")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run_job, session, data, target, history)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--set",
        type=_parse_job_option,
        action="append",
        default=[],
        help="job option, as 'years=[2020, 2024]'",
    )
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="also publish the result under this name"
    )
    run_parser.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="rows to print"
    )

    check_parser = add_command("check", _run_checks, session, data, target, history)
    check_parser.add_argument("file", type=Path)
    check_parser.add_argument(
        "--store-findings", action="store_true", help="publish what each check finds"
    )

    start_parser = add_command("start-run", _start_run, session, data)
    start_parser.add_argument(
        "--years",
        type=int,
        nargs=2,
        default=(FIRST_YEAR, LAST_YEAR),
        metavar=("FIRST", "LAST"),
    )

    add_command("replaced", _list_superseded_builds, session, target)
    return parser
