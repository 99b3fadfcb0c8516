"""Job registry. Each job takes a SparkSession and a project (or its data directory) and returns a DataFrame.

Each job module has a companion `_sql` module with equivalent DuckDB reference queries, named after
the job in upper case. These queries favour readability over performance and are only run by the
tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from macropanel.plans import (
    checks,
    dashboards,
    derivations,
    exploration,
    forecasts,
    history,
    ingest,
    models,
    refreshes,
    reshaping,
    streams,
    traffic,
)

JOB_MODULES = (
    refreshes,
    ingest,
    models,
    dashboards,
    forecasts,
    streams,
    history,
    checks,
    exploration,
    reshaping,
    derivations,
    traffic,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
