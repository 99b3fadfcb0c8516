"""Run the data quality checks declared for the models."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from macropanel.models.build import MODELS
from macropanel.models.expectations import build_checks
from macropanel.models.staging import COUNTRIES, STAGING_MODELS
from macropanel.project import Project
from macropanel.quality import Report, Suite
from macropanel.runtime import concurrently, small_frame

log = logging.getLogger(__name__)


def check_models(project: Project, models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the declared checks on the given models. Failures are non-blocking.

    The results are added to the project's report, published as `model_tests`, and returned.
    """
    report = project.record(
        Suite("model_tests", models, build_checks(models.get(COUNTRIES.name))).run()
    )
    return project.warehouse.replace(
        "model_tests", summarize_check_results(project.spark, report)
    )


def check_published_models(project: Project) -> DataFrame:
    """Run `check_models` on the published models, adding each check's input row count as `checked`."""
    loaded = dict(
        zip(
            MODELS,
            concurrently(
                project.spark, lambda name: _read_and_count(project, name), MODELS
            ),
        )
    )
    readable = {name: df for name, (df, _) in loaded.items() if df is not None}
    counts = small_frame(
        project.spark,
        [(name, count) for name, (_, count) in loaded.items()],
        "model string, n bigint",
    )
    results = check_models(project, readable).join(counts, "model")
    return results.selectExpr(
        "model",
        "test_name",
        "if(failures IS NULL, NULL, n) AS checked",
        "failures",
        "status",
    )


def summarize_check_results(spark: SparkSession, report: Report) -> DataFrame:
    """Return one row per model check. The status is 'error' only if the check could not run."""
    status = "CASE WHEN failures IS NULL THEN 'error' WHEN status = 'pass' THEN 'pass' ELSE 'fail' END"
    return report.to_frame(spark).selectExpr(
        "table_name AS model",
        "check_name AS test_name",
        "failures",
        f"{status} AS status",
    )


def _read_and_count(project: Project, name: str) -> tuple[DataFrame | None, int | None]:
    try:
        df = (
            STAGING_MODELS[name].read(project)
            if name in STAGING_MODELS
            else project.warehouse.read(name)
        )
        return df, df.count()
    except (PySparkException, Py4JJavaError, FileNotFoundError):
        log.exception("Cannot read the model %s", name)
        return None, None
