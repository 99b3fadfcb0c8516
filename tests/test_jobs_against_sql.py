"""Check that each job with an exact result matches its reference SQL in columns, types and rows.

Automatic broadcast joins are disabled for the edge-case tables, so the jobs run as they would on a
cluster, and the query plans of all their writes and results are validated too.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from macropanel.plans import JOBS
from tests.support.tables import assert_same_table, get_query_plan, run_sql


def _find_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


STATEMENTS = {
    name: statement for name in JOBS if (statement := _find_reference_sql(name))
}
CASES = [
    (folder, job)
    for folder in ("awkward_dir", "sample_dir", "empty_dir")
    for job in STATEMENTS
    if (folder, job) != ("empty_dir", "number_series")
]

UNSCALABLE_PLAN_PATTERNS = {
    "all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python workers": r"EvalPython|InPandas|InArrow",
    "a sort of all rows in one task": r"Sort .*\n.*Exchange SinglePartition",
}


@pytest.fixture(scope="module")
def cluster_like(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def results(request, spark, cluster_like):
    """Submit all selected cases to a thread pool, since one small job leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["folder"], item.callspec.params["job"])
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    ]
    paths = {folder: request.getfixturevalue(folder) for folder, _ in selected_cases}
    write_parquet = DataFrameWriter.parquet

    def validate_plan(df):
        plan = get_query_plan(df) if df.sparkSession is cluster_like else ""
        assert not [
            label
            for label, pattern in UNSCALABLE_PLAN_PATTERNS.items()
            if re.search(pattern, plan)
        ], plan
        return df

    def validate_and_write(writer, path):
        validate_plan(writer._df)
        write_parquet(writer, path)

    def run_case(folder, job):
        result_df = JOBS[job](
            cluster_like if folder == "awkward_dir" else spark, paths[folder]
        )
        return validate_plan(result_df).toArrow(), run_sql(
            STATEMENTS[job], paths[folder]
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(DataFrameWriter, "parquet", validate_and_write)
        yield {case: pool.submit(run_case, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "job"), CASES)
def test_job_matches_its_statement(results, folder, job):
    actual, expected = results[folder, job].result()
    assert_same_table(actual, expected)
    assert (
        expected.num_rows or folder == "empty_dir"
    ), "An empty result would prove little."


def test_only_approximate_ml_and_warehouse_jobs_lack_reference_sql():
    ml_jobs = {
        name
        for name, job in JOBS.items()
        if job.__module__.endswith(("forecasts", "refreshes"))
    }
    inexact_jobs = ml_jobs | {name for name in JOBS if name.startswith("approx_")}
    warehouse_jobs = {
        "ingest_run",
        "model_catalog",
        "monthly_visits",
        "published_model_tests",
    }
    assert set(JOBS) - set(STATEMENTS) == inexact_jobs | warehouse_jobs


def test_number_series_raises_on_empty_table(spark, empty_dir):
    with pytest.raises(ValueError, match="must end at 1 or above"):
        JOBS["number_series"](spark, empty_dir)
