"""Tests comparing jobs with exact results to their reference SQL on sample and edge-case documents."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from macropanel.llm import jobs, jobs_sql
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support.tables import assert_same_table


def _compute_rule_statistics(spark, folder):
    return jobs.rule_verdicts(spark, folder).drop("kept", "failed_rule")


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-corpus")
    texts = [text for _, text in EDGE_CASE_ROWS if len(text or "") < 10_000]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [0, 1], "quality": [1, None], "toxic": [None, 0]}),
        folder / "labels.parquet",
    )
    return str(folder)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (_compute_rule_statistics, jobs_sql.DOCUMENT_STATISTICS),
        (jobs.near_duplicate_components, jobs_sql.NEAR_DUPLICATE_COMPONENTS),
        (jobs.passage_removals, jobs_sql.PASSAGE_REMOVALS),
    ],
    ids=["statistics", "near duplicates", "passages"],
)
def test_job_matches_reference_sql(request, spark, tables, job, statement):
    folder = request.getfixturevalue(tables)
    with duckdb.connect(config={"threads": 4}) as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        assert_same_table(
            job(spark, folder).toArrow(), pa.table(connection.sql(statement))
        )
