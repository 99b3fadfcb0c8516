"""Tests for parsing landed pages and files, and for exactly-once ingestion across interruptions."""

import csv
import io
import json
from pathlib import Path

import pytest

from macropanel.indicators import MEASURE_CODES
from macropanel.plans import ingest
from macropanel.project import Project
from macropanel.runtime import small_frame
from macropanel.sources.csv_files import parse_csv_files
from macropanel.sources.pages import parse_fetches
from tests.support.awkward import CSV_HEADER, make_edge_case_rows
from tests.support.rows import (
    entry,
    make_fetch_row,
    make_country_row,
    make_observation_row,
    run,
)
from tests.support.stops import reopen_with_fresh_catalog, stopped_while_writing
from tests.support.tables import (
    assert_same_rows,
    to_sorted_rows,
    write_file,
    write_tables,
)

# Synthetic response bodies, most of them deliberately malformed.
GOOD_BODY = '[{"page":1,"pages":2},[{"id":"a\\"]"},{"id":null}]]'
BODIES = [
    *(GOOD_BODY[:length] for length in range(len(GOOD_BODY) + 1)),
    *(GOOD_BODY[:pos] + GOOD_BODY[pos + 1 :] for pos in range(len(GOOD_BODY))),
    *(
        GOOD_BODY[:pos] + char + GOOD_BODY[pos:]
        for pos in range(len(GOOD_BODY) + 1)
        for char in ',]}["\n\f'
    ),
    *(
        GOOD_BODY + suffix
        for suffix in (" ", "x", ",null", ",[]", ',"more":1', GOOD_BODY)
    ),
    *(
        GOOD_BODY.replace("null", value)
        for value in ("NaN", "'a'", "01", "/**/null", '"b","id":"c"')
    ),
    '[{"pages":2},[],[{"id":"third"}]]',
    '[{"pages":2},[{"id":"a"}],"third"]',
    '[{"pages":2,"links":{"pages":9}},[{"id":"a"}]]',
    '[{"pages":2},{"id":"no list"}]',
    '[{"pages":2},"[]"]',
    '[{"pages":2},]',
]


def _reject_json_constant(constant):
    raise ValueError(constant)


def _reference_parse_body(body):
    try:
        page = json.loads(body, parse_constant=_reject_json_constant)
    except ValueError:
        return False, None, None
    ids = [item.get("id") for item in page[1]] if isinstance(page[1], list) else None
    return True, page[0].get("pages"), ids


def test_page_parsing_matches_strict_json_parser(spark):
    fetches_df = small_frame(
        spark,
        [(body, 200, body) for body in BODIES],
        "text string, http_status int, body string",
    )
    parsed_df = parse_fetches(fetches_df, "struct<id: string>").select(
        "text", "is_good", "page_count", "entries.id"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == {
        body: _reference_parse_body(body) for body in BODIES
    }


def test_csv_parsing_matches_python_csv_reader(spark):
    files = make_edge_case_rows(seed=2)["correction_files"]
    expected = [
        (file_id, *(field or None for field in record))
        for file_id, _, content in files
        for record in list(csv.reader(io.StringIO(content, newline="")))[1:]
        if len(record) == 7
    ]
    files_df = small_frame(
        spark, files, "file_id int, file_name string, content string"
    )
    parsed_df = parse_csv_files(
        files_df, ", ".join(f"{name} string" for name in "abcdefg")
    )
    assert_same_rows(
        parsed_df.filter("problem IS NULL").select("file_id", *"abcdefg"), expected
    )


def test_loads_csv_files_from_directory_and_reports_rejected_rows(
    spark, warehouse, tmp_path
):
    (tmp_path / "correction_files").mkdir()
    content = (
        f'\ufeff{CSV_HEADER}\r\nAAA,2024,X,1.5,TRUE,,"two\nlines"\r\nAAA,soon,X,,,,'
    )
    (tmp_path / "correction_files" / "fixes.csv").write_bytes(content.encode())
    loaded_df = ingest.load_csv_corrections(
        spark, Project(spark, str(tmp_path), warehouse)
    )
    assert to_sorted_rows(loaded_df.drop("file_id")) == [
        ("AAA", 2024, "X", 1.5, True, None, "two\nlines")
    ]
    rejected_df = warehouse.read("rejected_corrections").drop("file_id")
    assert to_sorted_rows(rejected_df) == [
        ("fixes.csv", 2, "unfit year", "AAA,soon,X,,,,")
    ]


@pytest.fixture
def landed_dir(tmp_path):
    """Write source data for three runs: one already loaded, one fully landed, and one aborted on a failed page."""
    entries = [
        entry("AAA", 2024, "inflation", 2.0),
        entry("AAA", 2021, "gdp_growth", None),
    ]
    excluded_entries = [
        entry("ALL", 2024, "inflation", 9.0),
        entry("AAA", 2019, "inflation", 9.0),
    ]
    countries = [{"id": "AAA"}, {"id": "ALL", "region": {"id": "NA"}}]
    return write_tables(
        tmp_path / "data",
        ingest_runs=[run("old"), run("mid"), run("new")],
        raw_countries=[make_country_row("AAA")],
        raw_indicators=[make_observation_row("AAA", 2024, "inflation", 1.0)] * 2,
        country_pages=[
            make_fetch_row(1, "mid", countries),
            make_fetch_row(2, "new", countries),
        ],
        indicator_pages=[
            make_fetch_row(1, "mid", [], status=503),
            make_fetch_row(2, "mid", entries + excluded_entries),
            make_fetch_row(3, "mid", entries[:1]),
            make_fetch_row(4, "new", entries[:1]),
            make_fetch_row(5, "new", entries, page_no=2, status=503),
        ],
    )


LANDED_OBSERVATIONS = [
    make_observation_row("AAA", 2024, "inflation", 2.0, "mid"),
    make_observation_row("AAA", 2021, "gdp_growth", None, "mid"),
]


@pytest.mark.usefixtures("either_size")
def test_restart_completes_partial_load_and_rerun_is_idempotent(
    spark, warehouse, landed_dir
):
    with stopped_while_writing("raw_indicators_ingested"):
        ingest.ingest_run(spark, Project(spark, landed_dir, warehouse))
    assert [
        warehouse.read(name).count() for name in ("raw_countries", "raw_indicators")
    ] == [2, 2]

    reports = []
    for _ in range(2):
        warehouse = reopen_with_fresh_catalog(warehouse)
        reports.append(
            to_sorted_rows(
                ingest.ingest_run(spark, Project(spark, landed_dir, warehouse))
            )
        )
        existing_rows = [make_observation_row("AAA", 2024, "inflation", 1.0)] * 2
        assert_same_rows(
            warehouse.read("raw_indicators"), existing_rows + LANDED_OBSERVATIONS
        )
        assert_same_rows(
            warehouse.read("raw_countries"),
            [make_country_row("AAA"), make_country_row("AAA", "mid")],
        )
    assert reports[0] == reports[1]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.ingest_countries, "raw_countries"),
        (ingest.ingest_indicators, "raw_indicators"),
    ],
)
def test_single_table_ingest_is_idempotent(spark, warehouse, landed_dir, job, table):
    appended_rows = to_sorted_rows(
        job(spark, Project(spark, landed_dir, warehouse, history=False))
    )
    reopened_warehouse = reopen_with_fresh_catalog(warehouse)
    assert job(
        spark, Project(spark, landed_dir, reopened_warehouse, history=False)
    ).isEmpty()
    assert to_sorted_rows(reopened_warehouse.read(table)) == appended_rows != []


@pytest.mark.parametrize(
    "choice", [{"codes": [MEASURE_CODES["gdp_growth"]]}, {"years": (2021, 2021)}]
)
def test_ingest_filters_by_indicator_code_or_year(spark, landed_dir, choice):
    assert_same_rows(
        ingest.ingest_indicators(spark, landed_dir, **choice), LANDED_OBSERVATIONS[1:]
    )


def test_ingest_rejects_temporary_warehouse(spark, landed_dir):
    for source in (landed_dir, Project(spark, landed_dir)):
        with pytest.raises(ValueError, match="target location"):
            ingest.ingest_run(spark, source)


def test_aborted_run_is_skipped_until_missing_pages_land(spark, warehouse, landed_dir):
    assert_same_rows(
        ingest.ingest_indicators(spark, Project(spark, landed_dir, warehouse)),
        LANDED_OBSERVATIONS,
    )
    scores_df = ingest.pages_to_risk_scores(
        spark, Project(spark, landed_dir, warehouse)
    )
    assert to_sorted_rows(scores_df.select("year")) == [(2021,), (2024,)]

    retry_fetch = make_fetch_row(
        6, "new", [entry("AAA", 2022, "inflation", 3.0)], page_no=2
    )
    write_file(
        Path(landed_dir, "indicator_pages.parquet", "retry.parquet"),
        "indicator_pages",
        [retry_fetch],
    )
    scores_df = ingest.pages_to_risk_scores(
        spark, Project(spark, landed_dir, warehouse)
    )
    assert to_sorted_rows(scores_df.select("year")) == [(2022,), (2024,)]
