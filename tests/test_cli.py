"""End-to-end CLI tests, from starting a run to validating the published tables."""

import re
from pathlib import Path

import pytest

from macropanel.cli import main
from macropanel.plans import JOBS
from tests.support.rows import body, entry
from tests.support.tables import to_sorted_rows

REPOSITORY = Path(__file__).parents[1]


@pytest.fixture
def command(warehouse):
    """Return a function that runs a CLI command against a data directory and the test warehouse."""

    def run(data_dir, *args):
        return main(
            [
                *map(str, args),
                "--data",
                str(data_dir),
                "--warehouse",
                warehouse.location,
            ]
        )

    return run


def test_listed_jobs_match_registry_and_docs(capsys):
    assert main(["list"]) == 0
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed) == list(JOBS)
    documented = re.findall(
        r"^\| `(\w+)` \| (.*?) \|",
        (REPOSITORY / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert dict(documented) == listed


def test_ingest_requires_warehouse_argument(capsys, empty_dir):
    with pytest.raises(SystemExit):
        main(["run", "ingest_run", "--data", empty_dir])
    assert "required: --warehouse" in capsys.readouterr().err


def test_initial_run_ingests_raw_json_files(command, warehouse, tmp_path, capsys):
    assert main(["start-run", "--data", str(tmp_path), "--years", "2024", "2024"]) == 0
    run_id = capsys.readouterr().out.strip()
    entries_by_table = {
        "country_pages": [{"id": "AAA"}],
        "indicator_pages": [
            entry("AAA", year, "inflation", 2.5) for year in (2023, 2024)
        ],
    }
    for table, entries in entries_by_table.items():
        page_path = tmp_path / table / run_id / "1" / "1-1.json"
        page_path.parent.mkdir(parents=True)
        page_path.write_text(body(entries))

    assert command(tmp_path, "run", "ingest_run", "--no-history") == 0
    observations = warehouse.read("raw_indicators")
    countries = warehouse.read("raw_countries")
    assert to_sorted_rows(observations.select("run_id", "year", "value")) == [
        (run_id, 2024, 2.5)
    ]
    assert to_sorted_rows(observations.select("run_id", "load_ts")) == to_sorted_rows(
        countries.select("run_id", "load_ts")
    )


def test_job_accepts_options_and_saves_result(command, warehouse, awkward_dir):
    date_range_option = "days=[2026-01-01, 2026-01-04]"
    assert (
        command(
            awkward_dir,
            "run",
            "daily_visit_spine",
            "--set",
            date_range_option,
            "--save-as",
            "daily",
        )
        == 0
    )
    assert warehouse.read("daily").count() == 3


def test_failed_checks_return_nonzero_exit_code(command, awkward_dir):
    assert command(awkward_dir, "run", "check_table_equality") == 1


def test_example_checks_pass_on_sample_tables(command, warehouse, sample_dir):
    config_path = REPOSITORY / "examples" / "input_checks.toml"
    assert command(sample_dir, "check", config_path, "--store-findings") == 0
    assert not warehouse.read("input_checks_income_periods_no_overlaps").isEmpty()
