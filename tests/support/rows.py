"""Row factories for the input tables. All countries, runs and values are synthetic."""

from __future__ import annotations

import json

from macropanel.indicators import MEASURE_CODES
from tests.support.tables import parse_utc_timestamp

LOAD_TIMES = {
    "old": parse_utc_timestamp("2026-01-01T23:30"),
    "mid": parse_utc_timestamp("2026-02-01T00:30"),
    "new": parse_utc_timestamp("2026-03-01T00:30"),
}


def run(run_id: str) -> tuple:
    return run_id, LOAD_TIMES[run_id], 2020, 2025


def make_observation_row(
    country: str, year: int, measure: str, value: float | None, run_id: str = "old"
) -> tuple:
    return (
        country,
        year,
        MEASURE_CODES[measure],
        value,
        None,
        None,
        LOAD_TIMES[run_id],
        run_id,
    )


def make_country_row(country: str, run_id: str = "old") -> tuple:
    return country, *[None] * 8, LOAD_TIMES[run_id], run_id


def entry(country: str, year: int, measure: str, value: float | None) -> dict:
    return {
        "indicator": {"id": MEASURE_CODES[measure]},
        "countryiso3code": country,
        "date": str(year),
        "value": value,
    }


def body(entries: list[dict]) -> str:
    return json.dumps([{"page": 1, "pages": 1}, entries])


def make_fetch_row(
    fetch_id: int, run_id: str, entries: list[dict], page_no: int = 1, status: int = 200
) -> tuple:
    return fetch_id, run_id, 1, page_no, LOAD_TIMES[run_id], status, body(entries)
