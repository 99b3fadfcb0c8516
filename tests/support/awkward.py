"""Small edge-case input tables with nulls, ties, duplicates, hot keys and boundary values.

All content, including the malformed pages and files, is synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from random import Random

from macropanel.indicators import TRACKED_CODES
from tests.support.tables import parse_utc_timestamp

# The last two sort differently by code point than by UTF-16 code unit.
CODES = ["AAA", "aaa", "AAA ", "", " ", "NA", "ALL", "Ä'\\`", "\uff21", "\U0001d400"]
COUNTRIES = CODES + [f"C{i:02d}" for i in range(22)]
SERIES = [*TRACKED_CODES, "fp.cpi.totl.zg", "FP.CPI.TOTL.ZG ", "", "XP.LAND.AREA"]
YEARS = [2018, 2020, 2021, 2022, 2024, 2025]
VALUES = [
    None,
    None,
    0.0,
    -0.0,
    1.0,
    2.0,
    5.0,
    16.0,
    24.0,
    50.0,
    100.0,
    100.5,
    -3.5,
    1e-12,
    -1e-12,
    2.00005,
    1e12,
]
LABELS = [
    None,
    "",
    " ",
    "\t",
    "Real GDP",
    "REAL  GDP",
    "real-gdp",
    "7 Isles",
    "Côte d'Or",
    "a.b`c",
    "%",
    "x" * 300,
]
LABELS += [f"Label {i}" for i in range(4)]
LATITUDES = [None, 0.0, -0.0, 10.0, -10.0, 90.0, -90.0, 89.9999, 95.0, 45.5]
LONGITUDES = [None, 0.0, 20.0, -160.0, 180.0, -180.0, 179.99, -179.99, 200.0]

RUNS = [
    ("first", parse_utc_timestamp("1969-12-31T23:59:59.999999"), 2020, 2024),
    ("second", parse_utc_timestamp("2026-07-05T23:59:59.999999"), 2020, 2025),
    ("third", parse_utc_timestamp("2026-07-06T00:10:00"), 2020, 2025),
    ("fourth", parse_utc_timestamp("2026-07-06T12:00:00"), 2020, 2025),
    ("half loaded", parse_utc_timestamp("2026-07-07T00:41:02"), 2020, 2025),
    ("it's narrow", parse_utc_timestamp("2026-08-03T14:30:55"), 2024, 2024),
    ("complete", parse_utc_timestamp("2026-11-01T04:00:00.000001"), 2020, 2025),
    ("aborted", parse_utc_timestamp("2026-12-01T00:00:00"), 2020, 2025),
    ("without observations", parse_utc_timestamp("2027-01-01T00:00:00"), 2020, 2025),
]
LOADS = [(load_ts, run_id) for run_id, load_ts, *_ in RUNS[:4]] + [(RUNS[3][1], "")]

NUMBER_TEXTS = [
    None,
    "",
    "12.75",
    " -3 ",
    "+.5",
    "5.",
    "1e2",
    "1E400",
    "..",
    "1,204",
    "NaN",
    "Infinity",
    "1d",
    "\t1",
]
YEAR_TEXTS = [
    None,
    "2019",
    "2021.5",
    "2022Q3",
    " 2024 ",
    "2024.0",
    "2.024e3",
    "1e30",
    *map(str, range(2020, 2027)),
]
FAILED_FETCHES = [
    (503, "[]"),
    (None, None),
    (200, None),
    (200, ""),
    (200, "<html>"),
    (200, '[{"pages":9},[{"id":'),
]
EMPTY_BODIES = [
    "[]",
    "{}",
    "null",
    '"text"',
    '[{"pages":0},null]',
    '[{"pages":5}]',
    '[{"pages":null},{}]',
    "[7,[]]",
]

LINKS = [
    None,
    "",
    "example.org",
    "example.org?utm_source=a",
    "example.org?next=/a/b?c",
    "https://example.org:8080/map/#top",
    "HTTP://example.org/a?utm_source=&utm_medium=m#x",
    "android-app://org.example/http://inner/",
    "http://example.org/?xutm_source=a&utm_source=b",
    "https://example.org/ü?utm_medium=autm_medium=b&utm_source=%zz",
    "hthttp://tps://example.org/line\nbreak?utm_source=a\nb",
    *(f"https://host{i}.example" for i in range(20)),
]

CSV_HEADER = "country_iso3,year,indicator_code,value,is_estimate,noted_on,note"
CSV_TEXTS = ["", '""', "AAA", " a ", "NULL", "#1", "C:\\"]
CSV_TEXTS += ['"a,b"', '"say ""hi"""', '""""', '"a\r\n\nb"', '"C:\\"', '" "']
CSV_FIELDS = [
    (CSV_TEXTS, CSV_TEXTS),
    (["2024", " -7 ", '"+2020"', ""], ["2024.0", "x", " ", "9" * 20]),
    (CSV_TEXTS, CSV_TEXTS),
    (["1.5", " -2e3 ", ".5", '""'], ['"1,5"', "NaN", "1e999", "1f"]),
    (["true", " FALSE ", "tRue", ""], ["yes", "1"]),
    (
        ["2024-02-29", " 2026-01-31 ", ""],
        ["2023-02-29", "2024-2-9", "2024-02-29T00:00"],
    ),
    (CSV_TEXTS, CSV_TEXTS),
]


def make_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    observations = _observations(random)
    return {
        "ingest_runs": RUNS,
        "raw_indicators": observations,
        "raw_countries": _countries(random),
        "archived_indicators": _make_archive_rows(random, observations),
        "country_pages": _make_fetches(
            random, _make_country_entry, 8, [run_id for run_id, *_ in RUNS[3:]]
        ),
        "indicator_pages": _make_fetches(
            random, _make_indicator_entry, 200, [run_id for run_id, *_ in RUNS[3:-1]]
        ),
        "correction_files": [
            (i, f"file{i % 5}.csv", _make_csv_content(random)) for i in range(30)
        ],
        "income_periods": _make_periods(random),
        "dashboard_visits": _make_visits(random),
    }


def _add_duplicates_and_skew(random: Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 10% of the rows and repeat one row until it makes up about a third of the table."""
    rows = rows + random.sample(rows, len(rows) // 10) + rows[-1:] * (len(rows) // 2)
    random.shuffle(rows)
    return rows


def _observations(random: Random) -> list[tuple]:
    def sample_value() -> float | None:
        return (
            random.choice(VALUES)
            if random.random() < 0.6
            else round(random.gauss(5, 10), 5)
        )

    rows = [("AAA", 2030, code, 1.0, None, None, *LOADS[3]) for code in TRACKED_CODES]
    for load in LOADS:
        for country in random.sample(COUNTRIES, 28 if load[1] else 2):
            for year in random.sample(YEARS, random.choice([1, 2, 5, 6, 6, 6, 6])):
                for code in random.choices(
                    SERIES, k=random.choice([1, 12, 25, 25, 25, 25])
                ):
                    rows.append(
                        (
                            country,
                            year,
                            code,
                            sample_value(),
                            *random.choices(LABELS, k=2),
                            *load,
                        )
                    )
    return _add_duplicates_and_skew(random, rows)


def _countries(random: Random) -> list[tuple]:
    def make_country(code: str) -> tuple:
        return (
            code,
            random.choice([None, "", "NA", "AA", " "]),
            random.choice(LABELS),
            random.choice([None, "", "North", "North ", *CODES[-2:]]),
            random.choice([None, "Low", "low", "High"]),
            random.choice([None, "  ", "Grant", "Other", "Other", "Other"]),
            random.choice(LABELS),
            random.choice(LATITUDES),
            random.choice(LONGITUDES),
        )

    versions = [make_country(code) for code in COUNTRIES[:-2] for _ in range(2)]
    loads = [*LOADS, (RUNS[4][1], RUNS[4][0])]
    return [
        (*version, *load)
        for load in loads
        for version in random.choices(versions, k=70)
    ]


def _make_archive_rows(random: Random, observations: list[tuple]) -> list[tuple]:
    rows = []
    for *key, value, _, _, _, run_id in observations:
        if run_id == "first" and random.random() < 0.97:
            key = [None if random.random() < 0.02 else part for part in key]
            value = value and value + random.choice([0, 0, 0, 1e-7, -1e-10, 0.01])
            rows.append(
                (
                    *key,
                    value,
                    random.choice([None, True]),
                    random.choice(LABELS),
                    2**40,
                    date(2025, 1, 1),
                )
            )
    return _add_duplicates_and_skew(random, rows)


def _make_country_entry(random: Random) -> dict:
    return {
        "id": random.choice([None, *COUNTRIES[:14]]),
        "iso2Code": random.choice(["NA", "", None]),
        "name": random.choice([*LABELS, 'quote " and ],[ brackets']),
        "region": random.choice(
            [None, {}, {"id": None}, {"id": "NA"}, {"id": "na", "value": "North"}]
        ),
        "incomeLevel": random.choice([None, {"id": "L", "value": "Low"}]),
        "lendingType": {"value": "Grant"},
        "capitalCity": random.choice(LABELS),
        "latitude": random.choice(NUMBER_TEXTS),
        "longitude": random.choice(NUMBER_TEXTS),
    }


def _make_indicator_entry(random: Random) -> dict:
    return {
        "indicator": {
            "id": random.choice([None, *SERIES]),
            "value": random.choice(LABELS),
        },
        "country": random.choice([None, {"id": "A", "value": random.choice(LABELS)}]),
        "countryiso3code": random.choice([None, *COUNTRIES[:15]]),
        "date": random.choice(YEAR_TEXTS),
        "value": random.choice([*VALUES, *NUMBER_TEXTS, 7, 10**25, 0.1 + 0.2]),
        "unit": [{"nested": []}],
    }


def _make_fetches(
    random: Random, make_entry, entries_per_page: int, run_ids: list[str]
) -> list[tuple]:
    def make_body() -> str:
        if random.random() < 0.15:
            return random.choice(EMPTY_BODIES)
        header = {
            "pages": random.choice([2, 3, 3, 4]),
            **random.choice([{}, {}, {"note": ['"}']}, {"note": "},"}]),
        }
        entries = [make_entry(random) for _ in range(entries_per_page)]
        entries = [
            {key: value for key, value in entry.items() if random.random() < 0.97}
            for entry in entries
        ]
        json_options = random.choice(
            [{"separators": (",", ":")}, {"indent": 1}, {"ensure_ascii": False}]
        )
        return json.dumps([header, entries + entries[:1]], **json_options)

    attempts = [("aborted", 99, 1, *failure) for failure in FAILED_FETCHES]
    for run_index, run_id in enumerate([*run_ids, "unlisted"]):
        for request_id in (run_index, run_index + 3):
            for page_no in random.sample([0, 1, 2, 3], random.choice([3, 4])):
                responses = [
                    (200, make_body()) for _ in range(random.choice([1, 1, 2]))
                ]
                responses += random.sample(
                    [*FAILED_FETCHES, (500, make_body())], random.choice([0, 0, 2])
                )
                attempts += [
                    (run_id, request_id, page_no, *resp)
                    for resp in random.sample(responses, len(responses))
                ]
    fetches = [
        (3 * i, *attempt[:3], RUNS[4][1], *attempt[3:])
        for i, attempt in enumerate(attempts)
    ]
    return random.sample(fetches, len(fetches))


def _make_csv_content(random: Random) -> str:
    lines = [random.choice(["", "\ufeff"]) + CSV_HEADER]
    for _ in range(random.choice([0, 5, 25])):
        fields = [
            random.choice(valid if random.random() < 0.93 else invalid)
            for valid, invalid in CSV_FIELDS
        ]
        lines.append(
            ",".join(
                random.choice(
                    [fields] * 12 + [fields[:6], fields[:1], [*fields, ""], []]
                )
            )
        )
    line_end = random.choice(["\n", "\r\n"])
    return line_end.join(lines) + random.choice(["", line_end])


def _make_periods(random: Random) -> list[tuple]:
    days = "1969-12-27 1969-12-28 2019-12-31 2020-01-01 2020-01-31 2020-02-29 2020-03-01 2026-07-31 2099-01-01"
    dates = [None, *map(date.fromisoformat, days.split())]
    periods = [
        (
            random.choice([None, *COUNTRIES]),
            random.choice(LABELS),
            *random.choices(dates, k=2),
            is_provisional,
        )
        for is_provisional in [None, True, False] * 30
    ]
    return [
        (period_id, *period)
        for period_id, period in enumerate(_add_duplicates_and_skew(random, periods))
    ]


def _make_visits(random: Random) -> list[tuple]:
    starts = [
        "1969-12-31T21:00",
        "2025-12-31T21:00",
        "2026-03-08T02:00",
        "2026-06-30T21:00",
        "2026-11-01T01:00",
    ]

    def sample_ts():
        offset = timedelta(
            minutes=30 * random.randrange(14), microseconds=random.choice([0, -1])
        )
        return (
            None
            if random.random() < 0.05
            else parse_utc_timestamp(random.choice(starts)) + offset
        )

    events = [None, "view", "view", "view", "View", "filter", "download", "share"]
    ids = [*random.sample(range(-20, 420), 400), -(2**62), 2**63 - 1, 1000]
    visits = [
        (
            visit_id,
            random.choice([None, 0, 1, 2, 3]),
            sample_ts(),
            random.choice(events),
            *random.choices(LINKS, k=2),
        )
        for visit_id in ids
    ]
    return _add_duplicates_and_skew(random, visits)
