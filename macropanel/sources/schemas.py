"""Explicit schemas for all input tables. Schemas are never inferred from files."""

_FETCH_SCHEMA = (
    "fetch_id bigint NOT NULL, run_id string NOT NULL, request_id bigint NOT NULL, page_no int NOT NULL,"
    " fetched_at timestamp NOT NULL, http_status int, body string"
)

SCHEMAS = {
    "raw_indicators": (
        "country_iso3 string NOT NULL, year bigint NOT NULL, indicator_code string NOT NULL, value double,"
        " indicator_name string, country_name string, load_ts timestamp NOT NULL, run_id string NOT NULL"
    ),
    "raw_countries": (
        "country_iso3 string NOT NULL, country_iso2 string, country_name string, region string,"
        " income_level string, lending_type string, capital_city string, capital_lat double,"
        " capital_lon double, load_ts timestamp NOT NULL, run_id string NOT NULL"
    ),
    "ingest_runs": (
        "run_id string NOT NULL, load_ts timestamp NOT NULL, start_year bigint NOT NULL,"
        " end_year bigint NOT NULL"
    ),
    "indicator_pages": _FETCH_SCHEMA,
    "country_pages": _FETCH_SCHEMA,
    "archived_indicators": (
        "country_iso3 string, year int, indicator_code string, value double, is_estimate boolean,"
        " footnote string, run_id bigint NOT NULL, exported_on date NOT NULL"
    ),
    "correction_files": "file_id bigint NOT NULL, file_name string NOT NULL, content string NOT NULL",
    "income_periods": (
        "period_id bigint NOT NULL, country_iso3 string, income_level string, valid_from date,"
        " valid_to date, is_provisional boolean"
    ),
    "dashboard_visits": (
        "visit_id bigint NOT NULL, user_id bigint, visited_at timestamp, event string, url string,"
        " referrer string"
    ),
}

# Append-only tables populated by ingestion, in write order.
RAW_TABLES = ("raw_countries", "raw_indicators")
PAGE_TABLES = ("country_pages", "indicator_pages")
