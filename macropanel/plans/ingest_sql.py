"""DuckDB SQL equivalents of the jobs that ingest landed pages and correction files."""

from macropanel.plans.models_sql import (
    MEASURE_COLUMNS,
    TRACKED_CODES,
    latest_load_sql,
    risk_scores_sql,
)

_IS_SUCCESSFUL_FETCH = "coalesce(http_status = 200 AND json_valid(body), false)"


def _attempted_pages_sql(pages_table: str) -> str:
    return f"""
    SELECT run_id, request_id, page_no, count(*) AS fetches, count(*) FILTER (NOT {_IS_SUCCESSFUL_FETCH}) AS failed,
           arg_min(body, fetch_id) FILTER ({_IS_SUCCESSFUL_FETCH}) AS content,
           CASE WHEN json_type(content, '$[1]') = 'ARRAY' THEN json_extract(content, '$[1][*]') END AS entries
    FROM {pages_table} GROUP BY run_id, request_id, page_no
    """


def _entries_sql(pages_table: str) -> str:
    return f"(SELECT run_id, unnest(entries) AS entry FROM ({_attempted_pages_sql(pages_table)})) JOIN ingest_runs USING (run_id)"


def _parse_number_sql(text_expr: str) -> str:
    cast_expr = f"try_cast(trim({text_expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({text_expr}), '[0-9eE.+-]+') AND isfinite({cast_expr}) THEN {cast_expr} END"


INGEST_LANDED_COUNTRIES = f"""
SELECT entry ->> 'id' AS country_iso3, entry ->> 'iso2Code' AS country_iso2, entry ->> 'name' AS country_name,
       entry ->> '$.region.value' AS region, entry ->> '$.incomeLevel.value' AS income_level,
       entry ->> '$.lendingType.value' AS lending_type, entry ->> 'capitalCity' AS capital_city,
       {_parse_number_sql("entry ->> 'latitude'")} AS capital_lat, {_parse_number_sql("entry ->> 'longitude'")} AS capital_lon,
       load_ts, run_id
FROM {_entries_sql("country_pages")}
WHERE country_iso3 IS NOT NULL AND (entry ->> '$.region.id') IS DISTINCT FROM 'NA'
"""

INGEST_LANDED_INDICATORS = f"""
SELECT country_iso3, year::BIGINT AS year, indicator_code, value, indicator_name, country_name, load_ts, run_id
FROM (
    SELECT *, entry ->> 'countryiso3code' AS country_iso3, {_parse_number_sql("entry ->> 'date'")} AS year,
           entry ->> '$.indicator.id' AS indicator_code, {_parse_number_sql("entry ->> 'value'")} AS value,
           entry ->> '$.indicator.value' AS indicator_name, entry ->> '$.country.value' AS country_name
    FROM {_entries_sql("indicator_pages")}
) SEMI JOIN ({INGEST_LANDED_COUNTRIES}) USING (run_id, country_iso3)
WHERE year = floor(year) AND year BETWEEN start_year AND end_year AND indicator_code IN ({TRACKED_CODES})
"""

_COMPLETE_RUNS = " INTERSECT ".join(
    f"SELECT run_id FROM ({_attempted_pages_sql(pages_table)}) GROUP BY run_id HAVING count(content) = count(*)"
    for pages_table in ("country_pages", "indicator_pages")
)

INGEST_COUNTRIES = (
    f"SELECT * FROM ({INGEST_LANDED_COUNTRIES}) WHERE run_id IN ({_COMPLETE_RUNS})"
)

INGEST_INDICATORS = (
    f"SELECT * FROM ({INGEST_LANDED_INDICATORS}) WHERE run_id IN ({_COMPLETE_RUNS})"
)


def _append_landed_sql(table: str, landed_sql: str) -> str:
    return f"""(
        SELECT *, '{table}' AS table_name, false AS appended FROM {table}
        UNION ALL BY NAME
        SELECT *, '{table}' AS table_name, true AS appended FROM ({landed_sql})
        WHERE run_id IN ({_COMPLETE_RUNS}) AND run_id NOT IN (SELECT run_id FROM {table})
    )"""


_ALL_COUNTRIES = _append_landed_sql("raw_countries", INGEST_LANDED_COUNTRIES)
_ALL_INDICATORS = _append_landed_sql("raw_indicators", INGEST_LANDED_INDICATORS)

REHEARSE_INGEST = f"""
SELECT table_name, run_id, load_ts, count(*) AS row_count, count(DISTINCT country_iso3) AS countries, appended
FROM ({_ALL_COUNTRIES} UNION ALL BY NAME {_ALL_INDICATORS}) GROUP BY ALL
"""

PAGES_TO_RISK_SCORES = risk_scores_sql(
    f"""
    SELECT country_iso3 AS country_code, year, timezone('UTC', load_ts)::DATE AS date_loaded, {MEASURE_COLUMNS}
    FROM {latest_load_sql(_ALL_INDICATORS)} GROUP BY ALL
    """,
    within="year",
    kept="country_code, year, date_loaded",
)

LANDED_PAGE_AUDIT = f"""
WITH tried AS (
    SELECT 'country' AS source, * FROM ({_attempted_pages_sql("country_pages")})
    UNION ALL SELECT 'indicator', * FROM ({_attempted_pages_sql("indicator_pages")})
), announced AS (
    SELECT *, max((content ->> '$[0].pages')::BIGINT) OVER (PARTITION BY source, run_id, request_id) AS expected_pages
    FROM tried
)
SELECT source, run_id, request_id, sum(fetches)::BIGINT AS fetches, sum(failed)::BIGINT AS failed_fetches,
       count(content) AS delivered_pages, coalesce(sum(len(entries)), 0)::BIGINT AS entries, expected_pages,
       if(expected_pages < 1, 0, expected_pages - count(content) FILTER (page_no BETWEEN 1 AND expected_pages))
           AS missing_pages,
       coalesce(missing_pages = 0, false) AS is_complete
FROM announced GROUP BY source, run_id, request_id, expected_pages
"""

_CORRECTION_RECORDS = rf"""
WITH files AS (
    SELECT file_id, file_name,
           [regexp_replace(line, '\r?\n$', '')
            FOR line IN regexp_extract_all(content || chr(10), '(?:[^"\n]|"[^"]*")*\n')
            IF NOT regexp_full_match(line, '\r?\n')][2:] AS records
    FROM correction_files
), records AS (
    SELECT file_id, file_name, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record FROM files
), split AS (
    SELECT *, [nullif(if(text[1] = '"', replace(text[2:-3], '""', '"'), text[:-2]), '')
               FOR text IN regexp_extract_all(record || ',', '(?:[^",]|"[^"]*")*,')] AS field
    FROM records
)
SELECT *, field[1] AS country_iso3,
       CASE WHEN regexp_full_match(trim(field[2]), '[+-]?[0-9]+') THEN try_cast(field[2] AS BIGINT) END AS year,
       field[3] AS indicator_code, {_parse_number_sql("field[4]")} AS value,
       CASE lower(trim(field[5])) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_estimate,
       CASE WHEN try_cast(field[6] AS DATE)::VARCHAR = trim(field[6]) AND length(trim(field[6])) = 10
            THEN try_cast(field[6] AS DATE) END AS noted_on,
       field[7] AS note,
       CASE WHEN len(field) != 7 THEN 'wrong number of fields'
            WHEN field[2] IS NOT NULL AND year IS NULL THEN 'unfit year'
            WHEN field[4] IS NOT NULL AND value IS NULL THEN 'unfit value'
            WHEN field[5] IS NOT NULL AND is_estimate IS NULL THEN 'unfit is_estimate'
            WHEN field[6] IS NOT NULL AND noted_on IS NULL THEN 'unfit noted_on' END AS problem
FROM split
"""

LOAD_CSV_CORRECTIONS = f"""
SELECT file_id, country_iso3, year, indicator_code, value, is_estimate, noted_on, note
FROM ({_CORRECTION_RECORDS}) WHERE problem IS NULL
"""

REJECTED_CORRECTIONS = f"""
SELECT file_id, file_name, record_no, problem, record FROM ({_CORRECTION_RECORDS}) WHERE problem IS NOT NULL
"""
