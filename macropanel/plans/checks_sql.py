"""DuckDB SQL equivalents of the data quality checks on the input tables."""

from macropanel.plans.models_sql import (
    TRACKED_CODES,
    latest_load_sql,
    previous_load_sql,
)

_FIRST_LOAD = (
    "(SELECT * FROM raw_indicators QUALIFY dense_rank() OVER (ORDER BY load_ts) = 1)"
)
_SERIES_KEY = "run_id, country_iso3, indicator_code"
_SYMMETRIC_DIFFERENCE = """
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
"""

CHECK_SUITE = f"""
WITH repeated AS (
    SELECT count(*) AS copies FROM raw_indicators GROUP BY {_SERIES_KEY}, year HAVING copies > 1
), counts(check_name, failures) AS (
    SELECT 'value_not_null', count(*) FROM raw_indicators WHERE year < 2025 AND value IS NULL
    UNION ALL SELECT 'year_from_2020', count(*) FROM raw_indicators WHERE year < 2020
    UNION ALL SELECT 'online_share_range', count(*) FROM raw_indicators
              WHERE indicator_code = 'IT.NET.USER.ZS' AND value NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'code_not_empty', count(*) FROM raw_indicators WHERE regexp_full_match(country_iso3, ' *')
    UNION ALL SELECT 'unique_observation', count(*) FROM repeated
    UNION ALL SELECT 'known_country', count(*) FROM raw_indicators ANTI JOIN raw_countries USING (country_iso3)
    UNION ALL SELECT 'surplus_rows', coalesce(sum(copies - 1), 0)::BIGINT FROM repeated
)
SELECT *, CASE WHEN failures = 0 THEN 'pass'
               WHEN failures > 100 AND check_name != 'value_not_null' THEN 'error' ELSE 'warn' END AS status
FROM counts
"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, country_iso3, year, indicator_code, value"
    f" FROM archived_indicators WHERE {name} IS NULL"
    for name in ("country_iso3", "year", "indicator_code")
)

CHECK_UNIQUE = f"""
SELECT country_iso2, count(*) AS row_count
FROM {latest_load_sql("raw_countries")} GROUP BY ALL HAVING count(country_iso2) > 1
"""

CHECK_UNIQUE_COMBINATION = """
SELECT country_iso3, year, indicator_code, count(*) AS row_count
FROM archived_indicators GROUP BY ALL HAVING row_count > 1
"""

CHECK_EXPRESSION_IS_TRUE = """
SELECT 'ends_after_start' AS rule_name, period_id, valid_from, valid_to FROM income_periods WHERE valid_to <= valid_from
UNION ALL
SELECT 'provisional_is_recent', period_id, valid_from, valid_to FROM income_periods
WHERE is_provisional AND valid_from < DATE '2020-01-01' AND valid_to IS NOT NULL
"""

CHECK_ACCEPTED_RANGE = """
SELECT CASE WHEN indicator_code = 'IT.NET.USER.ZS' AND (value < 0 OR value > 100) THEN 'online_share'
            WHEN indicator_code = 'FI.RES.TOTL.MO' AND (value <= 0 OR value >= 24) THEN 'reserves'
            WHEN indicator_code = 'FP.CPI.TOTL.ZG' AND value > 100 THEN 'inflation' END AS rule_name,
       run_id, country_iso3, year, value
FROM raw_indicators WHERE rule_name IS NOT NULL
"""

CHECK_VALUE_LISTS = f"""
SELECT rule_name, value_field, count(*) AS row_count
FROM (
    SELECT 'accepted_codes', indicator_code FROM raw_indicators WHERE indicator_code NOT IN ({TRACKED_CODES})
    UNION ALL SELECT 'accepted_income', income_level FROM raw_countries
              WHERE income_level NOT IN ('Low', 'Lower-middle', 'Upper-middle', 'High')
    UNION ALL SELECT 'forbidden_countries', country_iso3 FROM raw_indicators WHERE country_iso3 IN ('ALL', 'NA', '')
) found(rule_name, value_field) GROUP BY ALL
"""

CHECK_NOT_EMPTY_STRING = """
SELECT run_id, country_iso3, column_name, text = '' AS fails_untrimmed
FROM raw_countries UNPIVOT (text FOR column_name IN (country_iso2, country_name, region, lending_type, capital_city))
WHERE regexp_full_match(text, ' *')
"""

CHECK_NOT_CONSTANT = f"""
SELECT {_SERIES_KEY}, any_value(value) AS constant_value, count(value) AS value_count
FROM raw_indicators GROUP BY ALL HAVING count(DISTINCT value) = 1
"""

CHECK_AT_LEAST_ONE = f"""
SELECT if(grouping(run_id) = 0, 'series', 'table') AS scope, {_SERIES_KEY}, count(*) AS row_count
FROM raw_indicators GROUP BY GROUPING SETS (({_SERIES_KEY}), ()) HAVING count(value) = 0
"""

CHECK_NOT_NULL_PROPORTION = """
SELECT run_id, country_iso3, count(*) AS row_count, count(value) / count(*) AS not_null_proportion
FROM raw_indicators GROUP BY ALL HAVING 100 * count(value) NOT BETWEEN 50 * count(*) AND 95 * count(*)
"""

CHECK_RECENCY = """
SELECT check_mode, country_iso3, most_recent
FROM (SELECT country_iso3, max(load_ts) AS most_recent FROM raw_indicators GROUP BY ALL)
JOIN (
    VALUES ('with_time', TIMESTAMPTZ '2026-07-06 12:00:00+00'), ('date_only', TIMESTAMPTZ '2026-07-06 00:00:00+00')
) modes(check_mode, threshold) ON most_recent < threshold
"""

CHECK_SEQUENTIAL_YEARS = f"""
SELECT {_SERIES_KEY}, year, lag(year) OVER (PARTITION BY {_SERIES_KEY} ORDER BY year) AS previous_year
FROM raw_indicators QUALIFY year - 1 != previous_year
"""

CHECK_SEQUENTIAL_IDS = """
SELECT visit_id, lag(visit_id) OVER (ORDER BY visit_id) AS previous_visit_id
FROM dashboard_visits QUALIFY visit_id - 1 != previous_visit_id
"""

CHECK_SEQUENTIAL_HOURS = """
SELECT event, visit_hour, lag(visit_hour) OVER (PARTITION BY event ORDER BY visit_hour) AS previous_hour
FROM (
    SELECT DISTINCT event, timezone('UTC', date_trunc('hour', timezone('UTC', visited_at))) AS visit_hour
    FROM dashboard_visits WHERE visited_at IS NOT NULL
)
QUALIFY epoch(visit_hour) - epoch(previous_hour) != 3600
"""

CHECK_EXCLUSIVE_PERIODS = """
WITH ranges AS (
    SELECT country_iso3, valid_from AS lower_bound, coalesce(valid_to, DATE '2099-01-01') AS upper_bound,
           lead(valid_from) OVER sequence AS next_lower_bound, lead(period_id) OVER sequence IS NULL AS is_last
    FROM income_periods
    WINDOW sequence AS (
        PARTITION BY country_iso3 ORDER BY valid_from NULLS FIRST, coalesce(valid_to, DATE '2099-01-01'), period_id
    )
), judged AS (
    SELECT *, unnest(['allowed', 'not_allowed', 'required']) AS gaps,
           unnest([upper_bound <= next_lower_bound, upper_bound = next_lower_bound, upper_bound < next_lower_bound])
               AS fits
    FROM ranges
)
SELECT gaps, country_iso3, lower_bound, upper_bound, next_lower_bound,
       (lower_bound < upper_bound) IS TRUE AS bounds_ok, is_last OR fits IS TRUE AS next_ok
FROM judged WHERE NOT bounds_ok OR NOT next_ok
"""

CHECK_EXCLUSIVE_ID_RANGES = """
SELECT request_id, min(fetch_id) AS lower_bound, max(fetch_id) AS upper_bound,
       lead(min(fetch_id)) OVER (ORDER BY min(fetch_id)) AS next_lower_bound
FROM indicator_pages GROUP BY request_id QUALIFY upper_bound >= next_lower_bound
"""

CHECK_RELATIONSHIPS_WHERE = """
SELECT country_iso3, year, run_id FROM raw_indicators
WHERE indicator_code = 'DT.DOD.DECT.GN.ZS' AND value IS NOT NULL
  AND country_iso3 NOT IN (SELECT country_iso3 FROM raw_countries WHERE lending_type IN ('Grant', 'Mixed', 'Market'))
"""

CHECK_NAMES_AGREE = """
SELECT run_id, country_iso3, year, indicator_code, country_name AS actual, expected
FROM raw_indicators
JOIN (SELECT run_id, country_iso3, max(country_name) AS expected FROM raw_countries GROUP BY ALL)
    USING (run_id, country_iso3)
WHERE actual != expected
"""

CHECK_CARDINALITY_EQUALITY = f"""
WITH a AS (SELECT country_iso3, count(*) AS num_rows FROM archived_indicators GROUP BY ALL),
     b AS (SELECT country_iso3, count(*) AS num_rows FROM {_FIRST_LOAD} GROUP BY ALL)
SELECT which_diff[1] AS side, country_iso3, num_rows FROM ({_SYMMETRIC_DIFFERENCE})
"""

_ROUNDED_COLUMNS = """
country_iso3, year::BIGINT AS year, indicator_code, round(value::VARCHAR::DECIMAL(38, 9), 4)::DOUBLE AS value
"""

CHECK_EQUALITY_WITH_PRECISION = f"""
WITH a AS (SELECT {_ROUNDED_COLUMNS} FROM archived_indicators), b AS (SELECT {_ROUNDED_COLUMNS} FROM {_FIRST_LOAD}) {_SYMMETRIC_DIFFERENCE}
"""

CHECK_TABLE_EQUALITY = f"""
WITH a AS (SELECT * EXCLUDE (load_ts, run_id) FROM {latest_load_sql("raw_countries")}),
     b AS (SELECT * EXCLUDE (load_ts, run_id) FROM {previous_load_sql("raw_countries")})
{_SYMMETRIC_DIFFERENCE}
"""

CHECK_EQUAL_ROWCOUNT = f"""
SELECT country_iso3, year::BIGINT AS year, count_a, count_b, abs(count_a - count_b) AS diff_count,
       (diff_count > 0) IS TRUE AS fails, fails OR diff_count IS NULL AS fails_strict
FROM (SELECT country_iso3, year, count(*) AS count_a FROM archived_indicators GROUP BY ALL)
FULL JOIN (SELECT country_iso3, year, count(*) AS count_b FROM {_FIRST_LOAD} GROUP BY ALL) USING (country_iso3, year)
"""

CHECK_FEWER_ROWS_THAN = f"""
WITH a AS (SELECT country_iso3, count(value) AS count_a FROM {previous_load_sql("raw_indicators")} GROUP BY ALL),
     b AS (SELECT country_iso3, count(value) AS count_b FROM {latest_load_sql("raw_indicators")} GROUP BY ALL)
SELECT country_iso3, count_a, count_b,
       CASE sign(count_a - count_b) WHEN 1 THEN count_a - count_b WHEN 0 THEN 1 ELSE 0 END AS row_count_delta
FROM (FROM a WHERE count_a > 0) FULL JOIN (FROM b WHERE count_b > 0) USING (country_iso3)
"""

CHECK_COLUMN_SET = f"""
WITH a AS (SELECT upper(column_name) AS column_name FROM (DESCRIBE raw_indicators)),
     b AS (SELECT upper(column_name) AS column_name FROM (DESCRIBE archived_indicators))
SELECT column_name, if(which_diff = 'a_minus_b', 'missing', 'unexpected') AS problem FROM ({_SYMMETRIC_DIFFERENCE})
"""
