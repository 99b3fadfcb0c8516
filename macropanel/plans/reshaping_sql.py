"""DuckDB SQL equivalents of the reshaping jobs."""

from macropanel.indicators import MEASURES
from macropanel.plans.models_sql import COUNTRY_YEAR_WIDE, latest_load_sql

PIVOT_YEAR_COUNTS = f"""
SELECT run_id, country_iso3,
       {", ".join(f"count(*) FILTER (year = {year}) AS y_{year}_rows" for year in range(2020, 2026))}
FROM raw_indicators GROUP BY ALL
"""

PIVOT_INFLATION_THRESHOLDS = f"""
SELECT run_id, year, {", ".join(f"count(*) FILTER (value >= {rate}) AS at_least_{rate}" for rate in (0, 5, 10, 50))}
FROM raw_indicators WHERE indicator_code = 'FP.CPI.TOTL.ZG' GROUP BY ALL
"""

PIVOT_DISCOVERED_LABELS = f"""
WITH latest AS {latest_load_sql("raw_indicators")}, frequent AS (
    SELECT indicator_name,
           regexp_replace(regexp_replace(lower('n_' || indicator_name), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g')
               AS column_name
    FROM latest WHERE indicator_name IS NOT NULL
    GROUP BY indicator_name ORDER BY count(*) DESC, indicator_name LIMIT 12
), hits AS (
    SELECT country_iso3, column_name, 1 AS hit FROM latest JOIN frequent USING (indicator_name)
    UNION ALL SELECT country_iso3, unnest((SELECT list(column_name) FROM frequent)), NULL FROM latest
)
SELECT country_iso3, column_name, count(hit) AS row_count FROM hits GROUP BY ALL
"""

UNPIVOT_MEASURES = f"""
SELECT country_code, year, field_name, value
FROM ({COUNTRY_YEAR_WIDE}) UNPIVOT INCLUDE NULLS (value FOR field_name IN ({", ".join(MEASURES)}))
"""

UNPIVOT_MIXED_TYPES = """
SELECT period_id, unnest(['income_level', 'valid_from', 'valid_to', 'is_provisional']) AS prop,
       unnest([income_level, valid_from::VARCHAR, valid_to::VARCHAR, is_provisional::VARCHAR]) AS val
FROM income_periods
"""

UNION_BY_NAME = """
SELECT 'raw_indicators' AS source_relation, * FROM raw_indicators
UNION ALL BY NAME
SELECT 'archived_indicators' AS source_relation, * REPLACE (run_id::VARCHAR AS run_id) FROM archived_indicators
"""

UNION_FILTERED = f"""
SELECT country_iso3, year, indicator_code, value, is_estimate, run_id, load_ts
FROM ({UNION_BY_NAME}) WHERE year >= 2024 AND value IS NOT NULL
"""

DEDUPLICATE_OBSERVATIONS = """
SELECT * FROM raw_indicators
QUALIFY 1 = row_number() OVER (
    PARTITION BY country_iso3, year, indicator_code
    ORDER BY load_ts DESC, value DESC NULLS LAST, indicator_name NULLS LAST, country_name NULLS LAST, run_id
)
"""

SELECT_ALL_EXCEPT = """
SELECT country_iso3, year, indicator_code, value, i.country_name, run_id,
       c.country_name AS dim_country_name_label, region AS dim_region_label,
       income_level AS dim_income_level_label, lending_type AS dim_lending_type_label
FROM raw_indicators i JOIN raw_countries c USING (run_id, country_iso3)
"""

GROUP_BY_LEADING_COLUMNS = """
SELECT country_iso3, year, count(*) AS row_count, count(value) AS value_count, sum(value) AS value_total
FROM archived_indicators GROUP BY 1, 2
"""

NUMBER_SERIES = "SELECT row_number() OVER () AS generated_number FROM raw_indicators"

PERIOD_MONTH_SPINE = """
SELECT period_id, month_index, (valid_from + to_months(month_index::INT))::DATE AS date_month,
       country_iso3, income_level
FROM (
    SELECT *, unnest(range(date_diff('month', valid_from, coalesce(valid_to, DATE '2026-07-01')))) AS month_index
    FROM income_periods
)
"""
