"""DuckDB SQL equivalents of the exploratory analysis jobs that produce exact results."""

from macropanel.indicators import MEASURES
from macropanel.plans.derivations_sql import distance_miles_sql
from macropanel.plans.models_sql import (
    COUNTRY_YEAR_WIDE,
    GROWTH_TARGETS,
    STAGED_COUNTRIES,
    STAGED_INDICATORS,
    TRACKED_CODES,
    subscore_sql,
)

INDICATOR_PROFILE = f"""
SELECT indicator_code, year, count(*) AS row_count, count(value) AS value_count,
       count(DISTINCT country_code) FILTER (value IS NOT NULL) AS countries,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM ({STAGED_INDICATORS}) GROUP BY ALL
"""

_CORRELATION_COLUMNS = [*MEASURES, "target_gdp_pc_growth_next_year"]

MEASURE_CORRELATIONS = f"""
WITH names AS (
    SELECT unnest({_CORRELATION_COLUMNS}) AS name
), cells AS (
    SELECT country_code, year, unnest({_CORRELATION_COLUMNS}) AS name, unnest([{", ".join(_CORRELATION_COLUMNS)}]) AS value
    FROM ({GROWTH_TARGETS})
), points AS (
    SELECT a.name AS measure_a, b.name AS measure_b, a.value AS x, b.value AS y
    FROM cells a JOIN cells b USING (country_code, year) WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT measure_a, measure_b, count(x) AS pairs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM (SELECT a.name AS measure_a, b.name AS measure_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN points USING (measure_a, measure_b) GROUP BY ALL
"""

RISK_SUBSCORES = f"""
SELECT country_code, year, {subscore_sql("inflation")} AS inflation_score, {subscore_sql("gov_debt_gdp")} AS gov_debt_score,
       {subscore_sql("ext_debt_gni")} AS ext_debt_score, {subscore_sql("debt_service_exports")} AS debt_service_score,
       {subscore_sql("reserves_months_imports", inverted=True)} AS reserves_score
FROM ({COUNTRY_YEAR_WIDE})
"""

INFLATION_HISTOGRAM = """
SELECT run_id, year,
       (CASE WHEN value < 0 THEN 0 WHEN value >= 16 THEN 9 ELSE floor(value / 2) + 1 END)::BIGINT AS bucket,
       count(*) AS row_count, min(value) AS min_value, max(value) AS max_value
FROM raw_indicators WHERE indicator_code = 'FP.CPI.TOTL.ZG' GROUP BY ALL
"""

PANEL_GAPS = f"""
WITH country_years AS (
    SELECT country_code, unnest(range(2020, 2026)) AS year FROM ({STAGED_COUNTRIES}) GROUP BY country_code
), expected AS (
    SELECT *, unnest([{TRACKED_CODES}]) AS indicator_code FROM country_years
)
SELECT country_code, year, indicator_code, if(count(date_loaded) = 0, 'no_row', 'null_value') AS reason
FROM expected LEFT JOIN ({STAGED_INDICATORS}) USING (country_code, year, indicator_code)
GROUP BY ALL HAVING count(value) = 0
"""

NEAREST_CAPITALS = f"""
WITH capitals AS (
    SELECT DISTINCT ON (country_code) country_code, capital_lat AS lat, capital_lon AS lon FROM ({STAGED_COUNTRIES})
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 ORDER BY country_code, lat, lon
)
SELECT a.country_code, b.country_code AS neighbour_code,
       {distance_miles_sql("a.lat", "a.lon", "b.lat", "b.lon")} * 1.60934 AS distance_km
FROM capitals a JOIN capitals b ON a.country_code != b.country_code
QUALIFY row_number() OVER (PARTITION BY a.country_code ORDER BY round(distance_km, 6), neighbour_code) = 1
"""
