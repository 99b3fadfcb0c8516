"""DuckDB SQL equivalents of the dashboard jobs."""

from macropanel.plans.models_sql import (
    COUNTRY_CLASSES,
    COUNTRY_YEAR_WIDE,
    RISK_SCORES,
    STAGED_COUNTRIES,
)

RISK_MAP_FEED = f"""
SELECT country_code, year, country_name, region, income_level, capital_lat, capital_lon,
       risk_internal_score, risk_external_score, risk_overall_score, high_risk_flag, risk_band
FROM ({RISK_SCORES}) JOIN ({STAGED_COUNTRIES}) USING (country_code)
QUALIFY 1 = row_number() OVER (
    PARTITION BY country_code, year
    ORDER BY country_name NULLS LAST, region NULLS LAST, income_level NULLS LAST,
             capital_lat NULLS LAST, capital_lon NULLS LAST
)
"""

RISK_LEADERBOARD = f"""
WITH placed AS (
    SELECT year,
           row_number() OVER (PARTITION BY year ORDER BY round(risk_overall_score, 6) DESC, country_code) AS position,
           country_code, risk_overall_score, risk_band
    FROM ({RISK_SCORES}) WHERE overall_components >= 3
)
SELECT now.*, earlier.position AS previous_position
FROM placed now LEFT JOIN placed earlier ON earlier.country_code = now.country_code AND earlier.year = now.year - 1
WHERE now.position <= 20
"""

COUNTRY_PROFILE = f"""
WITH names AS (
    SELECT country_code, min(country_name) AS country_name FROM ({STAGED_COUNTRIES}) GROUP BY ALL
), growth AS (
    SELECT country_code, count(*) AS years, avg(gdp_pc_growth) AS mean_gdp_pc_growth
    FROM ({COUNTRY_YEAR_WIDE}) GROUP BY ALL
), risk AS (
    SELECT country_code, count(*) AS labelled_years, count(*) FILTER (risk_band = 'High') AS high_years,
           avg(risk_overall_score) AS mean_overall_score, max(year) AS latest_year,
           arg_max(risk_overall_score, year) AS latest_overall_score, arg_max(risk_band, year) AS latest_band
    FROM ({RISK_SCORES}) WHERE overall_components >= 3 GROUP BY ALL
)
SELECT * REPLACE (
    coalesce(years, 0) AS years, coalesce(labelled_years, 0) AS labelled_years, coalesce(high_years, 0) AS high_years
)
FROM names LEFT JOIN growth USING (country_code) LEFT JOIN risk USING (country_code)
"""

REGIONAL_RISK_SUMMARY = f"""
SELECT year, region, income_level, count(*) AS countries, count(*) FILTER (overall_components >= 3) AS labelled,
       count(*) FILTER (high_risk_flag = 1) AS high_risk,
       avg(risk_overall_score) FILTER (overall_components >= 3) AS mean_overall_score,
       max(risk_overall_score) FILTER (overall_components >= 3) AS max_overall_score
FROM ({RISK_SCORES}) LEFT JOIN ({COUNTRY_CLASSES}) USING (country_code) GROUP BY ALL
"""

RISK_BAND_TRANSITIONS = f"""
WITH risk AS ({RISK_SCORES}), moves AS (
    SELECT a.year AS from_year, a.risk_band AS from_band, b.risk_band AS to_band, count(*) AS countries
    FROM risk a JOIN risk b ON a.country_code = b.country_code AND b.year = a.year + 1 GROUP BY ALL
)
SELECT *, countries / sum(countries) OVER (PARTITION BY from_year, from_band) AS share FROM moves
"""

BUILD_DASHBOARDS = f"""
SELECT 'risk_map_feed' AS table_name, count(*) AS row_count FROM ({RISK_MAP_FEED})
UNION ALL SELECT 'risk_leaderboard', count(*) FROM ({RISK_LEADERBOARD})
UNION ALL SELECT 'country_profile', count(*) FROM ({COUNTRY_PROFILE})
UNION ALL SELECT 'regional_risk_summary', count(*) FROM ({REGIONAL_RISK_SUMMARY})
UNION ALL SELECT 'risk_band_transitions', count(*) FROM ({RISK_BAND_TRANSITIONS})
"""
