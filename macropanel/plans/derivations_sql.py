"""DuckDB SQL equivalents of the column derivation jobs."""

from macropanel.plans.models_sql import COUNTRY_YEAR_WIDE, latest_load_sql


def distance_miles_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build a SQL expression for the great-circle distance in miles. All coordinates must be non-null."""
    haversine = (
        f"sin(radians({lat2} - {lat1}) / 2) ** 2"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2"
    )
    return f"2 * 3961 * asin(sqrt(greatest(0, least(1, {haversine}))))"


EMPTY_STRINGS_TO_NULL = """
SELECT nullif(country_iso3, '') AS country_iso3, nullif(country_iso2, '') AS country_iso2,
       nullif(country_name, '') AS country_name, nullif(region, '') AS region,
       nullif(income_level, '') AS income_level, nullif(lending_type, '') AS lending_type,
       nullif(capital_city, '') AS capital_city, capital_lat, capital_lon, load_ts, nullif(run_id, '') AS run_id
FROM raw_countries
"""

SLUGIFY_LABELS = """
WITH texts AS (
    SELECT 'indicator_name' AS source_column, indicator_name AS label FROM raw_indicators
    UNION SELECT 'country_name', country_name FROM raw_indicators
), cleaned AS (
    SELECT *, regexp_replace(regexp_replace(lower(label), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS plain FROM texts
)
SELECT source_column, label, concat(CASE WHEN plain[1] BETWEEN '0' AND '9' THEN '_' END, plain) AS slug FROM cleaned
"""

SURROGATE_KEYS = """
SELECT country_iso3, year, indicator_code,
       md5(array_to_string(
           [coalesce(part, '_surrogate_key_null_') FOR part IN [country_iso3, year::VARCHAR, indicator_code]], '-'
       )) AS surrogate_key,
       md5(concat(country_iso3, '-', year, '-', indicator_code)) AS legacy_key
FROM archived_indicators
"""

NULL_SAFE_ARITHMETIC = f"""
SELECT country_code, year,
       ifnull(gov_debt_gdp, 0) + ifnull(ext_debt_gni, 0) + ifnull(debt_service_exports, 0) AS debt_load,
       ifnull(gdp_growth, 0) - ifnull(inflation, 0) - ifnull(unemployment, 0) AS growth_margin,
       debt_service_exports / nullif(reserves_months_imports, 0) AS service_per_reserve_month
FROM ({COUNTRY_YEAR_WIDE})
"""

SINGLE_VALUE_LOOKUP = f"""
WITH latest AS {latest_load_sql("raw_indicators")}, peaks AS (
    SELECT code, if(count(year) = 0, -1, first(value ORDER BY year DESC, value DESC NULLS LAST)) AS peak
    FROM (VALUES ('FP.CPI.TOTL.ZG'), ('XP.LAND.AREA')) codes(code) LEFT JOIN latest ON indicator_code = code
    GROUP BY code
)
SELECT *, value - benchmark AS gap
FROM (
    SELECT country_iso3, year, value, (SELECT peak FROM peaks WHERE code = 'FP.CPI.TOTL.ZG') AS benchmark,
           (SELECT peak FROM peaks WHERE code = 'XP.LAND.AREA') AS fallback
    FROM latest WHERE indicator_code = 'FP.CPI.TOTL.ZG'
)
"""

PERIOD_BOUNDARIES_CROSSED = """
SELECT period_id, valid_to - valid_from AS day_count,
       (day_count - dayofweek(valid_to) + dayofweek(valid_from)) // 7 AS week_count,
       12 * (year(valid_to) - year(valid_from)) + month(valid_to) - month(valid_from) AS month_count,
       4 * (year(valid_to) - year(valid_from)) + quarter(valid_to) - quarter(valid_from) AS quarter_count,
       year(valid_to) - year(valid_from) AS year_count
FROM income_periods
"""

CAPITAL_DISTANCES = f"""
SELECT run_id, country_iso3, capital_lat, capital_lon,
       CASE WHEN capital_lat + capital_lon IS NOT NULL THEN {distance_miles_sql("capital_lat", "capital_lon", "10", "20")} END
           AS distance_mi,
       distance_mi * 1.60934 AS distance_km
FROM raw_countries
"""
