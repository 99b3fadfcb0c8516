"""DuckDB SQL equivalents of the models and their data quality checks."""

from macropanel.indicators import CORE_MEASURES, MEASURE_CODES, TRACKED

TRACKED_CODES = ", ".join(f"'{code}'" for code in MEASURE_CODES.values())
MEASURE_COLUMNS = ", ".join(
    f"max(value) FILTER (indicator_code = '{code}') AS {name}"
    for name, code in MEASURE_CODES.items()
)


def latest_load_sql(table: str) -> str:
    """Return a subquery that selects the latest load of a raw table."""
    return (
        f"(SELECT * FROM {table} QUALIFY dense_rank() OVER (ORDER BY load_ts DESC) = 1)"
    )


def previous_load_sql(table: str) -> str:
    """Return a subquery that selects the second most recent load of a raw table."""
    return (
        f"(SELECT * FROM {table} QUALIFY dense_rank() OVER (ORDER BY load_ts DESC) = 2)"
    )


def subscore_sql(measure: str, within: str = "year", *, inverted: bool = False) -> str:
    """Return an expression that scales a measure's percent rank to a score from 0 to 100."""
    rank_expr = (
        f"percent_rank() OVER (PARTITION BY {within} ORDER BY {measure} NULLS FIRST)"
    )
    return f"CASE WHEN {measure} IS NOT NULL THEN 100 * ({'1 - ' if inverted else ''}{rank_expr}) END"


def risk_scores_sql(wide_sql: str, within: str, kept: str) -> str:
    """Return the risk score query for a wide panel, with ranks partitioned by the `within` columns."""
    return f"""
    WITH blocks AS (
        SELECT {kept},
               [{subscore_sql("inflation", within)}, {subscore_sql("gov_debt_gdp", within)}] AS inside,
               [{subscore_sql("ext_debt_gni", within)}, {subscore_sql("debt_service_exports", within)},
                {subscore_sql("reserves_months_imports", within, inverted=True)}] AS outside
        FROM ({wide_sql})
    )
    SELECT {kept}, list_count(inside) AS internal_components, list_count(outside) AS external_components,
           list_sum(inside) / internal_components AS risk_internal_score,
           list_sum(outside) / external_components AS risk_external_score,
           internal_components + external_components AS overall_components,
           coalesce((risk_internal_score + risk_external_score) / 2, risk_internal_score, risk_external_score)
               AS risk_overall_score,
           CASE WHEN overall_components >= 3 THEN (risk_overall_score >= 70)::BIGINT END AS high_risk_flag,
           CASE WHEN overall_components < 3 THEN 'Insufficient data'
                WHEN risk_overall_score < 40 THEN 'Low'
                WHEN risk_overall_score < 70 THEN 'Medium' ELSE 'High' END AS risk_band
    FROM blocks
    """


STAGED_COUNTRIES = f"""
SELECT country_iso3 AS country_code, country_name, region, income_level, lending_type, capital_city,
       capital_lat, capital_lon, timezone('UTC', load_ts)::DATE AS date_loaded
FROM {latest_load_sql("raw_countries")}
"""

STAGED_INDICATORS = f"""
SELECT country_iso3 AS country_code, year, indicator_code, indicator_name, value,
       timezone('UTC', load_ts)::DATE AS date_loaded
FROM {latest_load_sql("raw_indicators")}
"""

COUNTRY_YEAR_WIDE = f"SELECT country_code, year, {MEASURE_COLUMNS}, date_loaded FROM ({STAGED_INDICATORS}) GROUP BY ALL"

COUNTRY_YEAR_FEATURES = f"""
SELECT * EXCLUDE (date_loaded),
       {", ".join(f"lag({name}) OVER history AS lag_{name}" for name in CORE_MEASURES)},
       {", ".join(f"{name} - lag({name}) OVER history AS d_{name}" for name in CORE_MEASURES)},
       date_loaded
FROM ({COUNTRY_YEAR_WIDE}) WINDOW history AS (PARTITION BY country_code ORDER BY year)
"""

GROWTH_TARGETS = f"""
WITH features AS ({COUNTRY_YEAR_FEATURES})
SELECT now.*, later.gdp_pc_growth AS target_gdp_pc_growth_next_year
FROM features now ASOF JOIN features later ON now.country_code = later.country_code AND now.year < later.year
WHERE later.gdp_pc_growth IS NOT NULL
"""

COUNTRY_CLASSES = f"""
SELECT DISTINCT ON (country_code) country_code, region, income_level
FROM ({STAGED_COUNTRIES}) ORDER BY country_code, region NULLS LAST, income_level NULLS LAST
"""

FEATURE_MART = f"SELECT * FROM ({COUNTRY_YEAR_FEATURES}) LEFT JOIN ({COUNTRY_CLASSES}) USING (country_code)"

RISK_SCORES = risk_scores_sql(
    COUNTRY_YEAR_WIDE, within="year", kept="country_code, year, date_loaded"
)

WEIGHTED_RISK_SCORES = f"""
WITH parts AS (
    SELECT country_code, year, {subscore_sql("gov_debt_gdp")} AS debt,
           list_avg([{subscore_sql("inflation")}, {subscore_sql("gdp_growth", inverted=True)}]) AS stress,
           {subscore_sql("ext_debt_gni")} AS stock, {subscore_sql("debt_service_exports")} AS service,
           {subscore_sql("reserves_months_imports", inverted=True)} AS reserves
    FROM ({COUNTRY_YEAR_WIDE})
)
SELECT country_code, year, 0.7 * debt + 0.3 * stress AS internal_risk_score,
       coalesce(0.4 * stock + 0.4 * service + 0.2 * reserves, (stock + service) / 2,
                (2 * coalesce(stock, service) + reserves) / 3) AS external_risk_score,
       (internal_risk_score + external_risk_score) / 2 AS overall_risk_score,
       coalesce(round(internal_risk_score, 6) >= 70, false)::BIGINT AS high_internal_risk_flag,
       coalesce(round(external_risk_score, 6) >= 70, false)::BIGINT AS high_external_risk_flag,
       coalesce(round(overall_risk_score, 6) >= 70, false)::BIGINT AS high_overall_risk_flag,
       CASE WHEN overall_risk_score IS NULL THEN 'LOW_COVERAGE' END AS coverage_flag
FROM parts
"""

_MODEL_CTES = f"""
WITH staged_countries AS ({STAGED_COUNTRIES}), staged_indicators AS ({STAGED_INDICATORS}),
     country_year_wide AS ({COUNTRY_YEAR_WIDE}), country_year_features AS ({COUNTRY_YEAR_FEATURES}),
     growth_targets AS ({GROWTH_TARGETS}), risk_scores AS ({RISK_SCORES}), feature_mart AS ({FEATURE_MART})
"""

# Each test is a clause appended to `SELECT 1 FROM <model> m` so that the query returns one row per failure.
_KEY_TESTS = {
    "not_null_country_code": "WHERE country_code IS NULL",
    "not_null_year": "WHERE year IS NULL",
    "unique_key": "GROUP BY country_code, year HAVING count(*) > 1",
}
_KNOWN_COUNTRY_TESTS = {
    "known_country": "ANTI JOIN staged_countries USING (country_code)"
}
_MIN_YEAR_TESTS = {"year_from_2020": "WHERE year < 2020"}
_TARGET_TESTS = {"not_null_target": "WHERE target_gdp_pc_growth_next_year IS NULL"}
_BUILD_TESTS = {
    "staged_countries": {
        "not_null_country_code": "WHERE country_code IS NULL",
        "not_null_date_loaded": "WHERE date_loaded IS NULL",
        "unique_key": "GROUP BY country_code HAVING count(*) > 1",
    },
    "staged_indicators": {
        **_KEY_TESTS,
        **_KNOWN_COUNTRY_TESTS,
        "not_null_indicator_code": "WHERE indicator_code IS NULL",
        "not_null_date_loaded": "WHERE date_loaded IS NULL",
        "unique_key": "GROUP BY country_code, year, indicator_code HAVING count(*) > 1",
    },
    "country_year_wide": {**_KEY_TESTS, **_KNOWN_COUNTRY_TESTS, **_MIN_YEAR_TESTS},
    "country_year_features": {**_KEY_TESTS, **_KNOWN_COUNTRY_TESTS, **_MIN_YEAR_TESTS},
    "growth_targets": {**_KEY_TESTS, **_TARGET_TESTS},
    "risk_scores": {
        **_KEY_TESTS,
        "overall_score_range": "WHERE risk_overall_score NOT BETWEEN 0 AND 100",
    },
}
_SCORE_COLUMNS = "risk_internal_score, risk_external_score, risk_overall_score"
_RELEASE_TESTS = {
    "feature_mart": {
        "unique_key": _KEY_TESTS["unique_key"],
        "not_null_region": "WHERE region IS NULL",
        "not_null_income_level": "WHERE income_level IS NULL",
    },
    "risk_scores": {
        "score_range": f"WHERE least({_SCORE_COLUMNS}) < 0 OR greatest({_SCORE_COLUMNS}) > 100",
        "flag_values": "WHERE high_risk_flag NOT IN (0, 1) GROUP BY high_risk_flag",
        "band_values": "WHERE risk_band NOT IN ('Low', 'Medium', 'High', 'Insufficient data') GROUP BY risk_band",
    },
    "staged_indicators": _MIN_YEAR_TESTS,
    "growth_targets": {
        **_TARGET_TESTS,
        "next_year_exists": "ANTI JOIN country_year_wide w ON (w.country_code, w.year) = (m.country_code, m.year + 1)",
    },
}


def _test_results_sql(tests: dict[str, dict[str, str]]) -> str:
    failure_counts_sql = " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{name}' AS test_name, (SELECT count(*) FROM {model}) AS checked,"
        f" count(*) AS failures FROM (SELECT 1 FROM {model} m {clause})"
        for model, clauses in tests.items()
        for name, clause in clauses.items()
    )
    return f"SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM ({failure_counts_sql})"


def _model_summary_sql(model: str) -> str:
    year_expr = "NULL::BIGINT" if model == "staged_countries" else "year"
    return f"""
    SELECT '{model}' AS model, '{"view" if model.startswith("staged") else "table"}' AS kind,
           count(*) AS row_count, count(DISTINCT country_code) AS countries,
           min({year_expr}) AS first_year, max({year_expr}) AS last_year, max(date_loaded) AS date_loaded,
           (SELECT count(*) FROM outcomes o WHERE o.model = '{model}' AND status = 'fail') AS failed_tests
    FROM {model}
    """


# This query reads six relations named after the models, rather than the input tables.
CHECKS_ON_MODELS = _test_results_sql(_BUILD_TESTS)

MODEL_TESTS = f"{_MODEL_CTES} SELECT * EXCLUDE (checked) FROM ({CHECKS_ON_MODELS})"

DOCUMENTED_MODEL_TESTS = f"{_MODEL_CTES} {_test_results_sql(_RELEASE_TESTS)}"

BUILD_MODELS = f"{_MODEL_CTES}, outcomes AS ({CHECKS_ON_MODELS}) {'UNION ALL'.join(map(_model_summary_sql, _BUILD_TESTS))}"

BUILD_SELECTED_MODELS = _MODEL_CTES + " UNION ALL ".join(
    f"SELECT '{model}' AS model, country_code, year, date_loaded, {value_col} AS value FROM {model}"
    for model, value_col in {
        "country_year_wide": "gdp_pc_growth",
        "country_year_features": "d_gdp_pc_growth",
        "growth_targets": "target_gdp_pc_growth_next_year",
        "risk_scores": "risk_overall_score",
    }.items()
)

INDICATOR_DICTIONARY = f"""
WITH staged AS ({STAGED_INDICATORS})
SELECT code AS indicator_code, measure, label, theme,
       (SELECT indicator_name FROM staged WHERE staged.indicator_code = code AND indicator_name != ''
        GROUP BY indicator_name ORDER BY count(*) DESC, indicator_name LIMIT 1) AS source_name,
       (SELECT max(year) FROM staged WHERE staged.indicator_code = code AND value IS NOT NULL) AS latest_year
FROM (VALUES {", ".join(str(tuple(indicator)) for indicator in TRACKED)}) AS tracked(measure, code, theme, label)
"""
