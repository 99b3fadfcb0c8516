"""DuckDB SQL equivalents of the load comparison jobs."""

from macropanel.indicators import MEASURES
from macropanel.plans.models_sql import (
    MEASURE_COLUMNS,
    latest_load_sql,
    previous_load_sql,
    risk_scores_sql,
)

_LOADS = "SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS previous_load_ts FROM raw_indicators GROUP BY load_ts"

LOAD_RECONCILIATION = """
WITH runs AS (
    SELECT run_id FROM ingest_runs UNION SELECT run_id FROM raw_countries UNION SELECT run_id FROM raw_indicators
), orphans AS (
    SELECT run_id FROM raw_indicators ANTI JOIN raw_countries USING (run_id, country_iso3)
), repeated AS (
    SELECT run_id FROM raw_indicators GROUP BY run_id, country_iso3, year, indicator_code HAVING count(*) > 1
), counts AS (
    SELECT run_id,
           (SELECT count(*) FROM raw_countries t WHERE t.run_id = runs.run_id) AS country_rows,
           (SELECT count(*) FROM raw_indicators t WHERE t.run_id = runs.run_id) AS indicator_rows,
           (SELECT count(*) FROM orphans t WHERE t.run_id = runs.run_id) AS orphan_rows,
           (SELECT count(*) FROM repeated t WHERE t.run_id = runs.run_id) AS repeated_keys
    FROM runs
)
SELECT *, if(country_rows > 0, if(indicator_rows > 0, 'loaded', 'countries_only'),
                               if(indicator_rows > 0, 'indicators_only', 'not_loaded')) AS state,
       run_id IN (SELECT run_id FROM ingest_runs) AS is_listed
FROM counts
"""

SNAPSHOT_REVISIONS = f"""
WITH steps AS (
    SELECT * FROM ({_LOADS}) WHERE previous_load_ts IS NOT NULL
), held AS (
    SELECT load_ts AS held_at, country_iso3, year, indicator_code, max(value) AS value FROM raw_indicators GROUP BY ALL
)
SELECT load_ts, previous_load_ts, country_iso3, year, indicator_code,
       CASE WHEN was.held_at IS NULL THEN 'added' WHEN now.held_at IS NULL THEN 'removed'
            WHEN was.value IS DISTINCT FROM now.value THEN 'revised' END AS change,
       was.value AS old_value, now.value AS new_value, now.value - was.value AS difference
FROM (SELECT * FROM steps JOIN held ON held_at = previous_load_ts) was
FULL JOIN (SELECT * FROM steps JOIN held ON held_at = load_ts) now
    USING (load_ts, previous_load_ts, country_iso3, year, indicator_code)
WHERE change IS NOT NULL
"""

_PANELS = f"SELECT load_ts, country_iso3 AS country_code, year, {MEASURE_COLUMNS} FROM raw_indicators GROUP BY ALL"

RISK_SCORES_BY_LOAD = f"""
WITH risk AS ({risk_scores_sql(_PANELS, within="load_ts, year", kept="load_ts, country_code, year")})
SELECT now.load_ts, now.country_code, now.year, now.overall_components, now.risk_overall_score, now.risk_band,
       was.risk_band AS previous_band
FROM risk now JOIN ({_LOADS}) USING (load_ts)
LEFT JOIN risk was ON was.load_ts = previous_load_ts AND was.country_code = now.country_code AND was.year = now.year
"""

WIDE_REFRESH_MERGE = f"""
WITH was AS (SELECT country_iso3, year, {MEASURE_COLUMNS} FROM {previous_load_sql("raw_indicators")} GROUP BY ALL),
     now AS (SELECT country_iso3, year, {MEASURE_COLUMNS} FROM {latest_load_sql("raw_indicators")} GROUP BY ALL)
SELECT country_iso3 AS country_code, year,
       CASE WHEN was.year IS NULL THEN 'insert'
            WHEN now.year IS NULL THEN 'delete'
            WHEN {" OR ".join(f"was.{name} IS DISTINCT FROM now.{name}" for name in MEASURES)} THEN 'update'
            ELSE 'unchanged' END AS action,
       {", ".join(f"now.{name}" for name in MEASURES)}
FROM was FULL JOIN now USING (country_iso3, year)
"""
