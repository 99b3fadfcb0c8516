"""DuckDB SQL for the expected contents of the streaming tables once all input has been processed."""

from macropanel.plans.ingest_sql import INGEST_LANDED_INDICATORS
from macropanel.plans.models_sql import TRACKED_CODES

STREAM_INGEST_INDICATORS = INGEST_LANDED_INDICATORS

STREAM_LATEST_VALUES = """
SELECT country_iso3, year, indicator_code, first(value ORDER BY load_ts DESC, value DESC NULLS LAST) AS value,
       min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts, count(*) AS deliveries
FROM raw_indicators GROUP BY country_iso3, year, indicator_code
"""

STREAM_LOAD_MONITOR = f"""
SELECT run_id, year, count(*) AS row_count, count(value) AS value_count,
       count(*) FILTER (indicator_code NOT IN ({TRACKED_CODES})) AS off_contract_rows,
       value_count / row_count AS filled_share,
       CASE WHEN year < 2020 THEN 'early_year' WHEN 2 * value_count < row_count THEN 'sparse' ELSE 'ok' END AS status
FROM raw_indicators GROUP BY run_id, year
"""
