"""DuckDB SQL equivalents of the traffic reports."""

_VISIT_DATE = "timezone('UTC', visited_at)::DATE"
_CAMPAIGN_COLUMNS = ", ".join(
    f"nullif(regexp_extract(url, '(?s){name}=(.*?)(?:&|{name}=|$)', 1), '') AS {name}"
    for name in ("utm_source", "utm_medium")
)


def _strip_http_scheme_sql(url_expr: str) -> str:
    return f"replace(replace({url_expr}, 'http://', ''), 'https://', '')"


def _host_sql(url_expr: str) -> str:
    url_without_scheme = _strip_http_scheme_sql(
        f"replace({url_expr}, 'android-app://', '')"
    )
    return f"regexp_extract({url_without_scheme}, '^[^/?]*')"


URL_PARTS = f"""
SELECT visit_id, {_host_sql("url")} AS host,
       CASE WHEN contains(rest, '/') THEN split_part(rest[strpos(rest, '/') + 1:], '?', 1)
            WHEN contains(rest, '?') THEN '' ELSE rest END AS path,
       {_CAMPAIGN_COLUMNS}
FROM (SELECT *, {_strip_http_scheme_sql("url")} AS rest FROM dashboard_visits)
"""

CAMPAIGN_TRAFFIC = f"""
SELECT date_trunc('month', {_VISIT_DATE})::DATE AS visit_month, {_host_sql("referrer")} AS referrer_host, {_CAMPAIGN_COLUMNS},
       count(DISTINCT visit_id) AS visits, count(DISTINCT user_id) AS users,
       count(DISTINCT visit_id) FILTER (event = 'download') AS downloads
FROM dashboard_visits WHERE visited_at IS NOT NULL GROUP BY ALL
"""

DAILY_VISIT_SPINE = f"""
SELECT date_day, count(DISTINCT visit_id) AS visits, count(DISTINCT user_id) AS users
FROM (SELECT DATE '2026-01-01' + range::INT AS date_day FROM range(181))
LEFT JOIN dashboard_visits ON date_day = {_VISIT_DATE} GROUP BY ALL
"""

PIVOT_DISTINCT_USERS = f"""
SELECT {_VISIT_DATE} AS visit_date,
       count(DISTINCT user_id) FILTER (event = 'view') AS users_view,
       count(DISTINCT user_id) FILTER (event = 'filter') AS users_filter,
       count(DISTINCT user_id) FILTER (event = 'download') AS users_download,
       count(DISTINCT user_id) FILTER (event = 'share') AS users_share
FROM dashboard_visits GROUP BY ALL
"""

TOP_COLUMN_VALUES = """
WITH counts AS (SELECT referrer AS value, count(*) AS row_count FROM dashboard_visits WHERE event = 'view' GROUP BY ALL)
SELECT row_number() OVER (ORDER BY row_count DESC, value NULLS FIRST) AS position, * FROM counts QUALIFY position <= 25
UNION ALL SELECT 1, 'none', 0 WHERE NOT EXISTS (FROM counts)
"""
