"""Column expressions. All use Spark's built-in functions and run inside the JVM."""

from macropanel.functions.arithmetic import (
    count_present,
    mean_present,
    safe_add,
    safe_divide,
    safe_subtract,
    weighted_mean_present,
    width_bucket,
)
from macropanel.functions.dates import (
    add_units,
    boundaries_crossed,
    calendar_date,
    clock_time,
    utc_date,
    utc_hour,
)
from macropanel.functions.geo import haversine_distance
from macropanel.functions.keys import surrogate_key
from macropanel.functions.names import slug, slugify
from macropanel.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_integer,
    parse_number,
    parse_whole_number,
)
from macropanel.functions.urls import url_host, url_parameter, url_path

__all__ = [
    "add_units",
    "boundaries_crossed",
    "calendar_date",
    "clock_time",
    "count_present",
    "haversine_distance",
    "mean_present",
    "parse_boolean",
    "parse_date",
    "parse_integer",
    "parse_number",
    "parse_whole_number",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "slug",
    "slugify",
    "surrogate_key",
    "url_host",
    "url_parameter",
    "url_path",
    "utc_date",
    "utc_hour",
    "weighted_mean_present",
    "width_bucket",
]
