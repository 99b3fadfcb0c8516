"""Extract URL components using string operations.

Unlike `parse_url`, these functions accept URLs without a scheme and never fail. Nothing is decoded,
matching is case-sensitive, and ports and fragments are not stripped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions.names import ColumnOrName, as_column

# Schemes are stripped in this order, wherever they occur in the URL.
_WEB_SCHEMES = ("http://", "https://")
_HOST_SCHEMES = ("android-app://", *_WEB_SCHEMES)


def _strip_schemes(url: ColumnOrName, schemes: tuple[str, ...]) -> Column:
    stripped = as_column(url)
    for scheme in schemes:
        stripped = F.replace(stripped, F.lit(scheme))
    return stripped


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text between the scheme and the first '/' or '?'."""
    return F.substring_index(
        F.substring_index(_strip_schemes(url, _HOST_SCHEMES), "/", 1), "?", 1
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path: the text between the first '/' after the scheme and the next '?'.

    Without a '/', return an empty string if the URL has a query, and otherwise the URL without its scheme.
    """
    stripped = _strip_schemes(url, _WEB_SCHEMES)
    return F.when(
        stripped.rlike("[/?]"), F.regexp_extract(stripped, "/([^?]*)", 1)
    ).otherwise(stripped)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the value after the first `name=`, up to the next '&' or `name=`; null if absent or empty."""
    after_name = F.split_part(as_column(url), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.substring_index(after_name, "&", 1), F.lit(""))
