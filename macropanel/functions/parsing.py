"""Parse untrusted strings into typed values. Invalid input returns null and never raises.

Spark's casts are too permissive for data files (they accept 'NaN', '1d', 'yes', '2024-1'), so each
parser validates the format first. Leading and trailing spaces are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions.names import ColumnOrName, as_column

_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_BOOLEAN = r"(?i:true|false)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent as a double."""
    number = as_column(text).try_cast("double")
    return F.when(
        _matches_pattern(text, _NUMBER) & (F.abs(number) < float("inf")), number
    )


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse an integer-valued number as a bigint: '2024.0' is valid, '2021.5' is not."""
    number = as_column(text).try_cast("double")
    return F.when(
        _matches_pattern(text, _NUMBER) & (number == F.rint(number)),
        number.try_cast("bigint"),
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse decimal digits with an optional sign as a bigint."""
    return F.when(_matches_pattern(text, _INTEGER), as_column(text).try_cast("bigint"))


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse 'true' or 'false' (case-insensitive) as a boolean."""
    return F.when(_matches_pattern(text, _BOOLEAN), as_column(text).try_cast("boolean"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyy-mm-dd format."""
    return F.when(_matches_pattern(text, _DATE), as_column(text).try_cast("date"))


def _matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A *+{pattern} *+\z")
