"""Date and time arithmetic. Timestamps are interpreted in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions.names import ColumnOrName, as_column

DATE_UNITS = ("day", "week", "month", "quarter", "year")
TIME_UNITS = ("microsecond", "millisecond", "second", "minute", "hour")

_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_UNITS_PER_SECOND = {"second": 1, "millisecond": 1_000, "microsecond": 1_000_000}
_DAYS_FROM_SUNDAY_TO_EPOCH = 4


def validate_unit(unit: str) -> str:
    """Return the unit in lowercase, raising ValueError if it is unknown."""
    if unit.lower() not in TIME_UNITS + DATE_UNITS:
        raise ValueError(
            f"Unknown unit {unit!r}; use one of {', '.join(TIME_UNITS + DATE_UNITS)}."
        )
    return unit.lower()


def utc_date_sql(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp, for use in view definitions."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(as_column(timestamp)) / 86400).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(as_column(timestamp)) / 3600) * 3600
    )


def clock_time(value: ColumnOrName) -> Column:
    """Convert a date or timestamp to a timestamp without time zone."""
    value = as_column(value)
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(value.cast("timestamp_ltz")), epoch
    )
    return F.when(_is_timestamp(value), utc_ntz).otherwise(value.cast("timestamp_ntz"))


def calendar_date(value: ColumnOrName) -> Column:
    """Return the date part of a date or timestamp."""
    value = as_column(value)
    return F.when(
        _is_timestamp(value), utc_date(value.cast("timestamp_ltz"))
    ).otherwise(value.cast("date"))


def add_units(unit: str, count: Column | int, start: ColumnOrName) -> Column:
    """Add `count` units to `clock_time(start)`, clamping to the last day of the month if needed."""
    return F.timestamp_add(validate_unit(unit).upper(), F.lit(count), clock_time(start))


def add_date_units(unit: str, count: Column | int, start: ColumnOrName) -> Column:
    """Add `count` days, weeks, months, quarters or years to the date `start`."""
    unit = validate_unit(unit)
    count = F.lit(count).cast("int")
    if unit in TIME_UNITS:
        raise ValueError(f"A date cannot be moved by the {unit}.")
    if unit in _MONTHS_PER_UNIT:
        return F.add_months(as_column(start), count * _MONTHS_PER_UNIT[unit])
    return F.date_add(as_column(start), count * (7 if unit == "week" else 1))


def boundaries_crossed(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar unit boundaries in the interval (`start`, `end`]. Weeks start on Sunday.

    This differs from counting complete units: 31 January to 1 March crosses two month boundaries.
    """
    unit = validate_unit(unit)
    return _unit_index(unit, as_column(end)) - _unit_index(unit, as_column(start))


def _is_timestamp(value: Column) -> Column:
    """Check for the timestamp type. Spark resolves this at planning time, so the unused branch has no runtime cost."""
    return F.typeof(value) == "timestamp"


def _unit_index(unit: str, value: Column) -> Column:
    """Return the sequential index of the calendar unit that contains `value`."""
    date = calendar_date(value)
    if unit in _MONTHS_PER_UNIT:
        return F.floor((F.year(date) * 12 + F.month(date) - 1) / _MONTHS_PER_UNIT[unit])
    day = F.unix_date(date).cast("long")
    if unit == "week":
        return F.floor((day + _DAYS_FROM_SUNDAY_TO_EPOCH) / 7)
    if unit == "day":
        return day
    timestamp_ntz = clock_time(value)
    hour = day * 24 + F.hour(timestamp_ntz)
    if unit == "hour":
        return hour
    minute = hour * 60 + F.minute(timestamp_ntz)
    if unit == "minute":
        return minute
    offset_in_minute = (
        F.extract(F.lit("SECOND"), timestamp_ntz) * _UNITS_PER_SECOND[unit]
    ).cast("long")
    return minute * (60 * _UNITS_PER_SECOND[unit]) + offset_in_minute
