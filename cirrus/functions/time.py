"""Date and time expressions.  Every instant is UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from cirrus.session import resolve_as_of


def ts_literal(value: dt.datetime | str | None) -> Column:
    """A timestamp literal for a UTC instant (None means the default as-of instant)."""
    value = resolve_as_of(value)
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def date_literal(value: dt.date | dt.datetime | str | None) -> Column:
    """A date literal; a datetime contributes its UTC date."""
    if value is None or isinstance(value, dt.datetime):
        value = resolve_as_of(value).date()
    elif isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value.isoformat()).cast("date")


def window_start(as_of: dt.datetime | str | None, days: int) -> Column:
    """First date of a trailing window: the as-of date minus ``days`` (inclusive)."""
    return F.date_sub(date_literal(as_of), days)


def epoch_to_timestamp(col: Column) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(col)


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in hours, as a double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 3.6e9


def days_in_month(year: Column, month: Column) -> Column:
    first = F.make_date(year, month, F.lit(1))
    return F.dayofmonth(F.last_day(first))
