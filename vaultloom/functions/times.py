"""Date and time arithmetic on `timestamp_ntz`, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from vaultloom.functions.literals import interval_literal

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_bucket(time_col: str, bucket_width: timedelta) -> str:
    """Return a SQL expression for the index of the fixed-width bucket containing a timestamp."""
    return f"(({time_col} - TIMESTAMP_NTZ '0001-01-01') DIV {interval_literal(bucket_width)})"


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = f"CAST(to_date({time_col}) AS TIMESTAMP_NTZ)"
    return expr(f"{midnight} + make_dt_interval(0, hour({time_col}))")


def ntz_to_instant(time_col: str) -> Column:
    """Convert a `timestamp_ntz`, interpreted as UTC, to the `timestamp` type watermarks require."""
    return expr(f"timestamp_seconds(CAST({time_col} - {_EPOCH} AS DECIMAL(18, 6)))")


def instant_to_ntz(instant_col: str) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC. Inverse of `ntz_to_instant`."""
    seconds = f"CAST(unix_micros({instant_col}) AS DECIMAL(18, 0)) / 1000000"
    return expr(f"{_EPOCH} + make_dt_interval(0, 0, 0, {seconds})")


def calendar_tier(
    date_col: str, as_of: date, month_age: int = 3, year_age: int = 2
) -> Column:
    """Return the granularity ('year', 'month' or 'day') for a date's age, or null for a null date.

    Age counts calendar boundaries, not elapsed time, so March 31 is three months old on June 1.
    """
    return expr(f"""CASE WHEN {as_of.year} - year({date_col}) >= {year_age} THEN 'year'
                 WHEN {12 * as_of.year + as_of.month} - (12 * year({date_col}) + month({date_col}))
                      >= {month_age} THEN 'month'
                 WHEN {date_col} IS NOT NULL THEN 'day' END""")


def tier_start(date_col: str, tier_col: str) -> Column:
    """Truncate a date to the year, month or day granularity given by `tier_col`."""
    return expr(f"IF({tier_col} = 'day', {date_col}, trunc({date_col}, {tier_col}))")


def tier_end(start_col: str, tier_col: str) -> Column:
    """Return the exclusive end date of the year, month or day that begins on `start_col`."""
    return expr(f"""CASE {tier_col} WHEN 'year' THEN add_months({start_col}, 12)
                        WHEN 'month' THEN add_months({start_col}, 1)
                        ELSE date_add({start_col}, 1) END""")
