"""Timestamp parsing and UTC calendar fields, independent of the Spark session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp formats. The subsequent cast rejects invalid dates and times, but is too lenient on
# its own: it trims whitespace and parses "12:30:00" as a time on the current date.
_YEAR = r"(?!0000)\d\d\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP = rf"\A{_YEAR}-\d\d-\d\d(?:[T ]{_TIME}(?:\.\d+)?(?:Z|{_OFFSET})?)?\z"
_SLASHED_TIMESTAMP = rf"\A{_YEAR}/\d\d/\d\d {_TIME}\z"


def parse_timestamp(text_col: str) -> Column:
    """Parse an ISO-8601 string column, returning null if invalid. The zone defaults to UTC, the time to midnight."""
    return F.expr(f"""
        CASE
            WHEN {text_col} NOT RLIKE r'{_ISO_TIMESTAMP}' THEN NULL
            WHEN endswith({text_col}, 'Z') THEN try_cast({text_col} AS timestamp)
            WHEN length({text_col}) = 10 THEN try_cast({text_col} || 'T00:00:00Z' AS timestamp)
            WHEN substr({text_col}, -6, 1) NOT IN ('+', '-') THEN try_cast({text_col} || 'Z' AS timestamp)
            ELSE try_cast(left({text_col}, length({text_col}) - 6) || 'Z' AS timestamp)
                - try_cast(right({text_col}, 6) AS interval hour to minute)
        END""")


def repair_timestamp(text_col: str) -> Column:
    """Parse epoch seconds, epoch milliseconds or ``yyyy/MM/dd HH:mm:ss`` strings, returning null otherwise."""
    return F.expr(rf"""
        CASE
            WHEN {text_col} RLIKE r'\A\d{{10}}\z' THEN timestamp_seconds(try_cast({text_col} AS bigint))
            WHEN {text_col} RLIKE r'\A\d{{13}}\z' THEN timestamp_millis(try_cast({text_col} AS bigint))
            WHEN {text_col} RLIKE r'{_SLASHED_TIMESTAMP}' THEN try_cast(replace({text_col}, '/', '-') || 'Z' AS timestamp)
        END""")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / 3600) * 3600)"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp column."""
    return F.expr(f"smallint(pmod(floor(unix_seconds({timestamp_col}) / 3600), 24))")


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing ``date``."""
    return F.date_sub(date, F.weekday(date))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)
