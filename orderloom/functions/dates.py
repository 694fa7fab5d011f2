"""Date and timestamp parsing, truncation and bucketing.

The feeds contain wall-clock timestamps without a time zone. These functions never convert through the session
time zone, so timestamps that fall in a daylight-saving gap are preserved.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    trunc,
    weekday,
)

from orderloom.functions import ColumnOrName, as_column

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_YEAR = r"(?!0000)(\d{4})"
_MONTH_DAY_YEAR = rf"(\d\d?)/(\d\d?)/{_YEAR}"


def _parse(
    text: ColumnOrName, pattern: str, iso_template: str, data_type: str
) -> Column:
    """Rewrite a string that fully matches ``pattern`` to ISO format and cast it, which validates the date.

    Any other string matches the fallback alternative, which leaves the capture groups empty, so the cast returns null.
    """
    return regexp_replace(text, rf"(?s)^(?:{pattern}\z|.*)", iso_template).try_cast(
        data_type
    )


def parse_order_time(text: ColumnOrName) -> Column:
    """A time written like ``3/7/2023 9:05`` (month first, 24 hours), or null if unreadable."""
    return _parse(
        text, rf"{_MONTH_DAY_YEAR} (\d\d?:\d\d)", "$3-$1-$2 $4", "timestamp_ntz"
    )


def parse_snapshot_day(text: ColumnOrName) -> Column:
    """Parse a date like ``3/7/2023`` (month first), returning null if invalid."""
    return _parse(text, _MONTH_DAY_YEAR, "$3-$1-$2", "date")


def parse_rate_day(text: ColumnOrName) -> Column:
    """Parse a date like ``2023-03-07``, returning null if invalid."""
    return _parse(text, rf"{_YEAR}-(\d\d)-(\d\d)", "$1-$2-$3", "date")


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(day).cast("date"), "month")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(time))


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full English weekday name, regardless of locale."""
    return lit(list(WEEKDAY_NAMES))[weekday(day)]


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def clock_seconds(time: ColumnOrName) -> Column:
    """Return the number of whole wall-clock seconds since 0001-01-01 00:00:00."""
    return (as_column(time) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")


def time_bucket(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the bucket containing ``time``, for fixed-width buckets of ``bucket_seconds``."""
    return floor(clock_seconds(time) / bucket_seconds)
