"""Parse log timestamps: ``DDHHMMSS`` strings for calls and SMS, ``DD`` for web rows.

Truncated strings and invalid times parse to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_TIME_PATTERN = r"^[0-9]{2}(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
_DATE_PATTERN = r"^[0-9]{2}\z"


def is_valid_time(column: str) -> Column:
    return F.col(column).rlike(_TIME_PATTERN)


def is_valid_date(column: str) -> Column:
    return F.col(column).rlike(_DATE_PATTERN)


def _parse_digit_pair(column: str, index: int) -> Column:
    return F.substring(column, 2 * index + 1, 2).try_cast("int")


def extract_hour(column: str) -> Column:
    return F.when(is_valid_time(column), _parse_digit_pair(column, 1))


def to_seconds(column: str) -> Column:
    """Convert to seconds since the start of day 00, so time differences work across midnight."""
    day, hour, minute, second = (_parse_digit_pair(column, index) for index in range(4))
    seconds = day * SECONDS_PER_DAY + hour * 3600 + minute * 60 + second
    return F.when(is_valid_time(column), seconds.cast("bigint"))


def event_day(log: str) -> Column:
    """Return the day of a row in the given log, based on event time rather than arrival time."""
    if log == "wa":
        return F.when(is_valid_date("date"), _parse_digit_pair("date", 0))
    return F.when(is_valid_time("start_time"), _parse_digit_pair("start_time", 0))
