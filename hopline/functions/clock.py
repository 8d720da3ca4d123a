"""Parsing and formatting of GTFS times.

A GTFS time is measured from the start of the service day, so ``25:10:00`` is 01:10 the next morning.
Spark's time types reject such values, so the library uses integer seconds instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopline.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

GTFS_TIME_PATTERN = "[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]"


def seconds_of(clock: str) -> int:
    """Convert a GTFS time passed as a job parameter to seconds."""
    if not re.fullmatch(GTFS_TIME_PATTERN, clock.strip(" ")):
        raise ValueError(f"{clock!r} is not a clock of the form HH:MM:SS")
    return sum(
        int(part) * unit
        for part, unit in zip(clock.split(":"), (SECONDS_PER_HOUR, 60, 1))
    )


def is_valid_time(text: ColumnOrName) -> Column:
    """Check whether ``text`` matches ``H:MM:SS`` or ``HH:MM:SS``, ignoring leading and trailing spaces."""
    return F.trim(text).rlike(rf"\A{GTFS_TIME_PATTERN}\z")


def time_to_seconds(text: ColumnOrName) -> Column:
    """Convert ``text`` to seconds since the start of the service day. Assumes it has passed ``is_valid_time``."""
    trimmed = F.trim(text)
    hours = F.substring_index(trimmed, ":", 1).try_cast("long")
    minutes = F.substring(trimmed, -5, 2).try_cast("long")
    seconds = F.substring(trimmed, -2, 2).try_cast("long")
    return hours * SECONDS_PER_HOUR + minutes * 60 + seconds


def clock_to_seconds(text: ColumnOrName) -> Column:
    """Convert ``text`` to seconds since the start of the service day, or null if it is not a valid GTFS time."""
    return F.when(is_valid_time(text), time_to_seconds(text))


def null_if_past_midnight(seconds: ColumnOrName) -> Column:
    """Return ``seconds`` if the time is before midnight, otherwise null."""
    seconds = as_column(seconds)
    return F.when(seconds < SECONDS_PER_DAY, seconds)


def parse_clock(text: ColumnOrName) -> Column:
    """Parse a time of day into seconds. Unlike ``clock_to_seconds``, return null for hours above 23."""
    return null_if_past_midnight(clock_to_seconds(text))


def format_time(seconds: ColumnOrName, wrap: bool = False) -> Column:
    """Format ``seconds`` as zero-padded ``HH:MM:SS``. If ``wrap`` is set, hours wrap around at midnight."""
    seconds = F.pmod(seconds, F.lit(SECONDS_PER_DAY)) if wrap else as_column(seconds)
    hours = F.floor(seconds / SECONDS_PER_HOUR)
    return F.concat(
        F.when(hours < 10, "0").otherwise(""),
        hours.cast("string"),
        F.lit(":"),
        F.lpad((F.floor(seconds / 60) % 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((seconds % 60).cast("string"), 2, "0"),
    )


def add_seconds_to_time(
    text: ColumnOrName, seconds: Column | int, wrap: bool = False
) -> Column:
    """Add ``seconds`` to the GTFS time ``text`` and format the result as ``HH:MM:SS``."""
    return format_time(clock_to_seconds(text) + seconds, wrap)


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Return the hour of the day (0-23) for ``seconds``."""
    return (F.floor(as_column(seconds) / SECONDS_PER_HOUR) % 24).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour, regardless of the session time zone."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
