"""UTC date and timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp for the archive (``2024-03-10T04:20:07Z``), truncated to whole seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    return concat(replace(utc_string, lit(" "), lit("T")), lit("Z"))


def is_valid_timestamp(text: Column) -> Column:
    """Check for a valid timestamp in the exact format of :func:`format_timestamp`. Never null."""
    is_valid_date = substring(text, 1, 10).try_cast("date").isNotNull()
    return is_valid_date & text.rlike(_TIMESTAMP_PATTERN)


def floor_time(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds`` since the Unix epoch."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(interval_seconds)))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
