"""Parsing and formatting of stored post timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TIME = "None"

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_CREATED_AT_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d {_HOUR_MINUTE}:[0-5]\d[+-]{_HOUR_MINUTE}\z"
)


def parse_created_at(text: Column) -> Column:
    """The instant named by text like ``2024-02-09 10:00:00+05:30``; null for anything else."""
    local_time = F.concat(text.substr(1, 19), F.lit("Z")).try_cast("timestamp")
    offset_seconds = (
        text.substr(21, 2).try_cast("int") * 3600
        + text.substr(24, 2).try_cast("int") * 60
    )
    sign = F.when(text.substr(20, 1) == "-", -1).otherwise(1)
    timestamp = F.timestamp_seconds(F.unix_seconds(local_time) - sign * offset_seconds)
    return F.when(text.rlike(_CREATED_AT_PATTERN), timestamp)


def format_created_at(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with second precision; null becomes the string ``"None"``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_time = epoch + F.make_dt_interval(secs=F.unix_seconds(timestamp))
    return F.coalesce(
        F.concat(utc_time.cast("string"), F.lit("+00:00")), F.lit(UNKNOWN_TIME)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
