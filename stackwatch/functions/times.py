"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def from_unix_seconds(seconds: Column) -> Column:
    """Convert fractional Unix seconds to the nearest timestamp. The fraction is scaled separately for precision."""
    whole_seconds = F.floor(seconds)
    return F.timestamp_micros(
        whole_seconds * MICROS_PER_SECOND
        + F.floor((seconds - whole_seconds) * MICROS_PER_SECOND + 0.5)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / float(MICROS_PER_SECOND)


def add_seconds(timestamp: Column | str, seconds: float) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + int(seconds * MICROS_PER_SECOND)
    )


def period_start(timestamp: Column | str, seconds: float) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(int(seconds * MICROS_PER_SECOND)))
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
