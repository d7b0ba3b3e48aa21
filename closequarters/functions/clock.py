"""Timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closequarters.functions.columns import reusable

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
# Years have four digits, so this is an upper bound on the time between any two reports.
MAX_DURATION_SECONDS = 10_000 * 366 * SECONDS_PER_DAY


@reusable
def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's bucket, counting buckets of ``seconds`` from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


@reusable
def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(time, SECONDS_PER_DAY).cast("int"))


def truncate_to_minute(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its minute."""
    return F.timestamp_seconds(time_bucket(time, 60) * 60)


@reusable
def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the whole seconds from ``earlier`` to ``later``."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)
