"""Time parsing and formatting. All of it assumes a UTC session (see ``rillet.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import as_col

# Access-log time as written in the line, e.g. 04/Mar/2024:04:47:19, and with its offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
LOG_TIME_WITH_OFFSET_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# Minute stamp of the enrichment agent: the minute floor, written with a literal zone letter.
MINUTE_STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:00.000'Z'"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def log_time(token3: Column | str) -> Column:
    """The bracketed log time (token 3 of a line) read as UTC, ignoring the line's offset.

    Unreadable text, such as a month abbreviation in another language, gives NULL.
    """
    t = as_col(token3)
    text = F.when(t.startswith("["), F.substr(t, F.lit(2))).otherwise(t)
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def log_time_with_offset(text: Column | str) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss +hhmm`` as an instant, the offset applied."""
    return F.try_to_timestamp(as_col(text), F.lit(LOG_TIME_WITH_OFFSET_FORMAT))


def minute_stamp(ts: Column | str) -> Column:
    """The minute floor of ``ts`` as ``yyyy-MM-ddTHH:mm:00.000Z``; never rounds up."""
    return F.date_format(as_col(ts), MINUTE_STAMP_FORMAT)


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL when out of the timestamp range."""
    return F.timestamp_micros(F.try_multiply(ms, F.lit(1000)))


def iso_millis(ts: Column) -> Column:
    return F.date_format(ts, ISO_MILLIS_FORMAT)


def epoch_to_iso(epoch: Column, unit: str = "ms") -> Column:
    """Epoch text or number in milliseconds (``unit='ms'``) or seconds (``unit='s'``) as
    ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC; NULL when it is not a whole number or out of range."""
    n = epoch.try_cast("long")
    ms = n if unit == "ms" else F.try_multiply(n, F.lit(1000))
    return iso_millis(epoch_millis_to_timestamp(ms))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
