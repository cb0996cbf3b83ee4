"""Time parsing and formatting as Spark column expressions.

All functions assume the session time zone is UTC (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A change time is valid only as ISO-8601 with a 'T', whole seconds, an
# optional fraction of up to nine digits and a required offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """Strictly parse an ISO-8601 instant with offset; NULL on any failure.

    Impossible dates (Feb 30), missing offsets, a space instead of 'T',
    bare dates, epoch numbers and empty strings all give NULL.  The pattern
    decides on the form, so a cast, which is much faster than a format, can read it.
    """
    s = _col(c)
    return F.when(s.rlike(ISO_INSTANT_PATTERN), s.try_cast("timestamp"))


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(_col(c))


def parse_instant_date(c) -> Column:
    """UTC calendar date of a strictly parsed instant string."""
    return utc_date(parse_instant(c))


def day_start(c) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return _col(c).cast("timestamp")


def at_hour(date_col, hour: int) -> Column:
    """Timestamp of ``hour``:00:00 UTC on a date (the daily load time)."""
    return F.timestamp_add("HOUR", F.lit(hour), day_start(date_col))


def truncate_to_seconds(c) -> Column:
    return F.date_trunc("second", _col(c))


def format_stamp(c, pattern: str) -> Column:
    """Format a timestamp as a batch, log or watermark stamp (e.g. ``ddMMyyyy``)."""
    return F.date_format(_col(c), pattern)
