"""Calendar parts of instants, in UTC whatever the session time zone.

All parts are integer arithmetic on epoch microseconds, so they stay inside
generated code and do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(ts) -> Column:
    """Epoch seconds of an instant, cut down to the whole second."""
    return F.unix_seconds(_col(ts))


def duration_seconds(start, end) -> Column:
    """``end - start`` in seconds, each instant first cut to whole seconds."""
    return whole_seconds(end) - whole_seconds(start)


def utc_hour(ts) -> Column:
    """Hour 0-23 of the instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_epoch_day(ts) -> Column:
    """Days since 1970-01-01 of the instant in UTC."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(utc_epoch_day(ts))


def utc_day_of_week(ts) -> Column:
    """Weekday of the instant in UTC: 1 = Sunday ... 7 = Saturday.

    1970-01-01 was a Thursday (5 in this numbering).
    """
    return (F.pmod(utc_epoch_day(ts) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def parse_utc(text, pattern: str) -> Column:
    """Parse wall-clock text as a UTC instant; text that does not parse is null."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(f"{pattern} Z"))
