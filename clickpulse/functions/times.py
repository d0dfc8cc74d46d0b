"""Time expressions on epoch milliseconds, independent of the session time zone.

Days and buckets are computed with integer arithmetic on the epoch, so they are
UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_MILLIS = 9_223_372_036_854_775  # beyond this, microseconds overflow 64 bits


def instant_from_millis(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL when the value cannot be represented."""
    return F.when(ms.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(ms))


def utc_date(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant; NULL beyond the calendar."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).try_cast("int"))


def utc_day_text(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant as ``yyyy-MM-dd``."""
    return F.date_format(utc_date(ms), "yyyy-MM-dd")


def truncate_millis(ms: Column, step_ms: int) -> Column:
    """The instant truncated down to a multiple of ``step_ms`` since the epoch."""
    return instant_from_millis(F.try_multiply(F.floor(ms / F.lit(step_ms)), F.lit(step_ms)))


def ten_second_label(ms: Column) -> Column:
    """UTC ``mm:ss`` of an instant with the last digit set to 0, e.g. ``59:50``."""
    minute = F.pmod(F.floor(ms / F.lit(60_000)), F.lit(60))
    tens = F.pmod(F.floor(ms / F.lit(10_000)), F.lit(6))
    return F.format_string("%02d:%d0", minute.cast("int"), tens.cast("int"))


def wall_seconds(text: Column) -> Column:
    """Seconds of a logged ``yyyy-MM-dd HH:mm:ss`` since 1970 by the calendar alone, so differences know no clock changes."""
    def part(start: int) -> Column:
        return F.substring(text, start, 2).try_cast("bigint")

    days = F.unix_date(F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")).cast("bigint")
    return ((days * 24 + part(12)) * 60 + part(15)) * 60 + part(18)
