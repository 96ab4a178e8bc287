"""Time expressions that do not depend on the session time zone.

Hour texts from the weather service carry no zone and mean UTC. Parsing
appends ``Z`` and uses an offset pattern, and dates are taken from epoch
seconds, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted hour-text layouts, exactly: minutes, and minutes with seconds.
MINUTES_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"
SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_minutes(text: Column | str) -> Column:
    """UTC timestamp of an exact ``yyyy-MM-ddTHH:mm`` text with a valid date and time, else NULL.

    The layout is checked first; the text, completed to seconds with a
    ``Z`` zone, then goes through Spark's native timestamp cast, which
    rejects invalid dates and hours without throwing.
    """
    t = _col(text)
    return F.when(t.rlike(MINUTES_PATTERN), F.concat(t, F.lit(":00Z")).try_cast("timestamp"))


def parse_seconds(text: Column | str) -> Column:
    """UTC timestamp of an exact ``yyyy-MM-ddTHH:mm:ss`` text with a valid date and time, else NULL."""
    t = _col(text)
    return F.when(t.rlike(SECONDS_PATTERN), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def try_parse_hour(text: Column | str) -> Column:
    """UTC timestamp of an hour text in either accepted layout, else NULL."""
    t = _col(text)
    return F.when(F.length(t) == 16, parse_minutes(t)).when(F.length(t) == 19, parse_seconds(t))


def parse_hour(text: Column | str) -> Column:
    """Like :func:`try_parse_hour`, but a non-NULL text in any other layout fails the job."""
    t = _col(text)
    parsed = try_parse_hour(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("timestamp"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable hour text: "), t)))
        .otherwise(parsed)
    )


def hour_format(text: Column | str) -> Column:
    """Layout class of an hour text: minutes, seconds, other or null."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(parse_minutes(t).isNotNull(), F.lit("minutes"))
        .when(parse_seconds(t).isNotNull(), F.lit("seconds"))
        .otherwise(F.lit("other"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(ts: Column | str, days_back: Column | int = 0) -> Column:
    """Midnight UTC of the timestamp's date, ``days_back`` days earlier."""
    back = days_back if isinstance(days_back, Column) else F.lit(days_back)
    day = F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY) - back
    return F.timestamp_seconds(day * _SECONDS_PER_DAY)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(_MICROS_PER_HOUR))


def floor_hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole hours from ``earlier`` to ``later``, rounded down (negative for the past)."""
    return F.floor(hours_between(later, earlier)).cast("bigint")
