"""Time expressions. All are defined in UTC and exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC as epoch milliseconds.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_ts(ms) -> Column:
    """Epoch milliseconds to a timestamp, without a lossy float division.

    Null outside the years 1 to 9999, as when a sender uses another unit.
    """
    value = _c(ms)
    return F.when(value.between(FIRST_MS, LAST_MS), F.timestamp_millis(value))


def bucket_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (half-open buckets)."""
    us = F.unix_micros(_c(ts))
    width = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, width))


def bucket_end(ts, seconds: int) -> Column:
    """End of the epoch-aligned bucket holding ``ts``: the label used by the trend reports."""
    us = F.unix_micros(_c(ts))
    width = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, width) + width)


def hour_of_day(ts) -> Column:
    """Hour 0-23 of ``ts`` in the session zone (UTC for these jobs)."""
    return F.hour(_c(ts))


def day_of_week(ts) -> Column:
    """Weekday with Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(_c(ts)) - 1


def ts_to_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus '.' and the milliseconds with trailing zeros dropped.

    Whole seconds have no fraction. Null stays null.
    """
    t = _c(ts)
    millis = F.pmod(F.unix_millis(t), F.lit(1000))
    frac = F.regexp_replace(F.lpad(millis.cast("string"), 3, "0"), "0+$", "")
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.date_format(t, "yyyy-MM-dd HH:mm:ss"),
                 F.when(millis == 0, F.lit("")).otherwise(F.concat(F.lit("."), frac))))


def interval_seconds(text: str) -> int:
    """Parse a fixed bucket width such as '30s', '15m', '1h', '1d' or '15 minutes'."""
    units = {"s": 1, "sec": 1, "second": 1, "seconds": 1, "m": 60, "min": 60, "minute": 60,
             "minutes": 60, "h": 3600, "hour": 3600, "hours": 3600, "d": 86400, "day": 86400,
             "days": 86400}
    s = text.strip().lower()
    num = ""
    while s and (s[0].isdigit()):
        num, s = num + s[0], s[1:]
    unit = s.strip()
    if not num or unit not in units:
        raise ValueError(f"unsupported fixed interval {text!r}; use e.g. '30s', '15m', '1h', '1d'")
    return int(num) * units[unit]
