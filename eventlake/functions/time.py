"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and of 10000-01-01T00:00:00Z: the instants
# a timestamp can hold. Whole seconds outside them are not valid times.
MIN_EPOCH_SECOND = -62135596800
END_EPOCH_SECOND = 253402300800


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / F.lit(3600)) * F.lit(3600))


def epoch_to_second(epoch: Column | str) -> Column:
    """Epoch seconds (a double) truncated toward zero to a whole-second instant.

    NULL for NULL, NaN, infinities and values outside years 1-9999, so the cast can
    never overflow under ANSI mode.
    """
    e = _c(epoch)
    valid = (e > F.lit(MIN_EPOCH_SECOND - 1)) & (e < F.lit(END_EPOCH_SECOND)) & ~F.isnan(e)
    return F.when(valid, F.timestamp_seconds(e.cast("long")))


def lookback_dates(end: dt.date, depth: int) -> list[dt.date]:
    """The ``depth`` days ending on ``end``, oldest first (``depth >= 1``)."""
    if depth < 1:
        raise ValueError("depth must be at least 1")
    return [end - dt.timedelta(days=depth - 1 - i) for i in range(depth)]


def parse_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
