"""Event-time columns from the epoch numbers the devices send.

Every conversion here is plain arithmetic on the epoch value, so results are
the same whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MILLI = 1000

_MICROS = {SECOND: 1_000_000, MILLI: 1_000}


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ts: str | Column, unit: int = SECOND) -> Column:
    """Epoch ``ts`` in seconds (``unit=1``) or milliseconds (``unit=1000``) as a timestamp."""
    if unit == SECOND:
        return F.timestamp_seconds(_c(ts))
    if unit == MILLI:
        return F.timestamp_millis(_c(ts))
    raise ValueError("unit must be 1 (seconds) or 1000 (milliseconds)")


def to_epoch(et: str | Column, unit: int = SECOND) -> Column:
    """A timestamp back to epoch seconds or milliseconds (floor)."""
    micros = F.unix_micros(_c(et))
    return F.floor(micros / F.lit(_MICROS[unit])).cast("long")


def utc_date(ts: str | Column, unit: int = SECOND) -> Column:
    """UTC calendar date of an epoch value."""
    return F.date_from_unix_date(F.floor(_c(ts) / F.lit(86_400 * unit)).cast("int"))


def floor_to(ts: str | Column, size: int) -> Column:
    """Start of the epoch-aligned window of length ``size`` holding ``ts``."""
    c = _c(ts)
    return c - F.pmod(c, F.lit(size))
