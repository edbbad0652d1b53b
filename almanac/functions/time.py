"""Timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz column (exact, zone-free)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def as_instant(ts) -> Column:
    """UTC wall-clock timestamp_ntz as the same instant, typed timestamp
    (needed for watermarks), independent of the session time zone."""
    return F.timestamp_micros(micros(ts))


def as_wall_clock(ts) -> Column:
    """Instant (timestamp) back to UTC wall-clock timestamp_ntz."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
