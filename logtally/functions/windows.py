"""Tumbling and sliding windows of record time, computed with integer arithmetic.

Windows are aligned to 1970-01-01T00:00Z. ``pmod`` keeps the arithmetic right for
times before the epoch, such as the -1 ms timestamp of records without time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000


def window_start(ts: Column | str, width_us: int = MINUTE_US) -> Column:
    """Start of the tumbling window of ``width_us`` microseconds that holds ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def minute_start(ts: Column | str) -> Column:
    """Start of the 60-second window of record time that holds ``ts``."""
    return window_start(ts, MINUTE_US)
