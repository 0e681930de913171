"""Time arithmetic at microsecond precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision; negative when reversed."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the session zone, which jobs pin to UTC."""
    return F.to_date(ts)
