"""Arithmetic on ``TIMESTAMP_NTZ`` columns. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def days_since(timestamp: Column, origin_micros: int | None) -> Column:
    """Return fractional days since an origin given in epoch microseconds."""
    return (
        epoch_micros(timestamp) - F.lit(origin_micros).cast("bigint")
    ) / MICROS_PER_DAY


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole minutes elapsed from ``start`` to a later ``end``."""
    return F.floor((end - start).cast("bigint") / 60)
