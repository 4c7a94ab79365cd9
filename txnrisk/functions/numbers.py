"""Column expressions for rounding, percentages and scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even in double precision, like NumPy. Spark's ``bround`` uses decimals and differs on near-ties."""
    return F.rint(value * 10**decimals) / 10**decimals


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals. Dividing last preserves exact rounding ties."""
    return F.rint(part * 10_000 / total) / 100


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite. Nulls propagate."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high] to guard against rounding error. Nulls propagate."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale [low, high] to [0, 1]; null if the bounds are equal. Inputs are halved if the range overflows a double."""
    overflow_safe = F.try_divide(value / 2 - low / 2, high / 2 - low / 2)
    return F.when(
        is_finite(high - low), F.try_divide(value - low, high - low)
    ).otherwise(overflow_safe)


def equal_width_bin(fraction: Column, num_bins: int) -> Column:
    """Return the 1-based bin index of a value in [0, 1]. Bins are left-closed, and the last also includes 1."""
    return F.least(F.floor(fraction * num_bins) + 1, F.lit(num_bins)).cast("int")
