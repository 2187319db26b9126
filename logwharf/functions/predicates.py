"""Reusable row predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_even(number: Column) -> Column:
    """Check whether an integer is even, regardless of sign. Return null for null input."""
    return number % 2 == 0


def delivered_within(viewtime: Column, recorded_at: Column, millis: int) -> Column:
    """Check whether a view was recorded at most ``millis`` after its device-reported event time.

    ``viewtime`` is only compared, never subtracted, because values at the 64-bit limits could overflow.
    """
    recorded_millis = F.unix_millis(recorded_at)
    return viewtime.between(recorded_millis - millis, recorded_millis)
