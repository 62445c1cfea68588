"""Numeric and time helpers for model outputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.schemas import DAY_MS

# The last second of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_000


def to_float32(c: Column) -> Column:
    """Round a double to the nearest 32-bit float and widen it back to double.

    The exact tree works on closes held as 32-bit floats, so fitting and scoring both
    pass the feature through this rounding.
    """
    return c.cast("float").cast("double")


def percent_error(actual: Column, predicted: Column) -> Column:
    """Signed error ``(actual - predicted) / actual * 100``; null when actual is 0.

    For a positive price a positive error means the forecast was too low.
    """
    return F.try_divide(actual - predicted, actual) * F.lit(100.0)


def epoch_ms_to_timestamp(c: Column) -> Column:
    """Epoch milliseconds to a timestamp (a plain cast would read seconds); null for a
    time beyond the range of timestamps, such as one given in nanoseconds."""
    return F.when(F.abs(c) <= MAX_EPOCH_MS, F.timestamp_millis(c))


def utc_day(epoch_ms: Column) -> Column:
    """The UTC date of epoch milliseconds, whatever the session's time zone."""
    days = F.when(F.abs(epoch_ms) <= MAX_EPOCH_MS, F.floor(epoch_ms / DAY_MS))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
