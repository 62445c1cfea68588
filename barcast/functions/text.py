"""Parsing of raw CSV fields.

A raw field is text exactly as it came from the file.  After white space is trimmed
from both ends it is one of:

- ``null``: the field is null or empty;
- ``nan``:  the text ``NaN`` in any letter case;
- ``num``:  a decimal number (optional sign, digits with an optional fraction, an
  optional exponent);
- ``bad``:  anything else (junk such as ``abc``, ``n/a``, ``-``, ``1,234.5``, or a
  repeated header word).

The time field is valid only as a run of digits, read as epoch milliseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Epoch milliseconds: digits only.
DIGITS_PATTERN = r"^[0-9]+\z"


# The white-space characters trimmed from raw fields: space, tab, line feed, vertical
# tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def strip_blanks(c: Column) -> Column:
    """Trim white space (not only spaces) from both ends."""
    return F.btrim(c, F.lit(BLANKS))


def field_status(c: Column) -> Column:
    """Classify a raw measure field as 'null', 'nan', 'num' or 'bad'."""
    t = strip_blanks(c)
    return (
        F.when(t.isNull() | (t == F.lit("")), F.lit("null"))
        .when(F.lower(t) == F.lit("nan"), F.lit("nan"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit("num"))
        .otherwise(F.lit("bad"))
    )


def time_status(c: Column) -> Column:
    """Classify a raw time field as 'null', 'nan', 'num' (digits that fit a bigint) or 'bad'."""
    t = strip_blanks(c)
    return (
        F.when(t.isNull() | (t == F.lit("")), F.lit("null"))
        .when(F.lower(t) == F.lit("nan"), F.lit("nan"))
        .when(t.rlike(DIGITS_PATTERN) & t.try_cast("bigint").isNotNull(), F.lit("num"))
        .otherwise(F.lit("bad"))
    )
