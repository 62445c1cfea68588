"""Column expressions used across the package; all run inside the JVM."""

from barcast.functions.numeric import epoch_ms_to_timestamp, percent_error, to_float32
from barcast.functions.text import (
    field_status,
    strip_blanks,
)

__all__ = [
    "epoch_ms_to_timestamp",
    "field_status",
    "percent_error",
    "strip_blanks",
    "to_float32",
]
