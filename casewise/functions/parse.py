"""Lenient typing of feed text: malformed values become NULL, never errors.

Spark's own casts accept forms the feed must reject (``2030-10``, ``1.5d``,
``08:00`` without seconds), so each cast is guarded by the exact grammar first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewise.functions.text import trim_spaces

# A calendar date, optionally followed by 'T' or a space and HH:MM:SS with up
# to six fraction digits.
ISO_LOCAL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"

# A plain decimal number with optional sign, fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def safe_timestamp(c: Column) -> Column:
    """Parse local ISO text as ``timestamp_ntz``; anything else gives NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(ISO_LOCAL_TIMESTAMP), t.try_cast("timestamp_ntz"))


def system_timestamp(c: Column) -> Column:
    """Parse UTC text that carries a trailing ``Z`` as a naive UTC timestamp."""
    return safe_timestamp(F.replace(c, F.lit("Z"), F.lit("")))


def safe_double(c: Column) -> Column:
    """Parse a decimal number; words, separators and blanks give NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def safe_utc_instant(c: Column) -> Column:
    """Parse UTC text ending in ``Z`` or ``+00:00``, with optional fraction."""
    t = F.regexp_replace(trim_spaces(c), r"(Z|\+00:00)\z", "")
    return safe_timestamp(t)
