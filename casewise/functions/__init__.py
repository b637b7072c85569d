"""Column expressions: lenient parsing, text cleaning, zones, durations, rounding.

Each function takes and returns a ``Column`` built from Spark's own functions,
so every expression stays inside whole-stage code generation.
"""

from casewise.functions.parse import safe_double, safe_timestamp, system_timestamp
from casewise.functions.rounding import round_exact
from casewise.functions.text import normalize_borough, trim_spaces, zip5
from casewise.functions.timezone import local_to_utc
from casewise.functions.durations import whole_seconds_between

__all__ = [
    "safe_double", "safe_timestamp", "system_timestamp", "round_exact",
    "normalize_borough", "trim_spaces", "zip5", "local_to_utc", "whole_seconds_between",
]
