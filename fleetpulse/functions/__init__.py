"""Column expressions shared by batch and streaming operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
it runs inside whole-stage code generation on the executors.
"""

from fleetpulse.functions.numbers import (
    MEAN_PARTS,
    exact_mean,
    exact_sum,
    half_up_mean,
    half_up_ratio,
    half_up_round,
    mean_of_parts,
    mean_parts,
    merged_parts,
    rounded_mean,
)
from fleetpulse.functions.text import (
    duration_minutes,
    finite_number,
    is_clock_time,
    minute_of_day,
    missing_to_null,
    normalized_clock,
    one_json_object,
    strip_spaces,
    utc_seconds_timestamp,
)

__all__ = [
    "MEAN_PARTS",
    "duration_minutes",
    "exact_mean",
    "exact_sum",
    "finite_number",
    "half_up_mean",
    "half_up_ratio",
    "half_up_round",
    "mean_of_parts",
    "mean_parts",
    "merged_parts",
    "rounded_mean",
    "is_clock_time",
    "minute_of_day",
    "missing_to_null",
    "normalized_clock",
    "one_json_object",
    "strip_spaces",
    "utc_seconds_timestamp",
]
