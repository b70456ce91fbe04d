"""Column expressions shared by the operators: dates, codes and math."""

from fundcast.functions.dates import (
    month_end,
    month_index,
    month_from_index,
    parse_month,
    shift_month_end,
    month_start,
)
from fundcast.functions.codes import (
    TENOR_DAYS,
    TENOR_MONTHS,
    SEGMENT_NAMES,
    normalise_currency,
    tenor_days_from_label,
    nan_to_null,
)
from fundcast.functions.maths import sigmoid, round_half_even, safe_div

__all__ = [
    "month_end",
    "month_index",
    "month_from_index",
    "parse_month",
    "shift_month_end",
    "month_start",
    "TENOR_DAYS",
    "TENOR_MONTHS",
    "SEGMENT_NAMES",
    "normalise_currency",
    "tenor_days_from_label",
    "nan_to_null",
    "sigmoid",
    "round_half_even",
    "safe_div",
]
