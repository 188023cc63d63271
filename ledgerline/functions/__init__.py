"""Column-level building blocks shared by the operators."""

from ledgerline.functions.arithmetic import (
    hour_boundaries,
    int_div,
    line_amount,
    round_half_up,
    rounded_quotient,
    safe_ratio,
    whole_dollars,
)
from ledgerline.functions.parsing import (
    batch_day_start,
    strict_date,
    strict_decimal,
    strict_int,
    trim_upper,
    utc_date,
)

__all__ = [
    "batch_day_start",
    "hour_boundaries",
    "int_div",
    "line_amount",
    "round_half_up",
    "rounded_quotient",
    "safe_ratio",
    "strict_date",
    "strict_decimal",
    "strict_int",
    "trim_upper",
    "utc_date",
    "whole_dollars",
]
