"""Column expressions shared by the operators: parsing, rounding, recoding and seeded randomness."""

from tabprep.functions.numeric import (
    clip_lower,
    decimal_text_to_double,
    hhmm_to_hours,
    nan_to_null,
    positive_decimal,
    round_half_even,
    safe_divide,
    strict_int_text,
)
from tabprep.functions.random import standard_normal, uniform01
from tabprep.functions.text import recode, split_on_space

__all__ = [
    "clip_lower",
    "decimal_text_to_double",
    "hhmm_to_hours",
    "nan_to_null",
    "positive_decimal",
    "round_half_even",
    "safe_divide",
    "strict_int_text",
    "standard_normal",
    "uniform01",
    "recode",
    "split_on_space",
]
