"""Numeric parsing and arithmetic expressions that keep ANSI mode on and NULL semantics explicit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An optionally signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that missing values have one representation."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def decimal_text_to_double(c) -> Column:
    """Trimmed text read as a decimal number; anything else (words, '?', '', NaN) is NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def positive_decimal(c) -> Column:
    """``decimal_text_to_double``, with values not above 0 turned into NULL."""
    v = decimal_text_to_double(c)
    return F.when(v > 0, v)


def strict_int_text(c, trim: bool = True) -> Column:
    """Text holding a whole number in the 32-bit range as int; anything else is NULL.

    Spark's own cast accepts and truncates '2016.7'; a listing year must be a whole number.
    """
    t = _col(c).cast("string")
    if trim:
        t = F.trim(t)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def round_half_even(c, digits: int = 2) -> Column:
    """Round the double ``c`` to ``digits`` places: nearest integer of c * 10^d, ties to even.

    This is what pandas does (0.125 gives 0.12), unlike Spark's decimal ``round``.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip_lower(c, bound: float = 0.0) -> Column:
    """Values below ``bound`` become ``bound``; NULL stays NULL (``greatest`` would not)."""
    c = _col(c)
    return F.when(c < bound, F.lit(bound)).otherwise(c)


def hhmm_to_hours(c) -> Column:
    """A clock time written as hhmm, as decimal hours: floor(t / 100) + (t mod 100) / 60."""
    c = _col(c)
    return F.floor(c / 100).cast("double") + F.pmod(c, F.lit(100)).cast("double") / 60.0


def safe_divide(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
