"""Numeric expressions shared by the analyses.

All of them keep a missing input missing and never emit NaN, so that the
results agree with SQL engines that have no NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanlens.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction) and an optional exponent. Thousands separators, '-', empty
# text and words do not qualify.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(col: Column | str) -> Column:
    """Read text as a double after trimming; anything else becomes null."""
    s = strip_ws(_col(col))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def to_whole(col: Column | str) -> Column:
    """Read text that is a whole number (after trimming) as a long, else null."""
    s = strip_ws(_col(col))
    return F.when(s.rlike(WHOLE_PATTERN), s.try_cast("long"))


def to_count(col: Column | str) -> Column:
    """Read a count cell: a number truncated toward zero; junk, null and numbers beyond a long give 0."""
    return F.coalesce(to_number(col).try_cast("long"), F.lit(0).cast("long"))


def clip(col: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp into [lo, hi]; null stays null (unlike least/greatest)."""
    c = _col(col)
    out = c
    if lo is not None and hi is not None:
        out = F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
    elif lo is not None:
        out = F.when(c < lo, F.lit(lo)).otherwise(c)
    elif hi is not None:
        out = F.when(c > hi, F.lit(hi)).otherwise(c)
    return out


def safe_log(col: Column | str, floor: float = 1e-9) -> Column:
    """ln(max(x, floor)); null stays null."""
    return F.log(clip(col, lo=floor))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_col(num), _col(den))


def ratio_floor_one(num: Column | str, den: Column | str) -> Column:
    """num / max(den, 1), the guarded ratio used for pressure and change rates."""
    return _col(num) / clip(den, lo=1.0)


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round half to even on the decimal value of the scaled double.

    Scale, round with ``rint`` and unscale, so 2.5 gives 2 and 1.015 to two
    places gives 1.01, the behaviour of NumPy's round.
    """
    c = _col(col)
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def units_required(demand: Column | str, size: Column | float) -> Column:
    """Whole units needed to serve demand: ceil(demand / size) after rounding the
    quotient to 9 decimals so last-bit noise cannot add a unit."""
    size_col = size if isinstance(size, Column) else F.lit(float(size))
    return F.ceil(F.round(_col(demand) / size_col, 9)).cast("long")
