"""Calendar expressions: parsing month texts and naming quarters.

Parsing is done with patterns and ``make_date`` rather than the locale-aware
date parser, so results do not depend on the JVM locale and junk texts give
null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanlens.functions.text import strip_ws

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_YEAR_MONTH = r"^([0-9]{4})-([0-9]{2})$"
_ABBREV_YEAR = r"^([A-Z]{3})-([0-9]{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_of_month(year: Column, month: Column) -> Column:
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def parse_year_month(col: Column | str) -> Column:
    """Strict 'yyyy-MM' text to the first day of that month; anything else null."""
    c = _col(col)
    ok = c.rlike(_YEAR_MONTH)
    year = F.regexp_extract(c, _YEAR_MONTH, 1).try_cast("int")
    month = F.regexp_extract(c, _YEAR_MONTH, 2).try_cast("int")
    return F.when(ok, _first_of_month(year, month))


def parse_month_abbrev(col: Column | str) -> Column:
    """'JAN-2017' in any letter case, surrounding white space ignored, to the
    first day of that month; other texts ('2017-01', '-', empty) give null."""
    s = F.upper(strip_ws(_col(col)))
    ok = s.rlike(_ABBREV_YEAR)
    abbrev = F.regexp_extract(s, _ABBREV_YEAR, 1)
    year = F.regexp_extract(s, _ABBREV_YEAR, 2).try_cast("int")
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.array_position(names, abbrev).cast("int")
    return F.when(ok & (month > 0), _first_of_month(year, month))


def quarter_label(date: Column | str) -> Column:
    """Quarter as text like '2020Q2'; sorts chronologically."""
    d = _col(date)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))
