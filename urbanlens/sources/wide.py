"""Wide-to-long reshaping of tables that keep one column per year."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.functions.text import strip_ws

YEAR_COLUMN = re.compile(r"^y([0-9]{4})$")


def year_columns(df: DataFrame) -> list[str]:
    """Columns named 'y' followed by four digits, in table order."""
    return [c for c in df.columns if YEAR_COLUMN.match(c)]


def unpivot_years(df: DataFrame, ids: Sequence[str], value: str = "value") -> DataFrame:
    """One row per input row and year column: ids, year (int) and the cell text.

    Missing cells are kept as null rows. A table without year columns gives
    no rows.
    """
    years = year_columns(df)
    if not years:
        return df.select(*ids, F.lit(None).cast("int").alias("year"),
                         F.lit(None).cast("string").alias(value)).limit(0)
    long = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in years]).unpivot(
        list(ids), years, "_year_col", value)
    return long.select(*ids, F.substring("_year_col", 2, 4).cast("int").alias("year"), value)


def stack_extracts(extracts: Sequence[DataFrame], labels: Sequence[str],
                   value: str = "value") -> DataFrame:
    """Unpivot each wide extract and stack them by name, stripping the labels.

    Labels are stripped on the wide rows, once per row rather than once per
    cell.
    """
    parts = [unpivot_years(df.select(*[strip_ws(c).alias(c) for c in labels], *year_columns(df)),
                           labels, value) for df in extracts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
