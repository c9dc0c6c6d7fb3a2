"""The key by which corpus operators join results back to texts, and names for columns of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text, never null, for joins back to the text.

    Rows that repeat both id and text share the key, and so share a result.
    """
    return F.xxhash64(F.col(id_col), F.col(text_col))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
