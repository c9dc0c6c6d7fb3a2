"""Text cleaning expressions.

Raw feeds pad labels with spaces, tabs and no-break spaces. Spark's ``trim``
only removes ASCII spaces, so labels are stripped with ``btrim`` over an
explicit set of white-space characters that matches Python's ``str.strip``.
``btrim`` is a plain character scan inside generated code, much cheaper per
cell than a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space: ASCII controls
# \t \n \v \f \r, file/group/record/unit separators, space, NEL, no-break
# space, ogham space, the U+2000..U+200A spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# The same characters spelled out, as the trim set for ``btrim``.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def strip_or_null(col: Column | str) -> Column:
    """Strip white space and turn empty text into null."""
    s = strip_ws(col)
    return F.when(s != "", s)
