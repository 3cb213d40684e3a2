"""Text comparison keys.

Names and codes are equal if they differ only in letter case and trailing spaces,
while leading spaces count. ``collation_key`` builds that comparison key as a
plain column expression (Unicode lower case, trailing spaces removed), so the
comparison stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrim_spaces(col: Column | str) -> Column:
    """Remove trailing space characters only."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r" +$", "")


def collation_key(col: Column | str) -> Column:
    """Case- and trailing-space-insensitive comparison key of a text column."""
    return F.lower(rtrim_spaces(col))


def norm_token(col: Column | str) -> Column:
    """Trimmed, upper-cased form of an enumerated value such as a status or route."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def norm_route(col: Column | str) -> Column:
    """Route text compared trimmed and ignoring case."""
    return norm_token(col)
