"""Text expressions: regex capture, whitespace removal, case-blind containment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def regex_capture(col: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; empty string when no match."""
    return F.regexp_extract(_c(col), pattern, group)


def strip_whitespace(col: Column | str) -> Column:
    """Remove every whitespace character, inner ones and no-break spaces included."""
    return F.regexp_replace(_c(col), r"(?U)\s+", "")


def match_key(col: Column | str) -> Column:
    """Lower-cased text without any whitespace: the form used for fuzzy name matching."""
    return F.lower(strip_whitespace(col))


def contains_ignore_case(haystack: Column | str, needle: Column | str) -> Column:
    """True when ``needle`` occurs in ``haystack`` ignoring case (an empty needle matches)."""
    return F.contains(F.lower(_c(haystack)), F.lower(_c(needle)))


def nan_to_null(col: Column | str) -> Column:
    """A double with NaN turned into null; other values unchanged."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(col: Column | str) -> Column:
    """Null, or NaN for a floating-point column."""
    c = _c(col)
    return c.isNull() | F.isnan(c)
