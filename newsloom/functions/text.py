"""Text column helpers that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python treats as whitespace in str.split()/str.strip():
# tab, LF, VT, FF, CR, the four information separators U+001C-U+001F, space,
# NEL, NBSP, OGHAM SPACE MARK, U+2000-U+200A, LINE/PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
UNICODE_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def collapse_whitespace(c: Column) -> Column:
    """Replace each run of Unicode whitespace by one space, then strip the ends."""
    return F.trim(F.regexp_replace(c, f"{UNICODE_WS}+", " "))


def space_trim(c: Column) -> Column:
    """Trim U+0020 only (not tabs or non-breaking spaces), as warehouse TRIM does."""
    return F.trim(c)


def too_long(c: Column, limit: int) -> Column:
    """True when a value exceeds a VARCHAR limit in code points.

    A value whose characters past the limit are all spaces still fits: the
    warehouse truncates trailing spaces instead of rejecting the row.
    """
    return F.length(F.rtrim(c, F.lit(" "))) > limit


def blank_to_null(c: Column) -> Column:
    """'' becomes NULL, so that ``coalesce`` behaves like Python's ``a or b``."""
    return F.nullif(c, F.lit(""))
