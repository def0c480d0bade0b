"""Question-text normalizers for matching and similar-question search.

White space means any Unicode white-space character: every pattern uses
``(?U)`` so Java's ``\\s`` follows the Unicode White_Space property instead of
ASCII only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import as_col


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _collapse_marks(c: Column) -> Column:
    # Each run of '?' becomes one; then a white-space character directly
    # followed by '?' is deleted together with it (left to right).
    return F.regexp_replace(F.regexp_replace(c, r"\?+", "?"), r"(?U)\s\?", "")


def normalize_question(text) -> Column:
    """Collapse marks and white space, lower-case, strip, drop a lone remaining '?'."""
    c = _collapse_marks(as_col(text))
    c = _strip(F.lower(F.regexp_replace(c, r"(?U)\s+", " ")))
    lone = F.length(c) - F.length(F.regexp_replace(c, r"\?", "")) == 1
    return F.when(lone, _strip(F.regexp_replace(c, r"\?", ""))).otherwise(c)


def normalize_search_text(text) -> Column:
    """Lighter form: collapse marks, drop detached ones, lower-case and strip; inner spacing kept."""
    return _strip(F.lower(_collapse_marks(as_col(text))))


def strip_text(text) -> Column:
    """Strip white space (any Unicode white space) at both ends."""
    return _strip(as_col(text))


def full_name(first, last) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(as_col(first), F.lit(" "), as_col(last))
