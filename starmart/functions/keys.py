"""Key expressions: hashed keys, whole-number rounding and id parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import as_col


def hash_key(*parts) -> Column:
    """Lower-case hex MD5 of the parts' text concatenated with no separator.

    Render timestamps with ``second_text`` first, so the key does not depend
    on an engine's default timestamp format.  A NULL part gives a NULL key,
    as ``concat`` does.
    """
    return F.md5(F.concat(*[as_col(p).cast("string") for p in parts]))


def second_text(ts) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(as_col(ts), "yyyy-MM-dd HH:mm:ss")


def whole_number(x, precision: int = 18) -> Column:
    """Round half away from zero to a ``decimal(precision, 0)``."""
    return F.round(as_col(x).cast("double"), 0).cast(f"decimal({precision},0)")


def text_id_to_long(c) -> Column:
    """Numeric text id to ``bigint``; the empty string (and NULL) give NULL."""
    col = as_col(c)
    return F.when(col == "", F.lit(None).cast("long")).otherwise(col.cast("long"))
