"""Calendar and epoch expressions.

All of them work on ``timestamp_ntz`` (wall-clock UTC) values and are free of
the session time zone, so a job gives the same answer wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import as_col


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds as a ``timestamp_ntz``, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", as_col(ms).cast("long"), _epoch())


def epoch_ms_to_second(ms) -> Column:
    """Epoch milliseconds as a ``timestamp_ntz`` truncated to whole seconds.

    Integer division (``ts div 1000``) floors toward zero for the positive
    epochs of an event log, the way an integer ``ts / 1000`` does in SQL.
    """
    seconds = F.floor(as_col(ms).cast("long") / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, _epoch())


def date_key(ts) -> Column:
    """Integer day key such as 20170215 (year * 10000 + month * 100 + day)."""
    c = as_col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def day_of_key(key) -> Column:
    """The date of a day key such as 20170215."""
    k = as_col(key)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def day_of_week_sunday0(ts) -> Column:
    """Weekday counting Sunday as 0 through Saturday as 6."""
    return (F.dayofweek(as_col(ts)) - 1).cast("int")


def is_weekend(ts) -> Column:
    """True on Saturday and Sunday, false otherwise (also for NULL)."""
    return F.coalesce(F.dayofweek(as_col(ts)).isin(1, 7), F.lit(False))


def date_parts(ts, type_name: str = "int") -> list[Column]:
    """Year, quarter, month, day of month and ISO week, cast to ``type_name``."""
    c = as_col(ts)
    return [F.year(c).cast(type_name).alias("year"),
            F.quarter(c).cast(type_name).alias("quarter"),
            F.month(c).cast(type_name).alias("month"),
            F.dayofmonth(c).cast(type_name).alias("day"),
            F.weekofyear(c).cast(type_name).alias("week")]


def load_date(as_of=None) -> Column:
    """The load-date stamp: a fixed date when given, otherwise today."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")
