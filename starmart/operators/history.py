"""Facts and the version of a dimension row that was valid on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_version(facts: DataFrame, versions: DataFrame, key: str, day: str, version: str,
                 start: str = "start_date", end: str = "end_date") -> DataFrame:
    """``facts`` with the ``version`` of their ``key`` that held on their ``day``, or NULL.

    A version holds from its ``start`` to the day before its ``end``.  The distinct days of
    a key are put in one order with its versions, and each day takes the version
    before it.  However many facts a key has, these are few, and the facts then
    find their version by key and day, so that a popular key spreads over tasks.
    """
    days = facts.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    begun = versions.select(key, F.col(start).alias(day), F.struct(F.col(version).alias("version"), F.col(end).alias("until")).alias("begun"))
    before = Window.partitionBy(key).orderBy(F.col(day), F.col("begun").isNull())
    ordered = days.withColumn("begun", F.lit(None).cast(begun.schema["begun"].dataType)).unionByName(begun)
    held = (ordered.select(key, day, F.col("begun").isNull().alias("asked"), F.last("begun", ignorenulls=True).over(before).alias("last"))
            .where(F.col("asked") & (F.col(day) < F.col("last.until"))).select(key, day, F.col("last.version").alias(version)))
    return facts.join(held, [key, day], "left")
