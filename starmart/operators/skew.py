"""Joins that stay balanced when a few keys hold a large share of one side.

Adaptive execution splits such keys in batch joins.  A streaming join has no
adaptive plan, so ``salted_join`` spreads every key over a fixed number of
tasks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", salt: int = 8) -> DataFrame:
    """``left.join(right, keys, how)`` with the rows of each key dealt to ``salt`` tasks.

    ``how`` is 'inner' or 'left'.  ``right`` is repeated ``salt`` times, so it is
    the smaller side.  A row's share depends on its values only, so a task that
    runs again deals it alike.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    dealt = left.withColumn("__salt", F.pmod(F.xxhash64(*left.columns), F.lit(salt)))
    copies = right.withColumn("__salt", F.explode(F.array(*[F.lit(i).cast("long") for i in range(salt)])))
    return dealt.join(copies, [*keys, "__salt"], how).drop("__salt")
