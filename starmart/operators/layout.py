"""Physical layout: co-located and sorted storage.

Small dimensions need no layout of their own: the planner copies a join side to
every executor when its size is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution does so once a shuffled side measures that small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def partitions_for(df: DataFrame) -> int:
    """Partition count for range-partitioned or bucketed output of ``df``.

    It is the session's ``spark.sql.shuffle.partitions``, the knob a cluster
    sizes to its data so that each partition fits an executor.  (Asking the
    DataFrame for its own partition count would run its shuffles early.)
    """
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def default_buckets(df: DataFrame) -> int:
    """Bucket count when none is given (see ``partitions_for``)."""
    return partitions_for(df)


def save_bucketed(df: DataFrame, table: str, path: str, key: str | list[str],
                  buckets: int | None = None, sort_by: list[str] | None = None,
                  mode: str = "overwrite", files_per_bucket: int = 1) -> DataFrame:
    """Store ``df`` as a catalog table bucketed (co-located) on ``key``.

    Two tables bucketed the same way on their join key join without moving
    rows.  ``sort_by`` orders rows inside each bucket so that min/max
    statistics skip row groups on range filters.  Rows are first hash
    partitioned on the key into as many partitions as buckets (the same hash
    the buckets use), so each bucket is written as one file rather than one
    file per writing task.  With ``files_per_bucket`` several tasks share a
    bucket, so that one popular key does not keep a single task busy; a look-up
    still reads the files of its bucket only.  The table lives at an explicit
    ``path`` so its files outlive the session catalog.
    """
    keys = [key] if isinstance(key, str) else list(key)
    buckets = buckets or default_buckets(df)
    dealt = df.repartition(buckets, *keys)
    if files_per_bucket > 1:
        own = F.pmod(F.hash(*keys), F.lit(buckets))  # the bucket that the writer gives a row
        dealt = df.repartition(buckets * files_per_bucket, own, F.pmod(F.xxhash64(*df.columns), F.lit(files_per_bucket)))
    writer = (dealt.write.mode(mode).option("path", path)
              .bucketBy(buckets, *keys))
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def save_sorted(df: DataFrame, path: str, sort_by: list[str], partitions: int | None = None,
                mode: str = "overwrite") -> None:
    """Store ``df`` range-partitioned and sorted on ``sort_by`` (a sort key)."""
    n = partitions or partitions_for(df)
    (df.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by)
       .write.mode(mode).parquet(path))


def save_clustered(df: DataFrame, path: str, columns: list[str], partitions: int | None = None,
                   mode: str = "overwrite", bits: int = 8) -> None:
    """Store ``df`` so that a filter on any one of ``columns`` skips most files.

    Each column (a number, date or timestamp) is divided at its quantiles into up to
    2 ** ``bits`` steps of about equal size.  Rows are stored in the order of a
    curve that takes the bits of all steps in turn, so that rows near each other
    in every column lie near each other on storage.  NULL counts as the last step.
    """
    steps, order = 1 << bits, F.lit(0).cast("long")
    numbers = df.select(*(_as_number(df, c).alias(f"n{i}") for i, c in enumerate(columns)))
    cuts = numbers.agg(*(F.percentile_approx(f"n{i}", [k / steps for k in range(1, steps)], 10 * steps) for i in range(len(columns)))).first()
    stepped = df.withColumns({f"__step{i}": _step(_as_number(df, c), sorted(set(cuts[i] or []))) for i, c in enumerate(columns)})
    for i in range(len(columns)):
        for bit in range(bits):
            taken = F.shiftright(f"__step{i}", bit).bitwiseAND(F.lit(1).cast("long"))
            order = order.bitwiseOR(F.shiftleft(taken, bit * len(columns) + i))
    (stepped.withColumn("__place", order).repartitionByRange(partitions or partitions_for(df), "__place")
     .sortWithinPartitions("__place").select(df.columns).write.mode(mode).parquet(path))


def _as_number(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType.typeName()
    day = F.date_diff(F.col(column), F.lit("1970-01-01").cast("date"))
    return (day if kind == "date" else F.col(column).cast("timestamp") if kind == "timestamp_ntz" else F.col(column)).cast("double")


def _step(value: Column, cuts: list[float], first: int = 0) -> Column:
    """How many of the ascending ``cuts`` lie at or below the value, found by halving them."""
    if not cuts:
        return F.lit(first).cast("long")
    middle = len(cuts) // 2
    return F.when(value < cuts[middle], _step(value, cuts[:middle], first)).otherwise(_step(value, cuts[middle + 1:], first + middle + 1))


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create a catalog namespace when missing; tables of the same name stay apart."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name
