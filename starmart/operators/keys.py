"""Surrogate keys and keyed (last-write-wins) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.layout import partitions_for
from starmart.session import checkpoint_root
from starmart.sources.parts import PartTable, bucket

_PID = "__pid"
_MID = "__mid"
_START = "__start"


def unique_key(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Add a unique integer key whose values are open (not dense).

    Cheap: no shuffle and no extra pass.  Use ``dense_key`` when the keys must
    run 1..N in a stated order.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(start)).alias(name), "*")


def dense_key(df: DataFrame, name: str, order_by: list, start: int = 1,
              partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without gaps in ``order_by`` order.

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are range-partitioned on the order and sorted inside each partition,
    the result is checkpointed so both passes see the same partitions, the
    rows of each partition are counted (one small row per partition), and each
    row's key is its partition's offset plus its position in the partition.
    ``order_by`` must be a total order for the numbering to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or partitions_for(df)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_MID, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = ranged.groupBy(_PID).count().collect()
    offsets = {}
    running = start
    for row in sorted(sizes, key=lambda r: r[_PID]):
        offsets[row[_PID]] = running
        running += row["count"]
    if not offsets:
        return ranged.drop(_PID, _MID).select(F.lit(None).cast("long").alias(name), "*").limit(0)
    starts = spark.createDataFrame(list(offsets.items()), f"{_PID} int, {_START} long")
    # monotonically_increasing_id packs the partition index into the high bits
    # and the row's position into the low 33 bits.
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    keyed = ranged.join(F.broadcast(starts), _PID)  # one row per partition
    return keyed.select((F.col(_START) + position).cast("long").alias(name), *df.columns)


def next_key_start(existing: DataFrame | None, name: str, start: int = 1) -> int:
    """First key for an append: one past the current maximum (or ``start``)."""
    if existing is None:
        return start
    top = existing.agg(F.max(name)).first()[0]
    return start if top is None else int(top) + 1


def latest_per_key(df: DataFrame, key: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the values of the row greatest in ``order``.

    Runs as an ordinary aggregation (``max`` of a struct led by the order
    columns), so partial aggregation combines rows before the shuffle and a
    key that holds a large share of the rows does not load one task with all
    of them.  Exact repeats pick the same values.
    """
    columns = columns if columns is not None else [c for c in df.columns if c not in key]
    payload = [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("__best")
    out = df.groupBy(*key).agg(best)
    return out.select(*key, *[F.col("__best." + c).alias(c) for c in columns])


def keyed_upsert(current: DataFrame, new: DataFrame, key: list[str], seq: list[str]) -> DataFrame:
    """Merge ``new`` rows into ``current`` keeping the latest row per key by ``seq``."""
    merged = current.unionByName(new, allowMissingColumns=True)
    return latest_per_key(merged, key, seq, [c for c in current.columns if c not in key])


def upsert_in_place(table: PartTable, new: DataFrame, key: list[str], seq: list[str], buckets: int = 64) -> None:
    """Merge ``new`` rows into a stored table, keeping the latest row per key by ``seq``.

    The table is stored in hash buckets of its keys, and only the buckets of the new
    keys are read and written.  Older rows never replace newer ones, so the order
    of calls does not matter and a repeated call changes nothing.  ``buckets`` is
    fixed by the first call.
    """
    stored = next(iter(table.commit().places), None)
    if stored and not stored.endswith(f" of {buckets}"):
        raise ValueError(f"the table is stored in buckets named like '{stored}'")
    part = bucket(buckets, *key)
    latest = latest_per_key(new, key, seq).persist()
    touched = [r[0] for r in latest.select(part).distinct().collect()]  # one row per bucket at most
    if touched:
        current = table.read(touched)
        table.replace(keyed_upsert(current, latest, key, seq) if current else latest, part, touched)
    latest.unpersist()
