"""OLAP operators over a fact that already carries its dimension attributes.

Slice and dice are filters, roll-up and drill-down are regroupings at a
coarser or finer attribute, and cubes/grouping sets compute several levels in
one pass.  Every multi-level operator first aggregates to the finest level it
needs, so the level expansion (``Expand``) and the unions run over the small
pre-aggregate rather than over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.parts import PartTable


def _sum(measure: str, out: str, cast: str | None) -> Column:
    total = F.sum(measure)
    return (total.cast(cast) if cast else total).alias(out)


def aggregate(df: DataFrame, dims: list[str], measure: str, out: str = "revenue",
              cast: str | None = None) -> DataFrame:
    """Sum ``measure`` per combination of ``dims``."""
    return df.groupBy(*dims).agg(_sum(measure, out, cast))


def top_k(df: DataFrame, keys: list[str], measure: str, k: int) -> DataFrame:
    """Highest ``k`` rows by ``measure``; ties broken by ``keys`` ascending (NULL last)."""
    return df.orderBy(F.desc(measure), *[F.asc_nulls_last(c) for c in keys]).limit(k)


def slice_(df: DataFrame, column: str, value) -> DataFrame:
    """Fix one dimension to one value; the column stays in the output."""
    return df.where(F.col(column) == F.lit(value))


def dice(df: DataFrame, members: dict[str, list]) -> DataFrame:
    """Restrict several dimensions to value lists."""
    for column, values in members.items():
        df = df.where(F.col(column).isin(list(values)))
    return df


def grouping_sets(df: DataFrame, dims: list[str], sets: list[list[str]], measure: str,
                  out: str = "revenue", cast: str | None = None,
                  gid: str | None = "gid") -> DataFrame:
    """Several grouping levels in one result; a column not grouped is NULL.

    ``gid`` is Spark's ``grouping_id`` over ``dims``: bit ``2**(n-1-i)`` is set
    when ``dims[i]`` is not grouped.
    """
    finest = df.groupBy(*dims).agg(F.sum(measure).alias(measure))
    gsets = [[F.col(c) for c in s] for s in sets]
    aggs = [_sum(measure, out, cast)]
    if gid:
        aggs.append(F.grouping_id(*dims).cast("int").alias(gid))
    res = finest.groupingSets(gsets, *dims).agg(*aggs)
    cols = ([gid] if gid else []) + dims + [out]
    return res.select(*cols)


def cube(df: DataFrame, dims: list[str], measure: str, out: str = "revenue",
         cast: str | None = None, gid: str | None = "gid") -> DataFrame:
    """Every subset of ``dims`` (``CUBE``), with the grouping id."""
    finest = df.groupBy(*dims).agg(F.sum(measure).alias(measure))
    aggs = [_sum(measure, out, cast)]
    if gid:
        aggs.append(F.grouping_id(*dims).cast("int").alias(gid))
    res = finest.cube(*dims).agg(*aggs)
    cols = ([gid] if gid else []) + dims + [out]
    return res.select(*cols)


def union_levels(df: DataFrame, dims: list[str], sets: list[list[str]], measure: str,
                 out: str = "revenue", cast: str | None = None,
                 level_col: str | None = None, level_names: list[str] | None = None,
                 text_dims: tuple[str, ...] = ()) -> DataFrame:
    """Separate aggregates stacked with ``unionByName``; missing columns are NULL.

    This is the hand-written equivalent of ``grouping_sets``.  Each level is
    computed from one shared finest-level aggregate, so the fact is scanned
    and shuffled once; ``text_dims`` are rendered as text before stacking.
    """
    finest = df.groupBy(*dims).agg(F.sum(measure).alias(measure))
    types = dict(finest.dtypes)
    frames = []
    for i, s in enumerate(sets):
        if s:
            level = finest.groupBy(*s).agg(_sum(measure, out, cast))
        else:
            # A grand total of no rows is no row, as for a cube.
            level = (finest.agg(_sum(measure, out, cast), F.count(F.lit(1)).alias("__n"))
                     .where("__n > 0").drop("__n"))
        for c in dims:
            if c not in s:
                level = level.withColumn(c, F.lit(None).cast("string" if c in text_dims else types[c]))
            elif c in text_dims:
                level = level.withColumn(c, F.col(c).cast("string"))
        if level_col:
            level = level.withColumn(level_col, F.lit(level_names[i]))
        frames.append(level.select(*([level_col] if level_col else []), *dims, out))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def materialize_levels(levels: DataFrame, path: str, level_col: str = "gid") -> None:
    """Store a multi-level result once, one folder per level."""
    levels.write.mode("overwrite").partitionBy(level_col).parquet(path)


def read_level(spark, path: str, schema: str, columns: list[str], level=None,
               level_col: str = "gid") -> DataFrame:
    """Read a stored multi-level result back; a level filter prunes to its folder."""
    df = spark.read.schema(schema).parquet(path)
    if level is not None:
        df = df.where(F.col(level_col) == F.lit(level))
    return df.select(*columns)


def merge_levels(table: PartTable, delta: DataFrame, dims: list[str], measure: str, delivery: str, level_col: str = "gid") -> None:
    """Add the sums of new facts, aggregated to the same levels, to the stored ones.

    A ``delivery`` of facts counts once, however often it is given.  The measure is
    a sum, so the stored levels equal those of all facts together.
    """
    if delivery in table.commit().taken:
        return
    levels = [str(r[0]) for r in delta.select(level_col).distinct().collect()]  # a handful
    stored = table.read(levels)
    if stored is not None:
        kind = delta.schema[measure].dataType
        delta = stored.unionByName(delta).groupBy(level_col, *dims).agg(F.sum(measure).cast(kind).alias(measure))
    table.replace(delta, F.col(level_col).cast("string"), levels, delivery)


def distinct_cells(df: DataFrame, dims: list[str], key: str, precision: int = 14) -> DataFrame:
    """A sketch of the distinct ``key`` values in every cell of ``dims``.

    Sketches of cells, and of deliveries, can be joined without counting a value twice.
    """
    return df.groupBy(*dims).agg(F.hll_sketch_agg(key, precision).alias("sketch"))


def distinct_cube(cells: DataFrame, dims: list[str], out: str) -> DataFrame:
    """Distinct values on every level of ``dims``, all from the sketches of the cells.

    The relative error is about 0.8 / sqrt(2 ** precision), so 0.7% by default;
    small counts are exact.  No facts are read.
    """
    return (cells.cube(*dims).agg(F.grouping_id().cast("int").alias("gid"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(out))
            .select("gid", *dims, out))
