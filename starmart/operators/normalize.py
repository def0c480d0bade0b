"""Normal forms: flatten lists (1NF), split off parent tables (2NF), move transitively
dependent attributes to lookups (3NF), and join the pieces back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import dense_key


def to_1nf(df: DataFrame, keep: list[str], array_col: str, value_name: str,
           position_name: str = "position") -> DataFrame:
    """One row per list element, with its 1-based position; NULL or empty lists give none."""
    return df.select(*keep, F.posexplode(array_col).alias("__pos", value_name)) \
        .select(*keep, (F.col("__pos") + 1).cast("int").alias(position_name), value_name)


def to_2nf(flat: DataFrame, parent_key: list[str], parent_cols: list[str], child_cols: list[str],
           child_id: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split 1NF rows into a parent table and a child table with dense ids in ``order``."""
    parent = flat.select(*parent_key, *parent_cols).distinct()
    child = dense_key(flat.select(*parent_key, *child_cols), child_id, order, start=1)
    return parent, child.select(child_id, *parent_key, *child_cols)


def recompose(child: DataFrame, parent: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Join a child table back to its parent: the flat rows again."""
    return child.join(parent, key, "inner").select(*columns)


def to_3nf(df: DataFrame, id_col: str, dependent: list[str], key_name: str
           ) -> tuple[DataFrame, DataFrame]:
    """Move ``dependent`` columns to a lookup with dense keys.

    Keys number the distinct value combinations 1..K in order of the smallest
    ``id_col`` holding each.  Returns (lookup, rows with the key in place of
    the moved columns); the rewrite is a join on the moved values (NULL-safe).
    """
    firsts = df.groupBy(*dependent).agg(F.min(id_col).alias("__first"))
    lookup = dense_key(firsts, key_name, ["__first"], start=1).select(key_name, *dependent)
    cond = [df[c].eqNullSafe(lookup[c]) for c in dependent]
    rest = [c for c in df.columns if c not in dependent]
    rewritten = df.join(lookup, cond, "inner").select(*[df[c] for c in rest], lookup[key_name])
    return lookup, rewritten
