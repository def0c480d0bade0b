"""Nearest texts by edit distance, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(distance: int) -> tuple[Column, Column]:
    """Where piece number ``piece`` of a text of length ``size`` starts and stops."""
    return F.expr(f"piece * size div {distance + 1}"), F.expr(f"(piece + 1) * size div {distance + 1}")


def _key(part: Column) -> Column:
    # Texts that meet by equal hashes of different pieces are told apart by their edits.
    return F.xxhash64("size", "piece", part).alias("key")


def possible_pieces(asked: DataFrame, text: str, distance: int) -> DataFrame:
    """For each distinct ``text`` the ``key`` of every piece by which a text within ``distance`` edits may be found.

    A piece moved by more places than there are pieces before it, or after it
    beyond the difference in length, leaves so few edits for the other side that
    another piece there is whole too.  Such moves are left out.
    """
    start, stop = _piece(distance)
    lengths = F.sequence(F.greatest(F.length(text) - distance, F.lit(0)), F.length(text) + distance)
    longer, after = F.length(text) - F.col("size"), F.lit(distance) - F.col("piece")
    least, most = F.greatest(-F.col("piece"), longer - after), F.least(F.col("piece"), longer + after)
    moved = F.col("move") + start
    return (asked.select(text).where(F.col(text).isNotNull()).distinct()
            .select(text, F.explode(lengths).alias("size"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("piece"))
            .where(least <= most).select("*", F.explode(F.sequence(least, most)).alias("move"))
            .where((moved >= 0) & (moved + stop - start <= F.length(text)))
            .select(text, _key(F.substring(text, moved + 1, stop - start))))


def nearest_text(asked: DataFrame, known: DataFrame, text: str, distance: int = 2) -> DataFrame:
    """For each distinct ``text`` of ``asked`` the ``nearest`` one of ``known`` within ``distance`` edits, and its ``edits``.

    Each known text is cut into one piece more than edits are allowed, so that one
    piece at least stays whole in every text within that distance, moved by no
    more places than there are edits.  Only texts that share such a piece are
    compared.  Of equally near texts the first in order counts; texts without a near
    one, and NULL, have no row.
    """
    start, stop = _piece(distance)
    indexed = (known.select(F.col(text).alias("nearest")).where("nearest is not null").distinct()
               .select("nearest", F.length("nearest").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("piece"))
               .select("nearest", _key(F.substring("nearest", start + 1, stop - start))))
    edits = F.levenshtein(text, "nearest", distance)
    found = possible_pieces(asked, text, distance).join(indexed, "key").select(text, "nearest", edits.alias("edits")).where("edits >= 0")
    best = found.groupBy(text).agg(F.min(F.struct("edits", "nearest")).alias("best"))
    return best.select(text, "best.nearest", "best.edits")
