"""The play fact kept right when song records arrive after the plays.

The fact of all plays is stored in hash buckets of what a play is matched on:
title, artist and whole-second length.  A delivery of new song records so
concerns few buckets, and only those are read and written.  Each stored row
also tells whether it is the first one of its play, for a play has one row per
matching record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.plans.plays import FACT_B_SCHEMA, MATCH_COLUMNS, catalog_matches, plays_by_match, with_play_id
from starmart.sources.parts import PartTable, bucket

FILES_PER_BUCKET = 4


def numbered_matches(songs: DataFrame) -> DataFrame:
    """Catalog records with their ``match``: 1, 2, ... among those that match the same plays."""
    same = Window.partitionBy(*MATCH_COLUMNS).orderBy("song_id", "artist_id")
    return catalog_matches(songs).withColumn("match", F.row_number().over(same))


def store_plays(spark: SparkSession, log: DataFrame, songs: DataFrame, path: str, delivery: str, buckets: int = 64) -> DataFrame:
    """Store the fact of all plays in ``log``, matched to the first ``delivery`` of songs, and return it."""
    fact = plays_by_match(log).join(numbered_matches(songs), MATCH_COLUMNS, "left").fillna(0, ["match"])
    every = [f"{i} of {buckets}" for i in range(buckets)]
    PartTable(spark, path).replace(fact, bucket(buckets, *MATCH_COLUMNS), every, delivery, FILES_PER_BUCKET, ["start_time"])
    return stored_plays(spark, path)


def stored_plays(spark: SparkSession, path: str) -> DataFrame:
    stored = PartTable(spark, path).read()
    return with_play_id(stored) if stored is not None else spark.createDataFrame([], FACT_B_SCHEMA)


def take_in_songs(spark: SparkSession, songs: DataFrame, path: str, delivery: str) -> DataFrame:
    """Correct the stored fact by a new ``delivery`` of song records, and return it.

    A play without a match that now has one gets a row per matching record in place
    of its own; a play with matches gains a row per new one.  A delivery that was
    taken in before changes nothing.
    """
    table = PartTable(spark, path)
    last = table.commit()
    if delivery in last.taken or not last.places:
        return stored_plays(spark, path)
    buckets = int(next(iter(last.places)).split(" of ")[1])
    new, part = numbered_matches(songs), bucket(buckets, *MATCH_COLUMNS)
    # Buckets of songs that nobody played need no change; there is at most one row per bucket.
    delivered = [r["part"] for r in new.select(part.alias("part")).distinct().collect()]
    stored = table.read(delivered)
    if stored is None:
        table.replace(new, part, [], delivery)
        return stored_plays(spark, path)
    one_per_play = stored.where("match <= 1").drop("song_id", "artist_id").withColumnRenamed("match", "before")
    found = (one_per_play.join(new, MATCH_COLUMNS).withColumn("match", F.col("match") + F.col("before")).drop("before"))
    touched = [r["part"] for r in one_per_play.select(*MATCH_COLUMNS).join(new.select(*MATCH_COLUMNS), MATCH_COLUMNS, "left_semi")
               .select(part.alias("part")).distinct().collect()]
    kept = table.read(touched)
    if kept is not None:
        still_open = kept.where("match = 0").join(new.select(*MATCH_COLUMNS), MATCH_COLUMNS, "left_anti")
        found = kept.where("match > 0").unionByName(still_open).unionByName(found)
    table.replace(found, part, touched, delivery, FILES_PER_BUCKET, ["start_time"])
    return stored_plays(spark, path)
