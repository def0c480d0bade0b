"""Deliveries of songs and of sales: stored results equal those over all data at once."""

from __future__ import annotations

import os

import pytest
from helpers import bag, rows_of
from pyspark.sql import functions as F

from starmart.operators import olap
from starmart.plans.late_songs import store_plays, stored_plays, take_in_songs
from starmart.plans.plays import fact_plays_all
from starmart.sources.parts import PartTable

LOG = "page string, ts long, userId string, level string, sessionId long, location string, userAgent string, song string, artist string, length double"
SONGS = "title string, artist_name string, duration double, song_id string, artist_id string"


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up plays: repeated rows, a song that never comes, and one without a title.
    plays = [("NextSong", 1000 * i, str(i % 5), "free", i, None, None, song, "X", 200.4)
             for i, song in enumerate(["A", "B", "C", "D", None] * 6)]
    songs = [("A", "X", 200.1, "A1", "X"), ("A", "X", 200.2, "A2", "X"), ("A", "X", 200.2, "A2", "X"),
             ("B", "X", 199.9, "B1", "X"), ("C", "X", 250.0, "C1", "X"), ("C", "X", 200.0, "C2", "X"), ("Z", "X", 200.0, "Z1", "X")]
    return spark.createDataFrame(plays * 2, LOG), spark.createDataFrame(songs, SONGS)


def test_songs_in_any_deliveries_give_the_fact_of_all_songs(spark, tables, tmp_dir):
    log, songs = tables
    for number, cut in enumerate([["A1", "B1"], ["A2", "Z1"], ["C1", "C2", "A1"], []]):
        path, first = f"{tmp_dir}/{number}", F.col("song_id").isin(cut)
        store_plays(spark, log, songs.where(first), path, "first", buckets=8)
        found = take_in_songs(spark, songs.where(~first), path, "second")
        assert bag(rows_of(found)) == bag(rows_of(fact_plays_all(log, songs)))
        before = sorted(os.walk(path))
        assert take_in_songs(spark, songs.where(~first), path, "second").count() == found.count() and sorted(os.walk(path)) == before


def test_a_delivery_leaves_the_buckets_of_other_songs(spark, tables, tmp_dir):
    log, songs = tables
    store_plays(spark, log, songs.where("title <> 'B'"), tmp_dir + "/p", "first", buckets=64)
    before = {d: sorted(f) for d, _, f in os.walk(tmp_dir + "/p/rows") if "part=" in d}
    take_in_songs(spark, songs.where("title = 'B'"), tmp_dir + "/p", "second")
    after = {d: sorted(f) for d, _, f in os.walk(tmp_dir + "/p/rows") if "part=" in d}
    assert before.items() <= after.items() and len(after) == len(before) + 1
    store_plays(spark, log.limit(0), songs, tmp_dir + "/none", "first")
    assert stored_plays(spark, tmp_dir + "/none").count() == take_in_songs(spark, songs, tmp_dir + "/none", "second").count() == 0


def test_stored_plays_get_their_ids_when_read(spark, tables, tmp_dir):
    log, songs = tables
    found = store_plays(spark, log, songs, tmp_dir + "/ids", "first", buckets=4)
    assert "play_id" not in PartTable(spark, tmp_dir + "/ids").read().columns
    assert found.columns == fact_plays_all(log, songs).columns and found.where("play_id IS NULL").count() == 0


def test_a_cube_grows_by_its_deliveries_once_each(spark, tmp_dir):
    sales = spark.range(500).select((F.col("id") % 3).alias("month"), F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("country"),
                                    F.col("id").cast("decimal(18,2)").alias("amount"), "id")
    cube = lambda rows: olap.cube(rows, ["month", "country"], "amount", "amount", "decimal(18,2)")
    table = PartTable(spark, tmp_dir + "/cube")
    for part in (0, 1, 1, 2, 0):
        olap.merge_levels(table, cube(sales.where(F.col("id") % 3 == part)), ["month", "country"], "amount", f"part {part}")
    columns = ["gid", "month", "country", "amount"]
    assert bag(rows_of(table.read().select(columns))) == bag(rows_of(cube(sales).select(columns)))


def test_distinct_counts_come_from_the_cells_within_their_error(spark):
    rows = spark.range(60000).select((F.col("id") % 4).alias("month"), (F.col("id") % 3).alias("country"), (F.col("id") * 7 % 20011).alias("who"))
    found = olap.distinct_cube(olap.distinct_cells(rows, ["month", "country"], "who"), ["month", "country"], "people").collect()
    exact = rows.cube("month", "country").agg(F.grouping_id().alias("gid"), F.countDistinct("who").alias("n")).collect()
    want = {(r["gid"], r["month"], r["country"]): r["n"] for r in exact}
    assert len(found) == len(want) == 20
    assert all(abs(r["people"] / want[r["gid"], r["month"], r["country"]] - 1) < 0.03 for r in found)
