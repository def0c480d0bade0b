"""Dense surrogate keys, last-write-wins reduction and bag reconciliation."""

from __future__ import annotations

import random

from starmart.operators.keys import dense_key, keyed_upsert, latest_per_key, next_key_start


def test_dense_key_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "d int, id int").repartition(5)
    keyed = dense_key(df, "k", ["d", "id"], start=1, partitions=7).collect()
    expected = {row: i + 1 for i, row in enumerate(sorted(rows))}
    assert {(r.d, r.id): r.k for r in keyed} == expected


def test_dense_key_continues_after_maximum(spark):
    first = dense_key(spark.createDataFrame([(3,), (1,)], "x int"), "k", ["x"], start=1)
    start = next_key_start(first, "k")
    more = dense_key(spark.createDataFrame([(9,), (5,)], "x int"), "k", ["x"], start=start)
    assert sorted((r.x, r.k) for r in more.collect()) == [(5, 3), (9, 4)]
    assert next_key_start(None, "k") == 1


def test_dense_key_of_empty_input(spark):
    out = dense_key(spark.createDataFrame([], "x int"), "k", ["x"])
    assert out.count() == 0 and out.columns == ["k", "x"]


def test_latest_per_key_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 20), rnd.randint(0, 5), rnd.choice("abc")) for _ in range(500)]
    df = spark.createDataFrame(rows, "key int, seq int, val string")
    got = {r.key: (r.seq, r.val) for r in latest_per_key(df, ["key"], ["seq"]).collect()}
    want = {}
    for k, s, v in rows:
        if k not in want or (s, v) > want[k]:
            want[k] = (s, v)
    assert got == want


def test_keyed_upsert_last_write_wins(spark):
    # A five-row music catalogue in insert order (seq).
    rows = [(1, 1970, "The Beatles", "Let it Be", "Liverpool"),
            (2, 1965, "The Beatles", "Rubber Soul", "Oxford"),
            (3, 1965, "The Who", "My Generation", "London"),
            (4, 1966, "The Monkees", "The Monkees", "Los Angeles"),
            (5, 1970, "The Carpenters", "Close To You", "San Diego")]
    schema = "seq int, year int, artist_name string, album_name string, city string"
    empty = spark.createDataFrame([], schema)
    table = keyed_upsert(empty, spark.createDataFrame(rows, schema), ["artist_name"], ["seq"])
    beatles = table.where("artist_name = 'The Beatles'").collect()
    assert [r.seq for r in beatles] == [2]
    by_year = keyed_upsert(empty, spark.createDataFrame(rows, schema), ["year"], ["seq"])
    assert [r.seq for r in by_year.where("year = 1965").collect()] == [3]
    by_year_album = keyed_upsert(empty, spark.createDataFrame(rows, schema), ["year", "album_name"], ["seq"])
    got = sorted(r.seq for r in by_year_album.where("year = 1965").collect())
    assert got == [2, 3]
    # Filtering a non-key column after the upsert does not revive overwritten rows.
    assert table.where("city = 'Liverpool'").count() == 0
