"""Tables with replaceable parts: what a change touches, what a reader sees, and what stays on storage."""

from __future__ import annotations

import os

import pytest
from helpers import bag, rows_of
from pyspark.sql import functions as F

from starmart.operators.keys import latest_per_key, upsert_in_place
from starmart.sources.parts import PartTable

SCHEMA = "id long, seq long, name string"


def files(path: str) -> dict[str, float]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(f"{path}/rows") for f in names if f.endswith(".parquet")}


def test_upserts_touch_only_the_buckets_of_their_keys(spark, tmp_dir):
    table = PartTable(spark, f"{tmp_dir}/people")
    assert table.read() is None and table.commit().version == 0
    upsert_in_place(table, spark.createDataFrame([(i, 1, f"n{i}") for i in range(200)], SCHEMA), ["id"], ["seq"], buckets=16)
    before = files(table.path)
    late_and_new = spark.createDataFrame([(7, 0, "late"), (7, 2, "new"), (1000, 1, "first")], SCHEMA)
    upsert_in_place(table, late_and_new, ["id"], ["seq"], buckets=16)
    after = files(table.path)
    assert before.items() <= after.items() and 1 <= len(after) - len(before) <= 2
    want = {i: f"n{i}" for i in range(200)} | {7: "new", 1000: "first"}
    assert {r["id"]: r["name"] for r in table.read().collect()} == want
    upsert_in_place(table, late_and_new, ["id"], ["seq"], buckets=16)
    assert {r["id"]: r["name"] for r in table.read().collect()} == want
    with pytest.raises(ValueError, match="of 16"):
        upsert_in_place(table, late_and_new, ["id"], ["seq"], buckets=8)


def test_storage_stays_within_two_copies(spark, tmp_dir):
    table, rows = PartTable(spark, f"{tmp_dir}/busy"), None
    for turn in range(6):
        new = spark.createDataFrame([(i, turn * (i % 3), f"{turn}") for i in range(60)], SCHEMA)
        upsert_in_place(table, new, ["id"], ["seq"], buckets=4)
        rows = new if rows is None else rows.union(new)
        assert len(files(table.path)) <= 8
    assert bag(rows_of(table.read().select("id", "seq", "name"))) == bag(rows_of(latest_per_key(rows, ["id"], ["seq"])))
    assert len(os.listdir(f"{table.path}/commits")) <= 4


def test_a_failed_change_leaves_the_table_as_it_was(spark, tmp_dir):
    table = PartTable(spark, f"{tmp_dir}/kept")
    part = F.col("id").cast("string")
    table.replace(spark.range(3), part, ["0", "1", "2"], taken="first")
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        table.replace(broken, part, ["0", "1", "2"], taken="second")
    assert sorted(r["id"] for r in table.read().collect()) == [0, 1, 2] and table.commit().taken == ["first"]
    assert [r["id"] for r in table.read(["1", "9"]).collect()] == [1]
