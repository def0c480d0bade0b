"""Storage in the order of several columns, comparison by ranges, and nearest texts, each against a plain version."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from helpers import bag, rows_of
from pyspark.sql import functions as F

from starmart.operators.layout import save_clustered
from starmart.operators.similar import nearest_text, possible_pieces


def test_a_filter_on_any_column_skips_most_files(spark, tmp_dir):
    rows = spark.range(40000).select(
        F.expr("date_add(DATE '1995-01-01', int(id * 7919 % 2500))").alias("day"),
        F.when(F.col("id") % 50 > 0, F.pow(F.col("id") * 104729 % 1000, 2).cast("long")).alias("supplier"),
        (F.col("id") * 15485863 % 3001).cast("double").alias("customer"), "id")
    save_clustered(rows, tmp_dir + "/c", ["day", "supplier", "customer"], partitions=64)
    assert bag(rows_of(spark.read.parquet(tmp_dir + "/c"))) == bag(rows_of(rows))
    files = [pq.read_metadata(os.path.join(tmp_dir, "c", f)).row_group(0) for f in os.listdir(tmp_dir + "/c") if f.endswith(".parquet")]
    assert len(files) > 50
    for number, value in enumerate([rows.first()["day"], 250_000, 1500.0]):
        limits = [f.column(number).statistics for f in files]
        assert sum(s.has_min_max and s.min <= value <= s.max for s in limits) <= len(files) * 0.4


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_the_nearest_text_is_that_of_all_pairs(spark, distance):
    draw = random.Random(distance)
    word = lambda: "".join(draw.choice("abé ") for _ in range(draw.randint(0, 9)))
    asked, known = ([(word(),) for _ in range(120)] + [(None,)] for _ in range(2))
    a, b = spark.createDataFrame(asked, "title string"), spark.createDataFrame(known, "title string")
    edits = F.levenshtein("title", "nearest")
    want = (a.distinct().crossJoin(b.withColumnRenamed("title", "nearest")).withColumn("edits", edits).where(F.col("edits") <= distance)
            .groupBy("title").agg(F.min(F.struct("edits", "nearest")).alias("best")).select("title", "best.nearest", "best.edits"))
    assert bag(rows_of(nearest_text(a, b, "title", distance))) == bag(rows_of(want))


def test_a_text_is_looked_up_by_few_of_its_pieces(spark):
    asked = spark.createDataFrame([("abcdefghijklmnopqrstuvwxyz0123",)] * 2 + [(None,)], "title string")
    assert possible_pieces(asked, "title", 2).count() == 19
