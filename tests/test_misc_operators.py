"""Smaller operators: sorted storage, dated paths, epoch columns, text strip, small star."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import full_name, strip_text
from starmart.operators.layout import save_sorted
from starmart.plans.smallstar import big_spenders, customer_total


def test_save_sorted_orders_rows_in_each_file(spark, tmp_dir):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    save_sorted(df, f"{tmp_dir}/s", ["k"], partitions=4)
    back = spark.read.parquet(f"{tmp_dir}/s").withColumn("f", F.input_file_name())
    for f in [r.f for r in back.select("f").distinct().collect()]:
        ks = [r.k for r in spark.read.parquet(f).collect()]
        assert ks == sorted(ks)
    assert back.count() == 1000


def test_strip_and_full_name(spark):
    df = spark.createDataFrame([("  a b\t", "X", None)], "t string, f string, n string")
    r = df.select(strip_text("t").alias("s"), full_name("f", "f").alias("a"),
                  full_name("f", "n").alias("b")).collect()[0]
    assert (r.s, r.a, r.b) == ("a b", "X X", None)


def test_small_star_queries(spark):
    # A two-customer store chain with one purchase each.
    tx = spark.createDataFrame([(1, 1, Decimal("20.50")), (2, 1, Decimal("35.21"))],
                               "customer_id int, store_id int, spent decimal(5,2)")
    customers = spark.createDataFrame([(1, "Amanda", True), (2, "Toby", False)],
                                      "customer_id int, name string, rewards boolean")
    stores = spark.createDataFrame([(1, "CA"), (2, "WA")], "store_id int, state string")
    items = spark.createDataFrame([(1, "Rubber Soul"), (2, "Let It Be")], "customer_id int, item_name string")
    got = [tuple(r) for r in big_spenders(tx, customers, stores, items, 30).collect()]
    assert got == [("Toby", 1, "CA", "Let It Be", False)]
    assert [tuple(r) for r in customer_total(tx, 2).collect()] == [(2, Decimal("35.21"))]
    per_store = tx.groupBy("store_id").agg(F.sum("spent").alias("total")).collect()
    assert [(r.store_id, r.total) for r in per_store] == [(1, Decimal("55.71"))]
