"""Level periods, weekly charts, catalog gaps and the rental lifecycle."""

from __future__ import annotations

from helpers import bag, rows_of, same_bag
from pyspark.sql import functions as F

from starmart.plans import listening, rental_lifecycle

LOG = "userId string, ts long, sessionId long, itemInSession int, level string, firstName string, lastName string, gender string"


def test_level_history(spark, sf01, duck):
    same_bag(listening.run_user_level_history(spark, sf01), duck, listening.USER_LEVEL_HISTORY_SQL)


def test_free_paid_free_gives_three_periods(spark):
    hour = listening.HOUR_MS
    # Made-up events: repeats, a change within one hour, one level over several hours, no user.
    rows = [("7", 0, "free"), ("7", 0, "free"), ("7", 9 * hour, "free"), ("7", 9 * hour + 1, "paid"),
            ("7", 30 * hour, "paid"), ("7", 31 * hour, "free"), ("", 5, "free"), (None, 6, "paid")]
    log = spark.createDataFrame([(u, t, 1, 0, level, "A", None, "F") for u, t, level in rows], LOG)
    found = sorted((r.period, r.level, r.last_event.day) for r in listening.user_level_history(log).collect())
    assert found == [(1, "free", 1), (2, "paid", 2), (3, "free", 2)]


def test_weekly_chart(spark, sf01, duck):
    same_bag(listening.run_weekly_song_chart(spark, sf01), duck, listening.WEEKLY_SONG_CHART_SQL)


def test_catalog_gaps(spark, sf01, duck):
    same_bag(listening.run_catalog_gaps(spark, sf01), duck, listening.CATALOG_GAPS_SQL)


def test_rental_lifecycle_and_its_rerun(spark, sf01, duck, tmp_dir):
    first = rows_of(rental_lifecycle.run_rental_lifecycle(spark, sf01, f"{tmp_dir}/fact"))
    again = rental_lifecycle.run_rental_lifecycle(spark, sf01, f"{tmp_dir}/fact")
    assert sorted(map(str, first)) == sorted(map(str, rows_of(again)))
    same_bag(again, duck, rental_lifecycle.RENTAL_LIFECYCLE_SQL)


def test_a_late_return_updates_only_its_bucket(spark, tmp_dir):
    import os
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(f"{tmp_dir}/f/rows") for f in names if f.endswith(".parquet")}
    fact = spark.range(300).select(F.col("id").alias("rental_id"), F.lit(None).cast("int").alias("return_date_key"))
    rental_lifecycle.refresh_lifecycle(fact, tmp_dir + "/f")
    before = files()
    assert bag(rows_of(rental_lifecycle.refresh_lifecycle(fact.orderBy(F.desc("rental_id")), tmp_dir + "/f"))) == bag(rows_of(fact))
    assert files() == before
    late = fact.withColumn("return_date_key", F.when(F.col("rental_id") == 7, 20260101)).where("rental_id <> 8")
    assert bag(rows_of(rental_lifecycle.refresh_lifecycle(late, tmp_dir + "/f"))) == bag(rows_of(late))
    assert before < files() and len(files()) <= len(before) + 2
