"""Physical plans: no Python UDFs or cartesian products, co-located bucketed joins,
pushed-down filters and pruned columns."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starmart.plans import plays, rental, rental_olap, ssb


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", [rental.run_revenue_star, rental.run_revenue_3nf,
                                 rental_olap.run_olap_cube, rental_olap.run_olap_base,
                                 plays.run_fact_plays_all, plays.run_dim_user_latest])
def test_no_python_or_cartesian(spark, sf01, run):
    plan = _plan(run(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf01):
    df = plays.run_play_dated_load(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(src_file), EqualTo(src_file,log_data/2025/11/2025-11-15-events.json)]" in plan
    spread = plays.run_session_key_spread(spark, sf01)
    assert "ReadSchema: struct<userId:string,page:string>" in _plan(spread) or \
        "ReadSchema: struct<page:string,userId:string>" in _plan(spread)


def test_bucketed_join_moves_no_rows(spark, tmp_dir):
    lo = spark.range(0, 4000).select(
        (F.col("id") % 97).alias("lo_partkey"), F.lit("2024-01-01").cast("date").alias("lo_orderdate"),
        F.col("id").alias("lo_extendedprice"), F.lit(2).alias("lo_discount"))
    part = spark.range(0, 97).select(F.col("id").alias("p_partkey"), F.lit("x").alias("p_name"))
    tuned = ssb.tuned_layout(spark, {"lineorder": lo, "part": part}, "test_tuned_layout", tmp_dir, buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        q = ssb.ssb_same_dist(tuned["lineorder"], tuned["part"])
        plan = q._jdf.queryExecution().executedPlan().toString()
        join_part = plan[plan.index("SortMergeJoin"):]
        assert "Exchange" not in join_part
        assert q.collect()[0].revenue == sum(range(4000)) * 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ssb_layouts_agree(spark, tmp_dir):
    lo = spark.createDataFrame(
        [(1, 1, 10, 5, 7, "1997-12-03", 10.0, 1000, 2, 980), (1, 2, 11, 6, 8, "1997-12-05", 30.0, 500, 1, 495),
         (2, 1, 10, 5, 8, "1998-01-01", 5.0, 700, 3, 679)],
        "lo_orderkey bigint, lo_linenumber int, lo_custkey bigint, lo_partkey bigint, lo_suppkey bigint, "
        "lo_orderdate string, lo_quantity double, lo_extendedprice bigint, lo_discount int, lo_revenue bigint"
    ).withColumn("lo_orderdate", F.col("lo_orderdate").cast("date"))
    part = spark.createDataFrame([(5, "p", "PROMO", "B1", 1), (6, "q", "SMALL", "B2", 2)],
                                 ssb.SSB_SCHEMAS["part"])
    sup = spark.createDataFrame([(7, "s", "CITY_1", "N", "AMERICA"), (8, "t", "CITY_3", "M", "ASIA")],
                                ssb.SSB_SCHEMAS["supplier"])
    cus = spark.createDataFrame([(10, "c", "CITY_3", "N", "AMERICA", "X"), (11, "d", "CITY_2", "N", "ASIA", "Y")],
                                ssb.SSB_SCHEMAS["customer"])
    dw = lo.select(F.col("lo_orderdate").alias("d_datekey")).distinct().select(
        "d_datekey", F.year("d_datekey").alias("d_year"),
        (F.year("d_datekey") * 100 + F.month("d_datekey")).alias("d_yearmonthnum"),
        F.concat(F.date_format("d_datekey", "MMM"), F.year("d_datekey").cast("string")).alias("d_yearmonth"))
    tables = {"lineorder": lo, "part": part, "supplier": sup, "customer": cus, "dwdate": dw}
    d = ssb.default_layout(spark, tables, "test_default", tmp_dir)
    t = ssb.tuned_layout(spark, tables, "test_tuned", tmp_dir, buckets=2)
    for x in (d, t):
        assert x["lineorder"].count() == 3
    assert ssb.ssb_one_dim(d["lineorder"], d["dwdate"]).collect()[0].revenue == 2000
    assert ssb.ssb_one_dim(t["lineorder"], t["dwdate"]).collect()[0].revenue == 2000
    drill = [tuple(r) for r in ssb.ssb_drill(t["lineorder"], t["customer"], t["supplier"], t["dwdate"]).collect()]
    assert drill == [("CITY_3", "CITY_1", 1997, 980)]
    two = [tuple(r) for r in ssb.ssb_two_dim(d["lineorder"], d["part"], d["supplier"]).collect()]
    assert two == [(1997, "B1", 980)]


def test_comma_join_sql_equals_dataframe_forms(spark, sf01):
    from helpers import bag, rows_of
    li = spark.read.parquet(f"{sf01}/lineitem.parquet")
    od = spark.read.parquet(f"{sf01}/orders.parquet")
    lo = li.join(od, F.col("l_orderkey") == F.col("o_orderkey")).select(
        F.col("l_partkey").alias("lo_partkey"), F.col("l_suppkey").alias("lo_suppkey"),
        F.col("o_custkey").alias("lo_custkey"), F.to_date("o_orderdate").alias("lo_orderdate"),
        F.col("l_quantity").alias("lo_quantity"),
        F.round(F.col("l_extendedprice") * 100).cast("long").alias("lo_extendedprice"),
        F.round(F.col("l_discount") * 100).cast("int").alias("lo_discount")) \
        .withColumn("lo_revenue", F.expr("lo_extendedprice * (100 - lo_discount) div 100"))
    part = spark.read.parquet(f"{sf01}/part.parquet").select(
        "p_partkey", F.col("p_type").alias("p_category"), F.col("p_brand").alias("p_brand1"))
    sup = spark.read.parquet(f"{sf01}/supplier.parquet").select(
        "s_suppkey", F.concat(F.lit("CITY_"), (F.col("s_nationkey") % 5).cast("string")).alias("s_city"),
        F.when(F.col("s_nationkey") < 5, "AMERICA").otherwise("ASIA").alias("s_region"))
    cus = spark.read.parquet(f"{sf01}/customer.parquet").select(
        "c_custkey", F.concat(F.lit("CITY_"), (F.col("c_nationkey") % 5).cast("string")).alias("c_city"))
    dw = lo.select(F.col("lo_orderdate").alias("d_datekey")).distinct().select(
        "d_datekey", F.year("d_datekey").alias("d_year"),
        F.concat(F.date_format("d_datekey", "MMM"), F.year("d_datekey").cast("string")).alias("d_yearmonth"))
    for df in (ssb.ssb_one_dim(lo, dw), ssb.ssb_two_dim(lo, part, sup), ssb.ssb_drill(lo, cus, sup, dw)):
        assert "CartesianProduct" not in _plan(df)
    q = spark.sql("SELECT p_brand1 AS brand, count(*) AS n FROM {lo}, {part} WHERE p_partkey = lo_partkey GROUP BY ALL", lo=lo, part=part)
    assert "CartesianProduct" not in _plan(q)
    joined = lo.join(part, F.col("lo_partkey") == F.col("p_partkey")).groupBy(F.col("p_brand1").alias("brand")).agg(F.count("*").alias("n"))
    assert bag(rows_of(q)) == bag(rows_of(joined))


def test_queries_do_not_depend_on_session_time_zone(spark, sf01, duck):
    from helpers import same_bag
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for run, sql in [(plays.run_stage_play_log, plays.STAGE_PLAY_LOG_SQL),
                         (plays.run_fact_plays_all, plays.FACT_PLAYS_ALL_SQL),
                         (plays.run_dim_time, plays.DIM_TIME_SQL),
                         (rental.run_dim_date, rental.DIM_DATE_SQL)]:
            same_bag(run(spark, sf01), duck, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_date_filters_reach_the_stored_fact(spark, tmp_dir):
    tables = {name: spark.createDataFrame([], schema) for name, schema in ssb.SSB_SCHEMAS.items()}
    tables["lineorder"].write.parquet(f"{tmp_dir}/lineorder")
    fact = spark.read.parquet(f"{tmp_dir}/lineorder")
    for df in (ssb.ssb_one_dim(fact, tables["dwdate"]),
               ssb.ssb_drill(fact, tables["customer"], tables["supplier"], tables["dwdate"])):
        assert re.search(r"lo_orderdate#\d+ >= 1997-\d\d-01", _plan(df))


def test_building_a_query_starts_no_job(spark, sf01):
    star = rental.RentalExport.load(spark, sf01)
    log, songs = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("play_log", "song_catalog"))
    spark.sparkContext.setJobGroup("building", "plans only")
    rental.revenue_star(rental.build_star(star))
    plays.fact_plays_all(log, songs)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext._jsc.clearJobGroup()
