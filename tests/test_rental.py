"""Rental star, revenue questions and OLAP operators against reference SQL and known results."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from helpers import rows_of, same_bag, schema_of
from starmart.operators import olap
from starmart.plans import rental, rental_olap
from starmart.plans.rental import RentalExport, build_star

CASES = [
    (rental.run_dim_date, rental.DIM_DATE_SQL),
    (rental.run_dim_customer, rental.DIM_CUSTOMER_SQL),
    (rental.run_dim_movie, rental.DIM_MOVIE_SQL),
    (rental.run_dim_store, rental.DIM_STORE_SQL),
    (rental.run_fact_sales_natural, rental.FACT_SALES_NATURAL_SQL),
    (rental.run_surrogate_keys, rental.SURROGATE_KEYS_SQL),
    (rental.run_revenue_star, rental.REVENUE_BY_TITLE_MONTH_CITY_SQL),
    (rental.run_revenue_3nf, rental.REVENUE_BY_TITLE_MONTH_CITY_SQL),
    (rental.run_top_titles, rental.TOP_TITLES_SQL),
    (rental.run_top_cities, rental.TOP_CITIES_SQL),
    (rental.run_revenue_by_month, rental.REVENUE_BY_MONTH_SQL),
    (rental.run_payment_time_span, rental.PAYMENT_TIME_SPAN_SQL),
    (rental.run_top_districts, rental.TOP_DISTRICTS_SQL),
    (rental.run_customer_spend, rental.CUSTOMER_SPEND_SQL),
    (rental.run_payment_denormalized, rental.PAYMENT_DENORMALIZED_SQL),
    (rental_olap.run_olap_base, rental_olap.OLAP_BASE_SQL),
    (rental_olap.run_olap_slice, rental_olap.OLAP_SLICE_SQL),
    (rental_olap.run_olap_roll_up, rental_olap.OLAP_ROLL_UP_SQL),
    (rental_olap.run_olap_drill_down, rental_olap.OLAP_DRILL_DOWN_SQL),
    (rental_olap.run_olap_marginals, rental_olap.OLAP_MARGINALS_SQL),
    (rental_olap.run_olap_grouping_sets, rental_olap.OLAP_GROUPING_SETS_SQL),
    (rental_olap.run_olap_cube, rental_olap.OLAP_CUBE_SQL),
    (rental_olap.run_olap_union_levels, rental_olap.OLAP_UNION_LEVELS_SQL),
    (rental_olap.run_olap_materialize, rental_olap.OLAP_CUBE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, duck, run, sql):
    same_bag(run(spark, sf01), duck, sql)


def test_fact_sales_keys_unique_and_rows_match(spark, sf01, duck):
    fact = rental.run_fact_sales(spark, sf01)
    assert fact.select("sales_key").distinct().count() == fact.count()
    same_bag(fact.drop("sales_key"), duck, """
        SELECT CAST(year(p.payment_date) * 10000 + month(p.payment_date) * 100 + day(p.payment_date) AS INT),
               p.customer_id, i.film_id, i.store_id, CAST(p.amount AS DECIMAL(18,2))
        FROM payment p JOIN rental r ON p.rental_id = r.rental_id
        JOIN inventory i ON r.inventory_id = i.inventory_id""")


def test_star_schema_types(spark, sf01):
    star = build_star(RentalExport.load(spark, sf01), as_of="2024-01-02")
    assert schema_of(star.fact) == [("sales_key", "bigint"), ("date_key", "int"),
                                    ("customer_key", "bigint"), ("movie_key", "bigint"),
                                    ("store_key", "bigint"), ("sales_amount", "decimal(18,2)")]
    stamps = star.dim_customer.select("start_date", "end_date").distinct().collect()
    assert stamps == [(datetime.date(2024, 1, 2), datetime.date(2024, 1, 2))]


def _cube_input(spark):
    # Ten month-by-country revenue cells whose margins and total are known.
    cells = [(1, "Australia", "2364.19"), (1, "Canada", "2460.24"), (2, "Australia", "4895.10"),
             (2, "Canada", "4736.78"), (3, "Australia", "12060.33"), (3, "Canada", "11826.23"),
             (4, "Australia", "14136.07"), (4, "Canada", "14423.39"), (5, "Australia", "271.08"),
             (5, "Canada", "243.10")]
    return spark.createDataFrame([(m, c, Decimal(v)) for m, c, v in cells],
                                 "month smallint, country string, sales_amount decimal(18,2)")


def test_cube_known_margins(spark):
    cube = olap.cube(_cube_input(spark), ["month", "country"], "sales_amount", cast="decimal(18,2)")
    got = {(r.gid, r.month, r.country): r.revenue for r in cube.collect()}
    assert len(got) == 18
    assert got[(3, None, None)] == Decimal("67416.51")
    assert got[(2, None, "Australia")] == Decimal("33726.77")
    assert got[(2, None, "Canada")] == Decimal("33689.74")
    assert got[(1, 4, None)] == Decimal("28559.46")
    assert got[(1, 5, None)] == Decimal("514.18")


def test_cube_equals_grouping_sets_and_union(spark):
    df = _cube_input(spark)
    dims = ["month", "country"]
    cube = olap.cube(df, dims, "sales_amount", cast="decimal(18,2)")
    gsets = olap.grouping_sets(df, dims, [[], ["month"], ["country"], dims], "sales_amount",
                               cast="decimal(18,2)")
    union = olap.union_levels(df, dims, [[], ["month"], ["country"], dims], "sales_amount",
                              cast="decimal(18,2)")
    assert sorted(rows_of(cube), key=str) == sorted(rows_of(gsets), key=str)
    assert sorted(rows_of(cube.drop("gid")), key=str) == sorted(rows_of(union), key=str)


def test_cube_of_empty_fact_has_no_rows(spark):
    empty = _cube_input(spark).limit(0)
    assert olap.cube(empty, ["month", "country"], "sales_amount").count() == 0
    assert olap.union_levels(empty, ["month", "country"], [[], ["month"]], "sales_amount").count() == 0


def test_top_k_breaks_ties_by_keys_with_null_last(spark):
    df = spark.createDataFrame([("b", 5), (None, 5), ("a", 5), ("c", 1)], "k string, v int")
    got = [r.k for r in olap.top_k(df, ["k"], "v", 3).collect()]
    assert got == ["a", "b", None]


def test_slice_and_dice(spark):
    df = spark.createDataFrame([("PG", "X", 1, 2.0), ("R", "X", 1, 3.0), ("PG", "Y", 15, 4.0)],
                               "rating string, city string, day int, amt double")
    assert olap.slice_(df, "rating", "PG").count() == 2
    assert olap.dice(df, {"rating": ["PG"], "city": ["Y"], "day": [15]}).count() == 1


def test_olap_materialize_reads_one_level(spark, sf01, tmp_dir):
    star = build_star(RentalExport.load(spark, sf01))
    full = rental_olap.olap_materialize(spark, star, tmp_dir)
    one = rental_olap.olap_materialize(spark, star, tmp_dir + "-b", level=1)
    assert sorted(rows_of(one), key=str) == sorted(rows_of(full.where("gid = 1")), key=str)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(gid" in plan


def test_dice_with_given_cities(spark, sf01, duck):
    star = build_star(RentalExport.load(spark, sf01))
    cities = [r[0] for r in duck.sql("SELECT DISTINCT city FROM address ORDER BY city LIMIT 40").fetchall()]
    got = rental_olap.olap_dice(star, ["PG-13", "PG"], cities, [1, 15, 30])
    sql = rental_olap._top_sql("city", "WHERE m.rating IN ('PG-13', 'PG') AND d.day IN (1, 15, 30) AND c.city IN ("
                               + ", ".join("'" + c.replace("'", "''") + "'" for c in cities) + ")")
    same_bag(got, duck, sql)


def test_payment_of_null_rental_is_dropped(spark):
    pay = spark.createDataFrame(
        [(1, 10, None, Decimal("1.00"), datetime.datetime(2025, 1, 1)),
         (2, 10, 5, Decimal("-2.00"), datetime.datetime(2025, 1, 1)),
         (3, 10, 99, Decimal("3.00"), datetime.datetime(2025, 1, 1))],
        "payment_id bigint, customer_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz")
    ren = spark.createDataFrame([(5, 7, 11)], "rental_id bigint, inventory_id bigint, customer_id bigint")
    inv = spark.createDataFrame([(7, 100, 1)], "inventory_id bigint, film_id bigint, store_id bigint")
    fact = rental.fact_sales(pay, ren, inv)
    assert [(r.customer_key, r.sales_amount) for r in fact.collect()] == [(10, Decimal("-2.00"))]
    nat = rental.fact_sales_natural(pay, ren, inv)
    assert [r.customer_key for r in nat.collect()] == [11]


def test_dim_date_parts(spark):
    pay = spark.createDataFrame([(datetime.datetime(2017, 2, 15, 10, 0),),
                                 (datetime.datetime(2017, 2, 18, 23, 59),),
                                 (datetime.datetime(2017, 2, 18, 1, 0),)], "payment_date timestamp_ntz")
    rows = {r.date_key: r for r in rental.dim_date(pay).collect()}
    assert set(rows) == {20170215, 20170218}
    assert rows[20170215].is_weekend is False and rows[20170218].is_weekend is True
    assert (rows[20170215].quarter, rows[20170215].week) == (1, 7)


def test_revenue_questions_sorted(spark, sf01):
    got = rental.run_revenue_star(spark, sf01).limit(50).collect()
    keys = [(r.title, r.month, r.city) for r in got]
    assert keys == sorted(keys)
