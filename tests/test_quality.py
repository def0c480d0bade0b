"""Quality reports: counts, NULLs, orphans, limits, schemas, reconciliation, star build."""

from __future__ import annotations

from decimal import Decimal

import pytest

from helpers import same_bag
from starmart.plans import rental_quality
from starmart.plans.rental import RentalExport, build_star


@pytest.mark.parametrize("run,sql", [
    (rental_quality.run_row_counts, rental_quality.ROW_COUNTS_SQL),
    (rental_quality.run_rental_foreign_keys, rental_quality.RENTAL_FOREIGN_KEYS_SQL),
    (rental_quality.run_star_3nf_reconcile, rental_quality.STAR_3NF_RECONCILE_SQL),
], ids=["row_counts", "foreign_keys", "reconcile"])
def test_matches_reference_sql(spark, sf01, duck, run, sql):
    same_bag(run(spark, sf01), duck, sql)


def test_null_counts_brute_force(spark, sf01):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls)
           for r in rental_quality.run_null_counts(spark, sf01).collect()}
    for name in ("payment", "address", "film"):
        pdf = spark.read.parquet(f"{sf01}/{name}.parquet").toPandas()
        for c in pdf.columns:
            assert got[(name, c)] == (len(pdf), int(pdf[c].isna().sum()))


def test_column_limits_over_star(spark, sf01, duck):
    got = {(r.table_name, r.column_name): r.violations
           for r in rental_quality.run_column_limits(spark, sf01).collect()}
    assert len(got) == 23
    want = duck.sql("SELECT count(*) FILTER (WHERE length(a.district) > 20) FROM renter c "
                    "JOIN address a ON c.address_id = a.address_id").fetchall()[0][0]
    assert got[("dim_customer", "district")] == want


def test_schema_check_flags_drift(spark, sf01, tmp_dir):
    star, report = rental_quality.build_rental_star(spark, sf01, tmp_dir)
    assert all(r.orphans == 0 for r in report.collect())
    ok = rental_quality.schema_check(spark, star)
    assert ok.where("NOT matches").count() == 0
    expected = [e for e in rental_quality.STAR_SCHEMA if e[1] != "week"] + [("dim_date", "WEEK", "int"),
                                                                             ("dim_x", "a", "int")]
    bad = {(r.table_name, r.column_name): (r.expected_type, r.actual_type, r.matches)
           for r in rental_quality.schema_check(spark, star, expected).where("NOT matches").collect()}
    assert bad == {("dim_date", "WEEK"): ("int", "smallint", False), ("dim_x", "a"): ("int", None, False)}


def test_star_build_twice_and_snapshot(spark, sf01, tmp_dir):
    star, _ = rental_quality.build_rental_star(spark, sf01, tmp_dir + "/star", as_of="2025-01-01")
    n = star.fact.count()
    star2, _ = rental_quality.build_rental_star(spark, sf01, tmp_dir + "/star", as_of="2025-01-01")
    assert star2.fact.count() == n
    snap = rental_quality.warehouse_snapshot(spark, star2, tmp_dir + "/snap", tmp_dir + "/restored")
    rows = {r.table_name: r for r in snap.collect()}
    assert set(rows) == {"dim_date", "dim_customer", "dim_movie", "dim_store", "fact_sales"}
    assert all(r.identical and r.exported == r.restored for r in rows.values())
    assert rows["fact_sales"].exported == n


def test_reconcile_star_equals_3nf(spark, sf01):
    src = RentalExport.load(spark, sf01)
    assert rental_quality.star_3nf_reconcile(src, build_star(src)).count() == 0
