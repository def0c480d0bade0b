"""Normal forms: 1NF rows, 2NF parent and child with dense ids, 3NF lookups, recomposition."""

from __future__ import annotations

import pytest

from helpers import rows_of, same_bag
from starmart.operators.normalize import recompose, to_1nf, to_2nf, to_3nf
from starmart.plans import modeling


@pytest.mark.parametrize("run,sql", [
    (modeling.run_film_features_1nf, modeling.FILM_FEATURES_1NF_SQL),
    (modeling.run_film_features_2nf, modeling.FILM_FEATURES_2NF_SQL),
    (modeling.run_film_features_recompose, modeling.FILM_FEATURES_1NF_SQL),
    (modeling.run_address_city_3nf, modeling.ADDRESS_CITY_3NF_SQL),
], ids=["1nf", "2nf", "recompose", "3nf"])
def test_matches_reference_sql(spark, sf01, duck, run, sql):
    same_bag(run(spark, sf01), duck, sql)


def test_record_store_normal_forms(spark):
    # A small record-store sales table: transactions with album lists.
    rows = [(1, "Amanda", "Sam", 2000, ["Rubber Soul", "Let it Be"], 40),
            (2, "Toby", "Sam", 2000, ["My Generation"], 19),
            (3, "Max", "Bob", 2018, ["Meet the Beatles", "Help!"], 45)]
    df = spark.createDataFrame(rows, "transaction_id int, customer_name string, cashier_name string, "
                                     "year int, albums_purchased array<string>, amount int")
    flat = to_1nf(df, ["transaction_id", "customer_name", "cashier_name", "year"], "albums_purchased",
                  "album_name")
    assert flat.count() == 5
    parent, child = to_2nf(flat, ["transaction_id"], ["customer_name", "cashier_name", "year"],
                           ["position", "album_name"], "album_id", ["transaction_id", "position"])
    assert [(r.album_id, r.album_name) for r in child.orderBy("album_id").collect()] == [
        (1, "Rubber Soul"), (2, "Let it Be"), (3, "My Generation"), (4, "Meet the Beatles"), (5, "Help!")]
    back = recompose(child, parent, ["transaction_id"], flat.columns)
    assert sorted(rows_of(back)) == sorted(rows_of(flat))
    lookup, rest = to_3nf(df.drop("albums_purchased"), "transaction_id", ["cashier_name"], "employee_id")
    assert sorted((r.employee_id, r.cashier_name) for r in lookup.collect()) == [(1, "Sam"), (2, "Bob")]
    totals = {r.cashier_name: r.total for r in
              rest.join(lookup, "employee_id").groupBy("cashier_name").agg({"amount": "sum"})
              .withColumnRenamed("sum(amount)", "total").collect()}
    assert totals == {"Sam": 59, "Bob": 45}


def test_null_and_empty_lists_and_repeats(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, ["a", "a"])], "id int, xs array<string>")
    assert [(r.id, r.position, r.x) for r in to_1nf(df, ["id"], "xs", "x").collect()] == [(3, 1, "a"), (3, 2, "a")]
