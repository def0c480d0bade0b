"""Customer versions over several extracts, and the version that a sale falls in."""

from __future__ import annotations

import datetime
import os
import random

import pytest
from helpers import bag, rows_of

from starmart.operators.history import with_version
from starmart.plans.customer_history import load_customer_history, sales_by_version

SCHEMA = "customer_id long, email string, active int"


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def test_versions_open_and_close_with_the_extracts(spark, tmp_dir):
    load = lambda rows, date: {(r["customer_id"], str(r["start_date"])): (r["customer_key"], r["email"], r["active"], str(r["end_date"]))
                               for r in load_customer_history(spark, spark.createDataFrame(rows, SCHEMA), date, tmp_dir + "/h", 8).collect()}
    first = load([(1, "a", 1), (2, None, 1), (3, "c", None)], "2026-01-01")
    assert {end for *_, end in first.values()} == {"9999-12-31"} and len({key for key, *_ in first.values()}) == 3
    # 1 changes, 2 stays with its NULL, 3 goes, 4 is new.
    second = load([(1, "A", 1), (2, None, 1), (4, "d", 1), (4, "d", 1)], "2026-02-01")
    assert {k: v[1:] for k, v in second.items()} == {
        (1, "2026-01-01"): ("a", 1, "2026-02-01"), (1, "2026-02-01"): ("A", 1, "9999-12-31"), (2, "2026-01-01"): (None, 1, "9999-12-31"),
        (3, "2026-01-01"): ("c", None, "2026-02-01"), (4, "2026-02-01"): ("d", 1, "9999-12-31")}
    assert all(second[k][0] == first[k][0] for k in first) and len({key for key, *_ in second.values()}) == 5
    files = sorted(os.walk(tmp_dir + "/h"))
    assert load([(1, "A", 1), (2, None, 1), (4, "d", 1)], "2026-02-01") == second and sorted(os.walk(tmp_dir + "/h")) == files
    # Another extract of the same date replaces what began on it; 3 comes back later.
    third = load([(1, "A", 0), (2, None, 1)], "2026-02-01")
    assert third[1, "2026-02-01"][1:] == ("A", 0, "9999-12-31") and (4, "2026-02-01") not in third
    assert load([(3, "c", None)], "2026-03-01")[3, "2026-03-01"][3] == "9999-12-31"
    with pytest.raises(ValueError, match="older"):
        load([(1, "a", 1)], "2026-02-15")


def test_each_fact_finds_the_version_of_its_day(spark):
    draw, start = random.Random(2), day("2026-01-01").toordinal()
    versions = []
    for customer in range(1, 6):
        cuts = sorted(draw.sample(range(60), 5))
        versions += [(customer, datetime.date.fromordinal(start + a), datetime.date.fromordinal(start + b), 100 * customer + a)
                     for a, b in zip(cuts, cuts[1:]) if draw.random() < 0.8]
    # Customer 1 has most of the facts; customer 9 has no version.
    facts = [(i, draw.choice([1] * 8 + [2, 3, 4, 5, 9, None]), datetime.date.fromordinal(start + draw.randrange(70))) for i in range(600)]
    found = with_version(spark.createDataFrame(facts, "id int, customer long, day date"),
                         spark.createDataFrame(versions, "customer long, start_date date, end_date date, version int"), "customer", "day", "version")
    want = [(c, d, i, next((v for k, a, b, v in versions if k == c and a <= d < b), None)) for i, c, d in facts]
    assert bag(rows_of(found.select("customer", "day", "id", "version"))) == bag(want)


def test_sales_carry_the_version_of_their_day(spark, tmp_dir):
    extract = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    load_customer_history(spark, extract, "2026-01-01", tmp_dir + "/h")
    history = load_customer_history(spark, extract.replace("a", "b"), "2026-02-01", tmp_dir + "/h")
    fact = spark.createDataFrame([(1, 20251231, 1, 5), (2, 20260131, 1, 5), (3, 20260201, 1, 5)],
                                 "sales_key long, date_key int, customer_key long, sales_amount int")
    found = sales_by_version(fact, history).join(history.select("customer_key", "email"), "customer_key", "left")
    assert {r["sales_key"]: r["email"] for r in found.collect()} == {1: None, 2: "a", 3: "b"}
