"""Salted joins give exactly the rows of a plain join."""

from __future__ import annotations

import pytest

from helpers import bag, rows_of
from starmart.operators.skew import salted_join


@pytest.fixture()
def sides(spark):
    # One key holds a third of the left rows; NULL keys and unmatched keys included.
    left = [("hot", i) for i in range(300)] + [("k%d" % (i % 40), i) for i in range(600)] + \
        [(None, 1), ("nomatch", 2)]
    right = [("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", "d"), ("k2", "d"), (None, "e")]
    return (spark.createDataFrame(left, "k string, v int"),
            spark.createDataFrame(right, "k string, w string"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("salt", [1, 5])
def test_same_rows_as_plain_join(sides, how, salt):
    left, right = sides
    assert bag(rows_of(salted_join(left, right, ["k"], how, salt))) == bag(rows_of(left.join(right, ["k"], how)))


def test_other_join_kinds_are_refused(sides):
    with pytest.raises(ValueError):
        salted_join(*sides, ["k"], "full")
