"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)

    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def bag(rows):

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted(rows, key=key)


def same_bag(df, duck, sql):
    got = rows_of(df)
    exp = [tuple(norm(x) for x in r) for r in duck.sql(sql).fetchall()]
    assert len(got) == len(exp)
    assert bag(got) == bag(exp)


def schema_of(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
