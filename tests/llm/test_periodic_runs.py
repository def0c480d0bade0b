"""Runs of repeated words against a plain search over every period."""

from __future__ import annotations

import hashlib
import random

import pytest

from starmart.llm import periodic_runs


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for stop in range(period, len(words) + 1):
            if stop == len(words) or words[stop] != words[stop - period]:
                if stop - start >= max(least, 2 * period):
                    found.add((start, stop - start, period))
                start = stop - period + 1
    repeats = lambda w, p: w[p:] == w[:-p]
    return sorted(r for r in found if not any(repeats(words[r[0]:r[0] + r[1]], p) for p in range(1, r[2])))


def made_up_words(draw: random.Random) -> list[str]:
    """Words of a small or large set, with a part that comes several times in a row in half of the cases."""
    words = [f"w{draw.randrange(draw.choice([1, 2, 3, 50]))}" for _ in range(draw.randrange(120))]
    if draw.random() < 0.5:
        words[10:] = words[10:10 + draw.randint(1, 20)] * draw.randint(1, 7) + words[-6:]
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_are_those_of_a_plain_search(spark, least):
    draw = random.Random(least)
    rows = [(i, draw.choice([" ", "\n \t"]).join(made_up_words(draw))) for i in range(250)]
    found = {r["doc_id"]: r for r in periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id int, text string"), least).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        words, row = text.split(), found[doc_id]
        runs = plain_runs(words, least)
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_texts_longer_than_a_tree_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TREE_WORDS", 50)
    rows = [(1, "ha " * 4000, 1), (1, "ha " * 4000, 2), (None, "a b c " * 9, 3), (2, None, 4), (3, " \n", 5), (4, "é É " * 6, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").coalesce(1)
    found = periodic_runs.find_runs(docs)
    assert [[tuple(x) for x in r["runs"]] for r in found.collect()] == [[(0, 4000, 1)]] * 2 + [[(0, 18, 2)], [], [], [(0, 12, 2)]]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
    empty = hashlib.sha256(b"").hexdigest()
    first, *_, blank, last = periodic_runs.summarize_runs(found).collect()
    assert tuple(first)[1:6] == (1, 0, 4000, 1, 4_000_000) and first["collapsed_sha256"] == hashlib.sha256(b"ha").hexdigest()
    assert tuple(blank) == (3, 0, None, None, None, None, empty, empty)
    assert last["runs_sha256"] == hashlib.sha256(b"0,12,2\n").hexdigest()


def test_the_longest_run_counts_then_the_first(spark):
    text = "a b " * 7 + "x y z " + "c d e f " * 3 + "c d " + "q " + "g " * 14
    row = periodic_runs.summarize_runs(periodic_runs.find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 0, 14, 2, 7000)
