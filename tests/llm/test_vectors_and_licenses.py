"""Nearest neighbours against brute force, and licence notices on held-out wordings."""

from __future__ import annotations

import numpy as np

from starmart.llm import hnsw, licenses


def test_recall_and_ties(spark, monkeypatch):
    monkeypatch.setattr(hnsw, "SHARD_ROWS", 300)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = (centres[draw.integers(0, 12, 1500)] + 0.3 * draw.normal(size=(1500, 16))).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [float("nan")] * 16, 1), (5003, [None] * 16, 1), (None, [1.0] * 16, 1), (5004, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = hnsw.nearest_vectors(table, table.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        apart = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(1500), apart))[:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        np.testing.assert_allclose(own.score, apart[own.vec_id], atol=1e-9)
        hits += len(set(best) & set(own.vec_id))
    assert found.query_id.nunique() == 30 and hits / 300 >= 0.9
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(100, 110))


def test_many_blocks_of_queries_meet_every_shard(spark, monkeypatch):
    """Each shard searches its queries in shares of a few blocks, in a task of its own."""
    for name, rows in (("SHARD_ROWS", 60), ("QUERY_ROWS", 10), ("SHARE_BLOCKS", 3)):
        monkeypatch.setattr(hnsw, name, rows)
    vectors = np.random.default_rng(3).normal(size=(300, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = hnsw.nearest_vectors(table, table.where("vec_id % 3 = 0"), 3)
    apart = ((vectors[:, None] - vectors) ** 2).sum(2)
    np.fill_diagonal(apart, np.inf)
    want = {(q, rank + 1, int(v)) for q in range(0, 300, 3) for rank, v in enumerate(np.argsort(apart[q])[:3])}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()} == want


def test_license_notices(spark):
    prose = [(i, f"The river {i} was wide and the boat of the man went under the bridge.\nIt is the end of story {i}.", "x") for i in range(60)]
    told = [(100, "Intro line\nThis file is released under the MIT License.\nmore", "x"), (101, "licensed under the apache license, version 2.0!", None),
            (102, "You need a license to drive under the bridge", "x"), (103, None, None), (104, "", None)]
    docs = spark.createDataFrame(prose + told, "doc_id long, text string, line string")
    found = {(r["doc_id"], r["line"], r["license"]) for r in licenses.find_licenses(docs, licenses.fit_licenses(docs)).collect()}
    assert found == {(100, 1, "mit"), (101, 0, "apache-2.0")}


def test_wrapped_and_several_notices(spark):
    prose = [(i, f"The river {i} was wide and the boat of the man went under the bridge.\nIt is the end of story {i}.") for i in range(60)]
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    told = [(100, header.format("")), (101, "One line.\n\n" + header.format("Lesser ")),
            (102, "Licensed under the MIT License. Licensed under the Apache License, Version 2.0."), (103, "word " * 60 + header.format(""))]
    docs = spark.createDataFrame(prose + told, "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.find_licenses(docs, licenses.fit_licenses(docs)).collect())
    assert found == [(100, "gpl"), (101, "lgpl"), (102, "apache-2.0"), (102, "mit"), (103, "gpl")]


def test_families_that_share_their_words(spark):
    prose = [(i, f"The river {i} was wide and the boat of the man went under the bridge.\nIt is the end of story {i}.") for i in range(60)]
    told = {
        "agpl": "you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published by",
        "cc-by-nd": "This photo is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
        "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "boost": "Distributed under the Boost Software License, Version 1.0. (See accompanying file)",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "mit": "// SPDX-License-Identifier: MIT", "gpl": "# SPDX-License-Identifier: GPL-3.0-or-later",
        "": "This file is not released under the MIT License.", "none": "SPDX-License-Identifier: Proprietary"}
    docs = spark.createDataFrame(prose + [(100 + i, text) for i, text in enumerate(told.values())], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs, licenses.fit_licenses(docs)).collect()}
    assert found == {(100 + i, family) for i, family in enumerate(told) if family not in ("", "none")}
