"""Licence notices in documents, found by a trained paragraph classifier in Spark SQL functions alone.

A multinomial logistic regression over word pairs and triples is fitted on
excerpts of known notices and on paragraphs of the corpus as the class
"unknown".  That class is calibrated on further documents, so that ordinary
prose stays unknown.  A prediction counts only if most of a notice of that
family is there too.  Each line is scored, and so are overlapping windows of
words, which hold the notices that are wrapped over lines.

Only terms of the notices carry weight, so the weights are a small table, and
scoring is a broadcast join followed by sums per paragraph.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import checkpoint_root
from starmart.sources import read_table

UNKNOWN = "unknown"
#: Short notices by which texts state their licence.
STATED = {
    "agpl": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
             "Licensed under the GNU Affero General Public License"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "boost": ["Distributed under the Boost Software License, Version 1.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license", "Released under the BSD License"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0"],
    "cc-by-nd": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", "Licensed under CC BY-ND 4.0"],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0"],
    "epl": ["made available under the terms of the Eclipse Public License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "Released under the GNU General Public License, version 2"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
             "Licensed under the GNU Lesser General Public License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}
#: How a line for tools names each family.
TAGS = {"agpl": "AGPL-3.0", "apache-2.0": "Apache-2.0", "boost": "BSL-1.0", "bsd": "BSD-3-Clause", "epl": "EPL-2.0", "gpl": "GPL-3.0",
        "isc": "ISC", "lgpl": "LGPL-3.0", "mit": "MIT", "mpl-2.0": "MPL-2.0", "unlicense": "Unlicense"}
#: A text that says it is not under a licence states none; this family explains its words better.
DENIED = "denied"
NOTICES = {family: texts + [f"SPDX-License-Identifier: {t}" for f, t in TAGS.items() if f == family] for family, texts in STATED.items()} | {
    DENIED: ["not " + text for texts in STATED.values() for text in texts if text.startswith(("Released under", "Licensed under"))]}
#: Paragraphs of the corpus that the model and its calibration see at most.
MAX_BACKGROUND = 4000
LEAST_SHARE = 0.7
#: Windows are two steps long, so a notice of up to a step lies whole in one.
STEP_WORDS = 64


def with_terms(texts: DataFrame, keys: list[str], text: str = "paragraph") -> DataFrame:
    """``keys``, ``term``, a hash for each pair and triple of neighbouring words, its place, and its first and last line."""
    words = F.flatten(F.transform(F.split(F.lower(text), "\n"), lambda line, at: F.transform(
        F.filter(F.split(line, r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.struct(w.alias("word"), at.alias("line")))))
    rest = lambda at: F.slice("words", at, F.greatest(F.size("words"), F.lit(1)))
    zipped = F.arrays_zip(F.col("words").alias("a"), rest(2).alias("b"), rest(3).alias("c"))
    term = lambda *of: F.struct(F.xxhash64(*(f"w.{w}.word" for w in of)).alias("term"), F.col(f"w.{of[-1]}.line").alias("last_line"))
    return (texts.select(*keys, words.alias("words")).select(*keys, F.posexplode(zipped).alias("place", "w")).where("w.b is not null")
            .select(*keys, "place", F.col("w.a.line").alias("line"), F.explode(F.array(term("a", "b"), F.when(F.col("w.c").isNotNull(), term("a", "b", "c")))).alias("t"))
            .where("t is not null").select(*keys, "t.term", "place", "line", "t.last_line"))


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """The lines of all texts as doc_id, ``line`` and ``paragraph``; null texts have none."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))


@dataclass
class LicenseModel:
    """``terms`` holds each term's weight for the families whose notices have it (w0, w1, ...), and these notices as bits."""

    terms: DataFrame
    families: list[str]
    bias: list[float]
    notices: list[tuple[str, int]]

    def scores(self, docs: DataFrame) -> DataFrame:
        """doc_id, ``step`` (null for a line of its own), and ``found``, an entry for every notice.

        An entry has the log-odds of its family against "unknown", the share of
        the notice that is there, the line with most of the family's terms, and
        whether another notice explains all its terms better.  Lines and windows
        without any term of a notice have no row.
        """
        step = F.floor(F.col("place") / STEP_WORDS)
        unit = lambda line, step: F.struct(line.cast("long").alias("own_line"), step.cast("long").alias("step"))
        none = F.lit(None)
        units = F.array(F.when(F.col("line") == F.col("last_line"), unit(F.col("line"), none)), unit(none, step), F.when(step > 0, unit(none, step - 1)))
        keys = ["doc_id", "own_line", "step"]
        matched = (with_terms(docs, ["doc_id"], "text").join(F.broadcast(self.terms), "term").withColumn("unit", F.explode(units))
                   .where("unit is not null").select("*", "unit.*").groupBy(*keys, "term", *self.terms.columns[1:]).agg(F.min("line").alias("line")))
        has = lambda bits, j: bits.bitwiseAND(F.lit(1 << j)) != 0
        sums = matched.groupBy(*keys).agg(
            F.collect_set("notices").alias("sets"), *(F.sum(f"w{i}").alias(f"w{i}") for i in range(len(self.families))),
            *(F.mode(F.when(F.col(f"w{i}") != 0, F.col("line")), True).alias(f"l{i}") for i in range(len(self.families))),
            *(F.sum(has(F.col("notices"), j).cast("int")).alias(f"n{j}") for j in range(len(self.notices))))
        entries = []
        for j, (family, size) in enumerate(self.notices):
            i = self.families.index(family)
            entries.append(F.struct((F.col(f"w{i}") + self.bias[i]).alias("odds"), (F.col(f"n{j}") / size).alias("share"), F.lit(family).alias("license"),
                                    F.col(f"l{i}").alias("line"), F.col(f"n{j}").alias("terms"), F.lit(1 << j).cast("long").alias("bit")))
        within = lambda a, b: ~F.exists("sets", lambda s: (s.bitwiseAND(a["bit"]) != 0) & (s.bitwiseAND(b["bit"]) == 0))
        explained = lambda a: F.exists("entries", lambda b: (a["license"] != b["license"]) & (
            F.struct(a["terms"], a["share"]) < F.struct(b["terms"], b["share"])) & within(a, b))
        likely = F.filter(F.array(*entries), lambda e: e["share"] >= LEAST_SHARE)
        return (sums.select("doc_id", "step", F.greatest(*(F.col(f"w{i}") + b for i, b in enumerate(self.bias))).alias("highest"), "sets", likely.alias("entries"))
                .select("doc_id", "step", "highest", F.filter("entries", lambda a: ~explained(a)).alias("found")))


def fit_licenses(docs: DataFrame) -> LicenseModel:
    """Fit on the notices and on at most ``MAX_BACKGROUND`` paragraphs of ``docs``, half of them for calibration."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    families = sorted(NOTICES)
    stated = [(i, family, text) for i, (family, text) in enumerate((f, t) for f in families for t in NOTICES[f])]
    known = spark.createDataFrame(stated, "notice int, family string, paragraph string").coalesce(1)
    of_notice = with_terms(known, ["notice"]).select("notice", "term").distinct().collect()  # as many as the notices above have
    vocabulary = sorted({r["term"] for r in of_notice})
    members = {(r["notice"], r["term"]) for r in of_notice}
    sizes = [(family, sum(r["notice"] == i for r in of_notice)) for i, family, _ in stated]

    sample = docs.where("length(text) > 0").select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_BACKGROUND // 4)
    learnt = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    background = (paragraphs_of(sample.where(learnt)).where("length(paragraph) > 0").orderBy(F.xxhash64("paragraph"), "paragraph").limit(MAX_BACKGROUND)
                  .select(F.lit(UNKNOWN).alias("family"), "paragraph").checkpoint())
    # Excerpts teach the model notices that are cut or surrounded by other words.
    words = F.split("paragraph", " ")
    excerpts = known.select("family", F.explode(F.array("paragraph", F.array_join(F.slice(words, 2, F.size(words)), " "),
                                                        F.array_join(F.slice(words, 1, F.size(words) - 1), " "))).alias("paragraph"))
    terms = spark.createDataFrame([(t,) for t in vocabulary], "term long").coalesce(1)
    keys = ["family", "paragraph"]
    listed = (with_terms(excerpts.union(background), keys).join(F.broadcast(terms), "term")
              .groupBy(*keys).agg(F.collect_set(F.col("term").cast("string")).alias("terms")))
    # A notice in the background can't teach the unknown class; most prose has no term at all.
    rows = listed.where((F.col("family") != UNKNOWN) | (F.size("terms") < 3)).select("family", "terms").union(
        spark.range(100).select(F.lit(UNKNOWN), F.array().cast("array<string>")))
    rows = rows.withColumn("label", F.array_position(F.array(*map(F.lit, [UNKNOWN, *families])), F.col("family")) - 1.0).checkpoint()
    features = CountVectorizerModel.from_vocabulary([str(t) for t in vocabulary], "terms", "features")
    features.setBinary(True)
    fitted = LogisticRegression(family="multinomial", regParam=0.002, maxIter=60, standardization=False).fit(
        features.transform(rows).select("label", "features"))
    weights, bias = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    # A family is judged by the terms of its own notices, so that another licence beside it doesn't speak against it.
    own = lambda t, family: any((n, t) in members for n, of, _ in stated if of == family)
    table = [(t, sum(1 << n for n, *_ in stated if (n, t) in members), *(float(weights[k + 1, i] - weights[0, i]) * own(t, f) for k, f in enumerate(families)))
             for i, t in enumerate(vocabulary)]
    columns = ["term long", "notices long", *(f"w{i} double" for i in range(len(families)))]
    model = LicenseModel(spark.createDataFrame(table, ", ".join(columns)).coalesce(1), families, [float(b) for b in bias[1:] - bias[0]], sizes)

    # Calibration: documents that the model hasn't seen and that hold no notice must stay unknown.
    prose = model.scores(sample.where(~learnt)).groupBy("doc_id").agg(F.max("highest").alias("odds"), F.max(F.size("found")).alias("found")).where("found = 0")
    highest = prose.agg(F.max("odds")).first()[0]
    model.bias = [b - max(0.0, highest or 0.0) for b in model.bias]
    return model


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text): doc_id, line, ``license``, ``odds`` and ``share``.

    One row per line and family whose notice it holds for at least
    ``LEAST_SHARE``.  A notice that is wrapped has one row, at the line with most of it;
    a document's wrapped notices of one family count once.
    """
    found = (model.scores(docs).select("doc_id", "step", F.explode("found").alias("f")).where((F.col("f.odds") > 0) & (F.col("f.license") != DENIED))
             .groupBy("doc_id", "f.license", "f.line", F.col("step").isNotNull().alias("wrapped"))
             .agg(F.max("f.odds").alias("odds"), F.max("f.share").alias("share")))
    # A family that single lines state has no need of the windows around them.
    rows = F.when(F.size("lines") > 0, F.col("lines")).otherwise(F.slice("windows", 1, 1))
    entry = F.struct("share", "odds", "line")
    return (found.groupBy("doc_id", "license").agg(F.collect_list(F.when(~F.col("wrapped"), entry)).alias("lines"),
                                                   F.sort_array(F.collect_list(F.when(F.col("wrapped"), entry)), False).alias("windows"))
            .select("doc_id", "license", F.explode(rows).alias("f")).select("doc_id", "f.line", "license", "f.odds", "f.share"))


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licence families that each document states, and how many notices; none: an empty list."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_licenses(docs, fit_licenses(docs)).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"), F.count("*").alias("n_notices"), F.max("odds").alias("odds"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).cast("long").alias("n_notices"), (1 / (1 + F.exp(-F.col("odds")))).alias("score"))
