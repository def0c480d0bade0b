"""Each stage of the corpus pipeline on small documents, and all of them in a row."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts: dict | list):
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], SCHEMA)


def prose(seed: int, words: int = 80) -> str:
    """Made-up words that no other seed gives in the same order."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(words))


def texts(df) -> list[tuple]:
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all(r["n_chars"] == len(r["text"]) for r in df.collect() if r["text"] is not None)
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up insults in every third document stand for toxic texts."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = {i: ("you are a grobnak, leave " if i % 3 == 0 else "you are a friend, stay ") + prose(i, 30) for i in range(240)}
    table(spark, rows).write.parquet(root + "/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in rows], "doc_id long, toxic int").write.parquet(root + "/labels.parquet")
    return root


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    assert [i for i, _ in texts(pipeline.drop_toxic(spark, docs, folder))] == [i for i in range(240) if i % 3]


def test_one_document_of_each_class_stays_and_no_text_vanishes(spark, folder):
    one, two, near = prose(1), prose(2), prose(1) + " end"
    rows = [(1, one), (2, near), (3, one), (4, two), (4, two), (4, ""), (5, None), (None, two), (6, two)]
    found = texts(pipeline.drop_near_duplicates(spark, table(spark, rows), folder))
    assert found == [(1, one), (4, ""), (4, two), (5, None), (None, two)]


def test_repeated_passages_go_with_the_characters_they_break(spark, folder):
    passage = prose(3)
    rows = {1: f"{passage} ", 2: f"\ufffd\ue000 own é{passage}é end \ue000b\ufffd", 3: "é" * 40, 4: "x" + "é" * 40, 5: None}
    found = dict(texts(pipeline.drop_repeated_passages(spark, table(spark, rows), folder)))
    assert found == {1: f"{passage} ", 2: "\ufffd\ue000 own éé end \ue000b\ufffd", 3: "é" * 40, 4: "x", 5: None}


def test_personal_data_is_masked(spark, folder):
    # Invented address.
    assert texts(pipeline.mask_personal_data(spark, table(spark, {1: "write to a@b.org", 2: None}), folder)) == [(1, "write to [email]"), (2, None)]


def test_all_stages_in_a_row(spark, folder):
    assert [name for name, _ in pipeline.STAGES] == ["toxicity", "near_duplicates", "repeated_passages", "personal_data", "packing"]
    found = pipeline.run(spark, folder).toPandas()
    assert set(found.doc_id) == {i for i in range(240) if i % 3}
    assert (found.groupby("doc_id").length.sum() == found.groupby("doc_id").doc_tokens.first()).all()
    assert os.environ["TOKENIZER_DIR"]
