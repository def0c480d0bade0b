"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, sf_dir) and returns the documents that the next
one works on, with the same columns; the last returns packed pieces.  ``run``
writes every stage's result to shared storage and reads it again, so a lost
executor costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import jaccard, packing, pii, suffixes, toxicity
from starmart.session import scratch_path
from starmart.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels beside them, scores below one half."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate class; rows without an id stay.

    Of rows that share an id, those with different texts all stay or go together.
    """
    first = jaccard.near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(docs.where("doc_id is null"))


def without_broken_characters(text: Column) -> Column:
    """``text`` without bytes that are no whole character; replacement characters of its own stay."""
    for char, mark in (("\ue000", "\ue000a"), ("\ufffd", "\ue000b")):
        text = F.replace(text, F.lit(char), F.lit(mark))
    text = F.translate(F.make_valid_utf8(text), "\ufffd", "")
    for char, mark in (("\ufffd", "\ue000b"), ("\ue000", "\ue000a")):
        text = F.replace(text, F.lit(mark), F.lit(char))
    return text


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 50-byte strings of earlier ones; characters that lose a byte go whole."""
    kept = without_broken_characters(F.col("kept").cast("string"))
    found = suffixes.remove_repeats(docs).withColumn("text", F.when(F.col("n_removed") > 0, kept).otherwise(F.col("text")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their personal data masked."""
    return pii.mask_pii(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences; the tokenizer lies in the folder TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
