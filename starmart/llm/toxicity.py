"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and their first letters, so that endings do not
hide a stem.  A factorization machine gives each term a weight and a short
vector; the product of two vectors is the weight of the pair, such as an insult
together with the group it is aimed at, which single weights miss.  The model
is fitted on a bounded sample of labelled documents; scores use nothing but the
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.blocks import Words, text_blocks
from starmart.sources import read_table

HASH_BITS = 19
STEM_BYTES = (4, 6)
FACTORS = 6
MAX_SAMPLE_ROWS = 15_000
#: Terms in fewer sampled documents, or as common in either class, carry no evidence of their own.
LEAST_DOCUMENTS = 3
LEAST_DEVIATION = 3.0
#: The most frequent of the other terms are tried in pairs.  As there are many pairs, they must stand out more.
PAIRED_TERMS, LEAST_PAIR_DEVIATION = 512, 7.0


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, and where each text's terms start."""
    words = Words(texts)
    hashes = [words.hash]
    for size in STEM_BYTES:
        stems = words.range_hash(words.start, np.minimum(words.stop, words.start + size))
        hashes.append((stems + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15))
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))
    keys = np.unique(np.concatenate([(rows << np.uint64(HASH_BITS)) | (h >> np.uint64(64 - HASH_BITS)) for h in hashes]))
    first = np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
    return (keys & np.uint64((1 << HASH_BITS) - 1)).astype(np.int32), first


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` between neighbouring offsets; 0 where there are none."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[first[1:]] - total[first[:-1]]


@dataclass
class FactorizationMachine:
    """Weights and vectors of the terms that carry evidence; ``slot`` maps a hashed term to them, 0 to none."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = self.slot[found]
        return slots[slots > 0], np.concatenate(([0], np.cumsum(slots > 0)))[first]

    def margin(self, slots: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row, and the sums of its vectors."""
        v = self.vectors[slots]
        total = sums(v, first)
        pairs = 0.5 * (total ** 2 - sums(v ** 2, first)).sum(axis=1)
        return self.bias + sums(self.weights[slots], first) + pairs, total

    def score(self, texts: pa.Array) -> np.ndarray:
        margin, _ = self.margin(*self.known(*terms(texts)))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def telling_in_pairs(found: np.ndarray, first: np.ndarray, labels: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which of the ``chosen`` terms tell the classes apart together with another one of them."""
    place = np.full(1 << HASH_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    both, hits = np.zeros((2, len(chosen), len(chosen)), np.float32)
    for start in range(0, len(labels), 1024):
        some = labels[start:start + 1024].astype(np.float32)
        cuts = first[start:start + len(some) + 1]
        column = place[found[cuts[0]:cuts[-1]]]
        row = np.repeat(np.arange(len(some)), np.diff(cuts))
        has = np.zeros((len(some), len(chosen)), np.float32)
        has[row[column >= 0], column[column >= 0]] = 1
        both += has.T @ has
        hits += has.T @ (has * some[:, None])
    share = labels.mean() if len(labels) else 0.0
    deviation = np.abs(hits - both * share) / np.sqrt(both * share * (1 - share) + 1e-3)
    return ((deviation >= LEAST_PAIR_DEVIATION) & (both >= LEAST_DOCUMENTS)).any(axis=1)


def fit(found: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 256,
        rate: float = 0.03, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fit by Adam steps on the logistic loss.  With one class only, every text gets its share."""
    rng = np.random.default_rng(seed)
    positive = labels.sum()
    rate_all = (positive + 0.5) / (len(labels) + 1)
    rows = np.repeat(np.arange(len(labels)), np.diff(first))
    counts = np.bincount(found, minlength=1 << HASH_BITS)
    hits = np.bincount(found, weights=labels[rows], minlength=1 << HASH_BITS)
    deviation = np.abs(hits - counts * rate_all) / np.sqrt(counts * rate_all * (1 - rate_all) + 1e-9)
    keep = (counts >= LEAST_DOCUMENTS) & (deviation >= LEAST_DEVIATION)
    neutral = np.flatnonzero(~keep & (counts >= LEAST_DOCUMENTS) & (counts < 0.95 * len(labels)))
    neutral = neutral[np.argsort(-counts[neutral], kind="stable")[:PAIRED_TERMS]]
    keep[neutral[telling_in_pairs(found, first, labels, neutral)]] = True
    slot = np.where(keep, np.cumsum(keep), 0).astype(np.int32)
    size = int(keep.sum()) + 1
    odds = np.log(rate_all / (1 - rate_all))
    model = FactorizationMachine(slot, odds, np.zeros(size), rng.normal(0, 0.01, (size, FACTORS)))
    if not 0 < positive < len(labels):
        model.vectors[:] = 0
        return model
    slots, first = model.known(found, first)
    table = np.column_stack((model.weights, model.vectors))
    mean, square, bias_rate, step = np.zeros_like(table), np.zeros_like(table), 0.05, 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            step += 1
            sizes = first[chosen + 1] - first[chosen]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            mine = slots[np.arange(ends[-1]) + np.repeat(first[chosen] - ends[:-1], sizes)]
            model.weights, model.vectors = table[:, 0], table[:, 1:]
            margin, total = model.margin(mine, ends)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            of = np.repeat(np.arange(len(chosen)), sizes)
            each = np.column_stack((error[of], error[of, None] * (total[of] - model.vectors[mine])))
            grad = decay * table
            np.add.at(grad, mine, each)
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad ** 2 - square)
            table -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            model.bias -= bias_rate * error.sum()
    model.weights, model.vectors = table[:, 0].copy(), table[:, 1:].copy()
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` (doc_id, toxic) may miss documents and hold nulls, which are left
    out.  Without any label every text scores one half.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    hashed = "toxic double, terms binary"

    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found, first = terms(texts)
            cut = [found[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array(cut, pa.binary())], ["toxic", "terms"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("toxic").cast("double"), "text").mapInArrow(hash_terms, hashed).collect())
    rows.sort(key=lambda r: (r["toxic"], r["terms"]))
    parts = [np.frombuffer(r["terms"], np.int32) for r in rows]
    first = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)
    found = np.concatenate([np.zeros(0, np.int32), *parts])
    return fit(found, first, np.array([r["toxic"] for r in rows]))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1 for each whole text; null counts as empty.

    One row per input row, all columns kept; one named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shared.value.score(texts))],
                                             [*rows.schema.names, "toxicity"])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField("toxicity", T.DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, whose labels are never learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those whose labels the model never saw."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
