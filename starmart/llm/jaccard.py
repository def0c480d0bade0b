"""Near-duplicate documents: a Jaccard join on word n-grams with Bayesian pruning of candidates.

1. Equal shingle sets are combined, so copies cost one entry.
2. MinHash bands link documents that may be alike into families.
3. Each family is compared inside tasks.  MinHash values are compared a few at
   a time, and a pair is dropped once the posterior probability that it reaches
   the threshold is below a tolerance; the pairs that remain are verified on
   their whole shingle sets.  A family too large for one task is dealt into
   chunks, and every two chunks meet in a task of their own.

Pairs never leave a task: a document gets its number of links and its class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import Words, mix, text_blocks
from starmart.llm.components import connected_components
from starmart.session import checkpoint_root
from starmart.sources import read_table

WORDS = 5
THRESHOLD = 0.8
#: 30 bands of 5 values miss a pair at the threshold with a probability of 7 in a million.
BANDS, ROWS = 30, 5
TOLERANCE = 1e-5
STEP = 15
CHUNK_DOCUMENTS = 2048

FACTORS = np.random.default_rng(11).integers(1 << 62, 1 << 63, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values, one row per text; ``first`` is where each text's shingles start, none empty."""
    return np.stack([np.minimum.reduceat(shingles * f, first) for f in FACTORS], axis=1) >> np.uint64(32)


def sketches(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts that have words, their signatures, and their shingles with the start of each text's."""
    shingles, first = Words(texts).shingles(words)
    some = np.flatnonzero(np.diff(first))
    values = signatures(shingles, first[some]) if len(some) else np.zeros((0, BANDS * ROWS), np.uint64)
    return some, values, shingles, first


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal MinHash values with which a pair may still reach the threshold.

    With a uniform prior, the posterior of a similarity above ``t`` after m of n
    matches is the chance of at most m successes in n + 1 draws of chance ``t``.
    """
    n, total = compared + 1, 0.0
    for m in range(n + 1):
        total += math.comb(n, m) * threshold ** m * (1 - threshold) ** (n - m)
        if total >= tolerance:
            return m
    return n


def candidate_pairs(values: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one row of ``left`` with later rows of ``right`` that survive the incremental comparison."""
    steps = [(k, least_matches(k, threshold, TOLERANCE)) for k in range(STEP, values.shape[1] + 1, STEP)]
    head = np.ascontiguousarray(values[right, :STEP].T)
    for part in np.array_split(left, len(left) * len(right) // (1 << 20) + 1):
        matches = np.zeros((len(part), len(right)), np.uint8)
        for k in range(STEP):
            matches += values[part, k][:, None] == head[k]
        a, b = np.nonzero((matches >= steps[0][1]) & (part[:, None] < right))
        count, a, b = matches[a, b].astype(np.int64), part[a], right[b]
        for k, least in steps[1:]:
            count += (values[a, k - STEP:k] == values[b, k - STEP:k]).sum(axis=1)
            keep = count >= least
            count, a, b = count[keep], a[keep], b[keep]
        yield a, b


def verified(a: np.ndarray, b: np.ndarray, sets: list[np.ndarray], size: int, threshold: float) -> np.ndarray:
    """Which pairs reach the threshold on their whole sets of numbers below ``size``."""
    out, mark = np.zeros(len(a), bool), np.zeros(size, bool)
    order = np.argsort(a, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(a) else ():
        own = sets[a[part[0]]]
        mark[own] = True
        for some in np.array_split(part, len(part) // 256 + 1):
            lengths = np.array([len(sets[j]) for j in b[some]])
            both = np.add.reduceat(mark[np.concatenate([sets[j] for j in b[some]])].astype(np.int64), np.cumsum(lengths) - lengths)
            out[some] = both >= threshold * (len(own) + lengths - both) - 1e-9
        mark[own] = False
    return out


def roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each one's component."""
    root = np.arange(count)
    while len(a):
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        differ = root[a] != root[b]
        a, b = a[differ], b[differ]
    while (root != root[root]).any():
        root = root[root]
    return root


def near_duplicates(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``class_id`` and ``n_links``.

    Two texts are linked if their sets of ``words`` consecutive words have a
    Jaccard similarity of the threshold or more; classes are what links connect,
    named by their smallest doc_id.  ``n_links`` counts the different texts that
    a text is linked to, copies not included.  A text without words is in a
    class of its own.  A row without doc_id takes the class of its copies, else
    null.  Rows that share a doc_id are one document, compared by one of its texts.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            some, values, shingles, first = sketches(texts, words)
            keys, bands = [None] * len(rows), [None] * len(rows)
            number = np.arange(BANDS, dtype=np.uint64)
            band = np.zeros((len(some), BANDS), np.uint64) + number
            for k in range(ROWS):
                band = mix(band * np.uint64(3) + values[:, k::ROWS])
            for i, row in zip(some, band.view(np.int64)):
                own = np.unique(shingles[first[i]:first[i + 1]])
                places = np.arange(1, len(own) + 1, dtype=np.uint64)
                keys[i] = np.array([np.bitwise_xor.reduce(mix(own)), (own * mix(places)).sum()]).tobytes()
                bands[i] = row
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                             ["doc_id", "content", "bands"])

    sketched = docs.mapInArrow(sketch, "doc_id long, content binary, bands array<long>").checkpoint()
    texts = (sketched.where("content is not null and doc_id is not null").groupBy("content")
             .agg(F.min("doc_id").alias("text_id"), F.any_value("bands").alias("bands")).checkpoint())
    buckets = texts.select("text_id", F.explode("bands").alias("band"))
    hubs = (buckets.groupBy("band").agg(F.min("text_id").alias("hub"), F.max("text_id").alias("last"))
            .where("hub <> last").select("band", "hub").checkpoint())
    edges = buckets.join(hubs, "band").where("text_id <> hub").select(F.col("text_id").alias("a"), F.col("hub").alias("b"))
    families = connected_components(edges).checkpoint()
    found = compare_families(docs, families, words, threshold).checkpoint()
    classes = connected_components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    by_text = (links.join(classes, links.doc_id == classes.node, "left")
               .select(F.col("doc_id").alias("text_id"), F.coalesce("root", "doc_id").alias("class_id"), "n_links"))
    known = texts.select("content", "text_id").join(by_text, "text_id", "left").checkpoint()
    return sketched.select("doc_id", "content").join(known, "content", "left").select(
        "doc_id", F.coalesce("class_id", "text_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def compare_families(docs: DataFrame, families: DataFrame, words: int, threshold: float) -> DataFrame:
    """``families`` (node, root) compared on the texts of ``docs``: links, and the class within each task."""
    chunks = F.ceil(F.count("*") / CHUNK_DOCUMENTS)
    sizes = families.groupBy("root").agg(chunks.alias("chunks")).checkpoint()
    tasks = sizes.count() // 64 + 1
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks"))
    members = families.join(sizes, "root").select(F.col("node").alias("doc_id"), F.col("root").alias("family"), "chunks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            # Another text of the same doc_id may have no words.
            some, values, shingles, first = sketches(texts, words)
            own, rows = [np.unique(shingles[first[i]:first[i + 1]]).tobytes() for i in some], rows.take(pa.array(some))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("doc_id", "family", "chunks")), pa.array([v.astype("<u4").tobytes() for v in values], pa.binary()),
                 pa.array(own, pa.binary())], ["doc_id", "family", "chunks", "signature", "shingles"])

    def links(rows: pa.Table) -> pa.Table:
        block = np.stack([rows.column(c).to_numpy() for c in ("family", "low", "high")], axis=1)
        doc, chunk = rows.column("doc_id").to_numpy(), rows.column("chunk").to_numpy()
        signature, shingles = rows.column("signature"), rows.column("shingles")
        order = np.lexsort((doc, *block.T[::-1]))
        order = order[np.insert((doc[order[1:]] != doc[order[:-1]]) | (block[order[1:]] != block[order[:-1]]).any(axis=1), 0, True)]
        cuts = np.flatnonzero((block[order[1:]] != block[order[:-1]]).any(axis=1)) + 1
        out = []
        for at in np.split(order, cuts):
            own = [np.frombuffer(shingles[int(i)].as_py(), np.uint64) for i in at]
            values = np.stack([np.frombuffer(signature[int(i)].as_py(), "<u4") for i in at])
            terms, numbers = np.unique(np.concatenate(own), return_inverse=True)
            numbered = np.split(numbers, np.cumsum([len(s) for s in own])[:-1])
            low, high = block[at[0], 1:]
            sides = [np.flatnonzero(chunk[at] == c) for c in (low, high)]
            pairs = [[np.zeros(0, np.int64)] * 2]
            for left, right in [sides] if low == high else [sides, sides[::-1]]:
                for a, b in candidate_pairs(values, left, right, threshold):
                    keep = verified(a, b, numbered, len(terms), threshold)
                    pairs.append([a[keep], b[keep]])
            a, b = (np.concatenate(x) for x in zip(*pairs))
            out.append((doc[at], np.bincount(np.concatenate((a, b)), minlength=len(at)), doc[at][roots(len(at), a, b)]))
        return pa.table(dict(zip(("doc_id", "links", "root"), (pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)))))

    described = (docs.join(members, "doc_id")
                 .mapInArrow(sets, "doc_id long, family long, chunks long, signature binary, shingles binary"))
    dealt = (described.withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
             .withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))
             .withColumn("block", F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks)))
                         .otherwise(F.xxhash64("family", "low", "high"))))
    return (dealt.select("block", "family", "low", "high", "chunk", "doc_id", "signature", "shingles")
            .groupBy("block").applyInArrow(links, "doc_id long, links long, root long"))


def run_near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links: five words, a similarity of 0.8."""
    return near_duplicates(read_table(spark, root, "documents"))
