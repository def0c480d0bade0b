"""SimHash fingerprints of documents in Spark SQL functions alone.

A text's terms are its pairs of neighbouring words.  Each hashes to 128 bits and
votes for or against every bit, once for each time it occurs, so frequent terms
weigh more.  Texts that share most terms get fingerprints that differ in few bits.
Fingerprints within a radius are found with block tables: if two differ in at
most r bits, one of r + 1 blocks is equal in both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import dense_key
from starmart.session import checkpoint_root
from starmart.sources import read_table

HALF_BITS = 64
#: Three counters of 21 bits share a long, so counts are taken over at most 2**20 terms and then added.
LANES, LANE_BITS = 3, 21
PART_TERMS = 1 << 20
MASK = sum(1 << LANE_BITS * k for k in range(LANES))
SHIFTS = range(LANE_BITS + 1)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint``, 32 hex digits, of each row of ``texts`` (keys, text).

    Equal texts have equal fingerprints; a null text counts as empty, whose
    fingerprint is that of the empty word.  Rows that agree in all keys and in
    their text give one row.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    terms = (texts.select(*keys, words.alias("words"))
             .select(*keys, F.posexplode(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("b"))))
             .select(*keys, (F.col("pos") / PART_TERMS).cast("int").alias("part"),
                     F.xxhash64("col").alias("h0"), F.xxhash64(F.lit(1), "col").alias("h1")))
    lanes = [F.sum(F.shiftrightunsigned(h, s).bitwiseAND(F.lit(MASK))).alias(f"{h}_{s}") for h in ("h0", "h1") for s in SHIFTS]
    parts = terms.groupBy(*keys, "part").agg(F.count("*").alias("n"), *lanes)

    def votes(half: str, bit: int) -> Column:
        """Whether most terms have the bit: bit b is in the counter b // 21 of the sum for shift b % 21."""
        lane, shift = divmod(bit, LANE_BITS)
        lane, shift = (lane, shift) if lane < LANES else (LANES - 1, shift + LANE_BITS)
        counter = F.shiftrightunsigned(f"{half}_{shift}", LANE_BITS * lane).bitwiseAND(F.lit((1 << LANE_BITS) - 1))
        return F.when(2 * F.sum(counter) > F.sum("n"), F.lit(1 << bit if bit < 63 else -1 << 63)).otherwise(F.lit(0).cast("long"))

    halves = [reduce(lambda a, b: a.bitwiseOR(b), (votes(h, bit) for bit in range(HALF_BITS))).alias(h) for h in ("h0", "h1")]
    digits = lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")
    return parts.groupBy(*keys).agg(*halves).select(*keys, F.concat(digits("h0"), digits("h1")).alias("fingerprint"))


def half(fingerprint: str, which: int) -> Column:
    """A half of a fingerprint as a long."""
    part = lambda at: F.conv(F.substring(fingerprint, 16 * which + at, 8), 16, 10).cast("long")
    return F.shiftleft(part(1), 32).bitwiseOR(part(9))


def differing_bits(a: str, b: str) -> Column:
    """In how many of the 128 bits two fingerprints differ."""
    return sum(F.bit_count(half(a, i).bitwiseXOR(half(b, i))) for i in range(2))


def likeness(a: str, b: str) -> Column:
    """The share of equal bits, from 0 to 1; texts without a common term have about one half."""
    return 1 - differing_bits(a, b) / (2 * HALF_BITS)


def within_radius(queries: DataFrame, candidates: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs of different fingerprints of the two tables (fingerprint) that differ in at most ``radius`` bits.

    Equal fingerprints are combined first, so copies cost one row.  Each table of
    blocks puts another part of the bits in front; ``radius`` is at most 31.
    """
    width = 32 // (radius + 1)
    tables = lambda df, name: df.select(F.col("fingerprint").alias(name)).where(f"{name} is not null").distinct().select(
        name, F.posexplode(F.array(*(F.substring(name, 1 + width * i, width if i < radius else 32) for i in range(radius + 1)))).alias("block", "bits"))
    pairs = tables(queries, "fingerprint").join(tables(candidates, "near"), ["block", "bits"])
    return (pairs.where("fingerprint <> near").select("fingerprint", "near", differing_bits("fingerprint", "near").alias("bits"))
            .where(F.col("bits") <= radius).distinct())


def successors(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next greater one; the last is followed by the first."""
    ids = dense_key(docs.where("doc_id is not null").select("doc_id").distinct(), "place", ["doc_id"]).checkpoint()
    after = ids.select(F.col("doc_id").alias("next_id"), (F.col("place") - 1).alias("place"))
    first = ids.agg(F.min("doc_id").alias("next_id"), F.max("place").alias("place"))
    return ids.join(after.where("place > 0").union(first), "place").select("doc_id", "next_id")


def with_next_start(docs: DataFrame, share: int = 4) -> DataFrame:
    """``docs`` (doc_id, text) with ``edited``: the last 1/``share`` of the text replaced by the start of the next document's.

    A null text is empty.  Of rows that share a doc_id the smallest text stands for the
    next document.  Rows without doc_id are left out, as they have no next one.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    taken = texts.select("doc_id", F.floor(F.length("text") / share).alias("taken")).groupBy("doc_id").agg(F.max("taken").alias("taken"))
    wanted = successors(docs).join(taken, "doc_id").select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), "next_id", "taken")
    starts = (texts.join(wanted, "doc_id").groupBy(F.col("for_id").alias("doc_id"), "next_id")
              .agg(F.min(F.expr("substring(text, 1, int(taken))")).alias("head")))
    return texts.join(starts, "doc_id").select(
        "doc_id", "next_id", "text", F.length("text").cast("long").alias("n_chars"),
        F.expr(f"concat(substring(text, 1, length(text) - int(length(text) / {share})), substring(head, 1, int(length(text) / {share})))").alias("edited"))


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how like they are to each other and to the next document's."""
    checkpoint_root(spark)
    edited = with_next_start(read_table(spark, root, "documents"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "form"]
    forms = edited.select("doc_id", "next_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                          F.posexplode(F.array("text", "edited")).alias("form", "text"))
    pick = lambda form, name: F.max(F.when(F.col("form") == form, F.col("fingerprint"))).alias(name)
    found = fingerprints(forms, keys).groupBy(keys[:4]).agg(pick(0, "fingerprint"), pick(1, "edited_fingerprint")).checkpoint()
    after = found.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return found.join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"))
