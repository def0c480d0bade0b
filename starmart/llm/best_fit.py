"""Best-two-fit packing of tokenised documents into as few sequences as possible.

Which documents can share a sequence depends on their lengths alone, and there
are at most as many lengths as a sequence has tokens.  So the packing is planned
over one count per length, however many documents there are:

1. Documents are tokenised once and stored; only those longer than a sequence
   are cut.  Each piece knows its place among the pieces of its length.
2. A sequence is filled greedily, longest piece first.  While a gap is left, its
   shortest piece gives way to two others that fill the gap more tightly.  The
   sequence so found is repeated as often as the counts allow.
3. Every piece looks up its sequence and offset by its length and place.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.blocks import text_blocks
from starmart.llm.packing import BLOCK_BYTES, TOKENIZER_FILE, encoder
from starmart.session import scratch_path
from starmart.sources import read_table

END_ID = 0
SIZE = 2048
BROADCAST_ROWS = 1 << 19  # about 170 bytes each once they are broadcast

PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, place long"
PLAN = "length int, first long, each long, sequences long, sequence_id long, offset long"


def cut_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """Token ids of every document in pieces of ``size``, of which the first may be shorter.

    ``place`` counts the pieces of one length within the task ``part``.
    """
    names = [x.split()[0] for x in PIECES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file), np.asarray([end_id], "<u4").tobytes()
        part, places = TaskContext.get().partitionId(), Counter()
        for rows, texts in text_blocks(batches, block_bytes=BLOCK_BYTES):
            made = []
            for doc, ids in zip(rows.column("doc_id").to_pylist(), encode(texts)):
                ids += end
                start, stop = 0, (len(ids) // 4 - 1) % size + 1
                for piece in range(-(-len(ids) // (4 * size))):
                    length = stop - start
                    made.append((doc, piece, start, length, ids[4 * start:4 * stop], part, places[length]))
                    places[length] += 1
                    start, stop = stop, stop + size
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fill_sequence(left: Counter, lengths: list[int], size: int) -> Counter:
    """Lengths of one sequence, from ``left`` pieces of each of the ascending ``lengths``."""
    chosen, gap = Counter(), size
    at = len(lengths) - 1
    while at >= 0 and gap:
        at = min(at, bisect_right(lengths, gap) - 1)
        if at >= 0:
            fits = min(gap // lengths[at], left[lengths[at]])
            chosen[lengths[at]] += fits
            gap -= fits * lengths[at]
            at -= 1
    while gap:
        least = min(chosen)
        two = tightest_pair(left, chosen, lengths, gap + least)
        if sum(two) <= least:
            break
        gap -= sum(two) - least
        chosen[least] -= 1
        chosen.update(two)
        chosen = +chosen
    return chosen


def tightest_pair(left: Counter, chosen: Counter, lengths: list[int], room: int) -> tuple[int, ...]:
    """The two unpacked pieces with the greatest sum up to ``room``, or nothing."""
    unpacked = [n for n in lengths[:bisect_right(lengths, room)] if left[n] > chosen[n]]
    best, low, high = (), 0, len(unpacked) - 1
    while low <= high:
        a, b = unpacked[low], unpacked[high]
        if a + b > room:
            high -= 1
            continue
        if a + b > sum(best) and (low < high or left[a] > chosen[a] + 1):
            best = (a, b)
        low += 1
    return best


def plan_sequences(counts: dict[int, int], size: int) -> Iterator[tuple]:
    """Rows of PLAN: which pieces of a length, by their number, lie where in which sequences.

    Each round uses a length up, or leaves fewer of it than one sequence took,
    so the work does not grow with the number of documents.
    """
    left, used, sequence = Counter(counts), Counter(), 0
    lengths = sorted(n for n in left if left[n])
    while lengths:
        chosen, offset = fill_sequence(left, lengths, size), 0
        times = min(left[n] // chosen[n] for n in chosen)
        for n in sorted(chosen, reverse=True):
            yield n, used[n], chosen[n], times, sequence, offset
            offset += n * chosen[n]
            used[n] += times * chosen[n]
            left[n] -= times * chosen[n]
            if not left[n]:
                lengths.remove(n)
        sequence += times


def pack_tightly(docs: DataFrame, tokenizer_file: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their ids, their sequence and their offset there.

    A null or empty text is its end id alone.  Rows with the same doc_id, or
    none, are packed as documents of their own.  Other columns are ignored, and
    no documents give no pieces.  The pieces are stored in shared storage first,
    so that their places stay the same when a task runs again.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType
    stored = scratch_path(spark, "pieces")
    cut_pieces(docs, tokenizer_file, size, end_id).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    counts = pieces.groupBy("part", "length").count()
    totals = {r["length"]: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    plan = spark.createDataFrame(list(plan_sequences(totals, size)), PLAN)
    # Pieces of a length are numbered over all parts: those of earlier parts come first.
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranges = counts.withColumn("before", before).join(plan, "length").where(
        "before < first + each * sequences and before + count > first").drop("count").checkpoint()
    if ranges.count() <= BROADCAST_ROWS:  # then the ids need no shuffle
        ranges = F.broadcast(ranges)
    number = F.col("before") + F.col("place") - F.col("first")
    return (pieces.join(ranges, ["part", "length"]).where(number.between(0, F.expr("each * sequences - 1")))
            .select(F.col("doc_id").cast(kind), "piece", "start", F.col("length").cast("long"), "ids",
                    (F.col("sequence_id") + F.floor(number / F.col("each"))).alias("sequence_id"),
                    (F.col("offset") + number % F.col("each") * F.col("length")).alias("offset")))


def run_tight_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document in as few sequences of at most 2048 tokens as found, one row per piece.

    The tokenizer defaults to the 50k byte-level one in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_tightly(read_table(spark, root, "documents"), tokenizer_file)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
