"""Packing of tokenised documents into training sequences of several lengths.

Every document is routed to the shortest context size that holds it; longer
ones are cut into whole windows of the longest size first.  Each size packs its
documents, longest first, and fills the gap that a window keeps with documents
of shorter sizes, then with a cut piece.  Windows are always full, so there is
no padding; what is left at the end of a partition goes into windows of powers
of two.  Windows of one size form step groups with the same number of tokens.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.blocks import text_blocks
from starmart.sources import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
SIZES = (256, 512, 1024, 2048)
POOL_TOKENS = 1 << 20
STEP_TOKENS = 1 << 15

BLOCK_BYTES = 4 << 20
# With no two blanks in a row, the tokenizer always splits before a blank and
# before a line break, so the units between them encode alone as in the text.
BLANKS = re.compile(r"\s\s")
JOINED_UNITS = 1000
ENCODED_CHARS = 1 << 17

PIECES = ("doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long, step_group long")


class Encoder:
    """Texts to ids as little-endian bytes; a unit that a block of texts repeats is encoded once.

    Strings of special tokens count as plain text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        tokens = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(tokens.values()) + 1, bool)  # ids of tokens that begin with a blank
        self.begins[[i for token, i in tokens.items() if token[0] == "\u0120"]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; few texts at a time, as the library's results take far more memory than ids."""
        sizes, out = np.cumsum([len(t) for t in texts]), []
        for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // ENCODED_CHARS)) + 1) if texts else ():
            found = self.tokenizer.encode_batch_fast(texts[some[0]:some[-1] + 1], add_special_tokens=False)
            out += [np.asarray(x.ids, "<u4").tobytes() for x in found]
        return out

    def encode_units(self, units: pa.Array) -> pa.Array:
        """Units that follow a blank go many at a time and are cut where a token begins with a blank."""
        after_blank = pc.and_(pc.and_(pc.not_equal(units, ""), pc.invert(pc.starts_with(units, "\n"))),
                              pc.equal(pc.utf8_rtrim_whitespace(units), units))
        plain, others = units.filter(after_blank).to_pylist(), units.filter(pc.invert(after_blank)).to_pylist()
        joined = b"".join(self.encode([" " + " ".join(plain[i:i + JOINED_UNITS])
                                       for i in range(0, len(plain), JOINED_UNITS)]))
        cuts = 4 * np.append(np.flatnonzero(self.begins[np.frombuffer(joined, "<u4")]), len(joined) // 4)
        if len(cuts) != len(plain) + 1:
            raise ValueError("the tokenizer does not split before every blank")
        ids = pa.Array.from_buffers(pa.binary(), len(plain), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(joined)])
        # Two line breaks mark the start of a text, which no blank precedes.
        alone = [u[2:] if u.startswith("\n\n") else u if u.startswith("\n") else " " + u for u in others]
        mask = after_blank.to_numpy(zero_copy_only=False)
        place = np.where(mask, np.cumsum(mask) - 1, len(plain) + np.cumsum(~mask) - 1)
        return pa.concat_arrays([ids, pa.array(self.encode(alone), pa.binary())]).take(pa.array(place))

    def __call__(self, texts: pa.Array) -> list[bytes]:
        whole = {i: t for i, t in enumerate(texts.to_pylist()) if BLANKS.search(t)}
        if whole:
            texts = pc.if_else(pa.array([i in whole for i in range(len(texts))]), "", texts)
        marked = pc.binary_join_element_wise("\n\n", pc.replace_substring(texts, "\n", " \n"), "")
        parts = pc.split_pattern(marked, " ")
        units = parts.flatten().dictionary_encode()
        ids = self.encode_units(units.dictionary).take(units.indices)
        out = pc.binary_join(pa.ListArray.from_arrays(parts.offsets, ids), b"").to_pylist()
        for i, encoded in zip(whole, self.encode(list(whole.values()))):
            out[i] = encoded
        return out


@cache
def encoder(path: str) -> Encoder:
    """One encoder per process, as reading its file takes a while."""
    return Encoder(path)


class Packer:
    """Packs pieces (length, doc, start, ids, doc_tokens) of one partition into full windows."""

    def __init__(self, sizes: tuple[int, ...], partition: int, step_tokens: int):
        self.sizes, self.step_tokens = sizes, step_tokens
        self.pool: list[tuple] = []  # sorted by length
        self.tokens = 0
        self.made: dict[int, int] = defaultdict(int)
        self.next_id = partition << 32

    def add(self, doc: int, ids: np.ndarray, key: int) -> Iterator[tuple]:
        """Whole windows of the longest size at once; the rest of the document waits in the pool."""
        longest, start = self.sizes[-1], 0
        while len(ids) - start >= longest:
            yield from self.window([(longest, key, doc, start, ids[start:start + longest], len(ids))], longest)
            start += longest
        if start < len(ids):
            insort(self.pool, (len(ids) - start, key, doc, start, ids[start:], len(ids)), key=lambda p: p[:2])
            self.tokens += len(ids) - start

    def window(self, pieces: list[tuple], size: int) -> Iterator[tuple]:
        per_step, offset = max(1, self.step_tokens // size), 0
        group = (self.next_id >> 32 << 32) + (self.made[size] // per_step) * 64 + size.bit_length()
        self.made[size] += 1
        for length, _, doc, start, ids, doc_tokens in pieces:
            yield doc, start, length, ids.tobytes(), doc_tokens, self.next_id, offset, size, group
            offset += length
        self.next_id += 1

    def fill(self, size: int) -> list[tuple]:
        """Pieces for one window: the longest that fit, then one that is cut."""
        gap, pieces = size, []
        while gap:
            at = bisect_right(self.pool, gap, key=lambda p: p[0]) - 1
            length, key, doc, start, ids, doc_tokens = self.pool.pop(max(at, 0))
            if length > gap:
                insort(self.pool, (length - gap, key, doc, start + gap, ids[gap:], doc_tokens), key=lambda p: p[:2])
                length, ids = gap, ids[:gap]
            pieces.append((length, key, doc, start, ids, doc_tokens))
            gap -= length
        self.tokens -= size
        return pieces

    def pack(self, keep: int) -> Iterator[tuple]:
        """Empty the pool down to ``keep`` tokens; 0 leaves nothing."""
        while self.tokens > keep:
            length = self.pool[-1][0]
            size = next((s for s in self.sizes if s >= length), self.sizes[-1])
            while size > self.tokens:
                size //= 2
            yield from self.window(self.fill(size), size)


def pack_documents(docs: DataFrame, tokenizer_file: str, sizes: tuple[int, ...] = SIZES,
                   end_id: int = END_ID, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their ids and their place in a sequence.

    A null or empty text is its end id alone.  Rows with the same doc_id are
    packed as documents of their own.  Partitions are packed by themselves,
    without a shuffle; ``sequence_id`` is unique over all of them.  ``sizes``
    are powers of two in ascending order.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file), np.asarray([end_id], "<u4").tobytes()
        packer, key = Packer(sizes, TaskContext.get().partitionId(), step_tokens), 0
        for rows, texts in text_blocks(batches, block_bytes=BLOCK_BYTES):
            made = []
            for doc, ids in zip(rows.column("doc_id").to_pylist(), encode(texts)):
                made += packer.add(doc, np.frombuffer(ids + end, "<u4"), key)
                key += 1
            if packer.tokens > POOL_TOKENS:
                made += packer.pack(POOL_TOKENS // 2)
            yield from batch(made)
        yield from batch(list(packer.pack(0)))

    kind = docs.schema["doc_id"].dataType
    names = [x.split()[0] for x in PIECES.split(", ")]

    def batch(made: list[tuple]) -> Iterator[pa.RecordBatch]:
        if made:
            columns = [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*made))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES.format("long"))
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def run_packed_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens, one row per piece.

    The tokenizer defaults to the 50k byte-level one in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length", "step_group")
