"""Byte-level BPE with a local rank file: texts to token ids and back to bytes.

Ids travel as little-endian unsigned 32-bit integers in a binary column, so
hashing, counting and storing them stays in Spark SQL.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import text_blocks
from starmart.sources import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PART_CHARS = 1 << 18
# Between a visible character and a blank every match of the split pattern ends,
# so the two sides encode alone as they do together.
SAFE_CUT = re.compile(r"(?<=\S) ")
# What \s means in the split pattern; the blanks of ``re`` are a few more.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@cache
def encoding(rank_file: str, split_pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=split_pattern, mergeable_ranks=ranks,
                             special_tokens={})


def parts(text: str, part_chars: int) -> Iterator[tuple[str, bool]]:
    """The text cut at safe boundaries into parts of about that length, and whether a part is one match of the split pattern.

    The pattern takes a run of blanks as one match, but leaves its last blank to the
    visible character that follows.  Very long runs are cut out, as matching them
    needs more stack than there is.
    """
    start = 0
    if len(text) > part_chars:
        for run in re.finditer(f"[{BLANKS}]{{{part_chars},}}", text):
            yield from ((part, False) for part in short_parts(text[start:run.start()], part_chars))
            start = run.end() - (run.end() < len(text))
            yield text[run.start():start], True
    yield from ((part, False) for part in short_parts(text[start:], part_chars))


def short_parts(text: str, part_chars: int) -> Iterator[str]:
    start = 0
    while len(text) - start > part_chars and (cut := SAFE_CUT.search(text, start + part_chars)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(docs: DataFrame, rank_file: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ``ids``; null and empty texts have no ids.

    One row per input row.  Special tokens are never made from text.  A text
    without a safe boundary is encoded in one part.
    """
    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = (encoding(rank_file), encoding(rank_file, "(?s).+"))
        for rows, texts in text_blocks(batches):
            found = [b"".join(np.asarray(encoders[whole].encode_ordinary(p), "<u4").tobytes() for p, whole in parts(t, part_chars))
                     for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, pa.binary())],
                                             ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(ids, f"doc_id {kind}, ids binary")


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the raw bytes that the ids stand for, as ``decoded``.

    Bytes and not text: ids may end inside a character.  Null ids give no bytes.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(rank_file)
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                raw = [bpe.decode_bytes(np.frombuffer(x or b"", "<u4").tolist()) for x in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(raw, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, ids binary, decoded binary")


def run_bpe_round_trip(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document: number of ids and digests of the ids and of the decoded bytes.

    The rank file defaults to the multilingual one in the folder TOKENIZER_DIR.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = encode(read_table(spark, root, "documents"), rank_file)
    return decode(tokens, rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
