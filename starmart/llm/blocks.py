"""Arrow batches in bounded blocks of text, and vectorised hashes of their bytes and words.

Hashes are polynomials modulo 2**64 over prefix sums, so the hash of any byte
range costs two look-ups.  A word is a run of ASCII letters, digits and
non-ASCII characters; ASCII letters count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
BASE = 0x2545F4914F6CDD1D
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER_BYTE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches with their texts (null: empty), each of ``block_bytes`` or one row."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + block_bytes, "right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of the texts, and where each text starts (one more at the end)."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class PrefixHash:
    """Hashes of byte ranges ``[start, stop)`` of one array, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        if len(_powers[0]) <= len(data):
            for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
                near = np.array([pow(base, n, 1 << 64) for n in range(4096)], np.uint64)
                far = np.array([pow(base, n, 1 << 64) for n in range(0, len(data) + BLOCK_BYTES, 4096)], np.uint64)
                _powers[i] = np.multiply.outer(far, near).ravel()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * _powers[1][start]


class Words:
    """The words of a block of texts: byte ranges, hashes, and the first word of each text."""

    def __init__(self, texts: pa.Array):
        data, texts_at = utf8(texts)
        data = LOWER_BYTE[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = WORD_BYTE[data]
        heads = inside[1:-1] & ~inside[:-2]
        tails = inside[1:-1] & ~inside[2:]
        cuts = texts_at[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        heads[cuts] |= inside[cuts + 1]
        tails[cuts - 1] |= inside[cuts]
        self.data, self.texts_at = data, texts_at
        self.start, self.stop = np.flatnonzero(heads), np.flatnonzero(tails) + 1
        self.range_hash = PrefixHash(data)
        self.hash = mix(self.range_hash(self.start, self.stop))
        self.first = np.searchsorted(self.start, texts_at)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``size`` words in a row, and the first one of each text.

        A shorter text that has words gives one shingle of all its words.
        """
        counts = np.diff(self.first)
        padded = np.concatenate((self.hash, np.zeros(size, np.uint64)))
        long = np.maximum(counts - size + 1, 0)
        first = np.concatenate(([0], np.cumsum(np.where(long > 0, long, counts > 0))))
        at = np.arange(first[-1]) - np.repeat(first[:-1] - self.first[:-1], np.diff(first))
        have = np.minimum(np.repeat(counts, np.diff(first)), size)
        out = np.zeros(len(at), np.uint64)
        for i in range(size):
            out = mix(out * np.uint64(BASE) + np.where(i < have, padded[at + i], np.uint64(i)))
        return out, first
