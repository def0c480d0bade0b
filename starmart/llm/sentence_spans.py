"""Removal of repeated passages by sliding spans of sentences and of words.

Every run of a few consecutive sentences is hashed, and the runs of all
documents are joined.  So are spans of a fixed number of words, which find
passages of fewer or longer sentences.  They begin or end with a sentence, or
begin within a long one at a word whose hash is the smallest nearby.  That
depends on the words around it alone, so a passage of 50 words holds a whole
span, the same one wherever it stands.  Words go if they lie in a
run or span that is not the first of its kind, by doc_id and then by place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.blocks import PrefixHash, Words, mix, utf8
from starmart.sources import read_table

RUN_SENTENCES = 3
#: A passage of SPAN_WORDS + LONG_SENTENCE words has a cut before its last SPAN_WORDS: a sentence's start, or the
#: smallest hash of NEARBY words in a sentence that is long wherever the passage stands.
SPAN_WORDS, LONG_SENTENCE, NEARBY = 32, 18, 16
GROUP_BYTES = 2 << 20
ENDS = np.isin(np.arange(256), list(b".!?\n"))
BLANK = np.isin(np.arange(256), list(b" \t\r\n"))


def smallest_nearby(values: np.ndarray) -> np.ndarray:
    """Which values are the smallest of some ``NEARBY`` values in a row; of equal ones all are."""
    def slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
        width = 1
        while width < NEARBY:
            step = min(width, NEARBY - width)
            values, width = pick(values[:-step], values[step:]), width + step
        return values

    if len(values) < NEARBY:
        return np.zeros(len(values), bool)
    around = np.zeros(NEARBY - 1, np.uint64)
    return slide(np.concatenate((around, slide(values, np.minimum), around)), np.maximum) == values


class Sentences:
    """The words of a block of texts, the first word of each sentence, and the hashed ranges of words."""

    def __init__(self, texts: pa.Array, run: int):
        self.words = words = Words(texts)
        ends = np.zeros(len(words.data) + 1, np.int64)
        ends[1:] = np.cumsum(ENDS[words.data] & np.append(BLANK[words.data[1:]], True)[:len(words.data)])
        heads = np.ones(len(words.start), bool)
        heads[1:] = ends[words.start[1:]] > ends[words.stop[:-1]]
        heads[words.first[:-1][words.first[:-1] < len(heads)]] = True
        self.first = np.flatnonzero(heads)
        self.text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        stops = np.append(self.first, len(heads))
        long = np.repeat(np.diff(stops) > LONG_SENTENCE, np.diff(stops))
        cuts = np.flatnonzero(heads | long & smallest_nearby(words.hash))
        spans = np.unique(np.concatenate((cuts, stops - SPAN_WORDS)))
        spans = spans[(spans >= 0) & (spans + SPAN_WORDS <= len(heads))]
        start = np.concatenate((self.first[:max(0, len(self.first) - run + 1)], spans))
        stop = np.concatenate((stops[run:], spans + SPAN_WORDS))
        whole = self.text[start] == self.text[stop - 1]
        # A run of sentences and a span can be the same words, and must not count as a repeat of each other.
        kind = np.arange(len(start)) >= len(start) - len(spans)
        self.start, self.stop = start[whole], stop[whole]
        self.hash = mix(PrefixHash(words.hash)(self.start, self.stop) ^ kind[whole].astype(np.uint64))


def remove_repeated_sentences(docs: DataFrame, run: int = RUN_SENTENCES) -> DataFrame:
    """``docs`` without repeated passages, plus ``n_sentences`` and ``n_removed``.

    Every row and column stays; columns with these names are replaced.  Null
    texts stay null.  A sentence counts as removed if any of its words went.  Rows
    that share a doc_id come in the order of their texts, null ids last.
    Documents are dealt into groups of a few megabytes, and each sends a run once,
    so a passage found everywhere costs an entry per group.
    """
    docs = docs.drop("n_sentences", "n_removed", "span_group")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.withColumn("span_group", F.pmod(F.xxhash64("doc_id"), F.lit(total // GROUP_BYTES + 1)))
    by_group = dealt.groupBy("span_group")

    def ordered(rows: pa.Table) -> tuple[pa.Table, np.ndarray, Sentences, np.ndarray]:
        """The rows in order, their ids, their sentences, and the first run of each hash."""
        ids = pc.fill_null(rows.column("doc_id").cast(pa.int64()), np.iinfo(np.int64).max)
        texts = pc.fill_null(rows.column("text"), "")
        order = pc.sort_indices(pa.table({"doc": ids, "text": texts}), [("doc", "ascending"), ("text", "ascending")])
        found = Sentences(pa.concat_arrays(texts.take(order).chunks), run)
        return rows.take(order), ids.take(order).to_numpy(), found, np.unique(found.hash, return_index=True)[1]

    def runs(rows: pa.Table) -> pa.Table:
        rows, doc, found, first = ordered(rows)
        return pa.table({"run": pa.array(found.hash[first].view(np.int64)), "span_group": pa.array(np.full(len(first), rows.column("span_group")[0].as_py(), np.int64)),
                         "doc": pa.array(doc[found.text[found.start[first]]])})

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left):
            return pa.Table.from_batches([], pa.schema([*(f for f in left.schema if f.name != "span_group"), ("n_sentences", pa.int64()), ("n_removed", pa.int64())]))
        rows, _, found, first = ordered(left)
        again = np.ones(len(found.hash), bool)
        again[first] = np.isin(found.hash[first].view(np.int64), right.column("run").to_numpy())
        words = found.words
        change = np.bincount(found.start[again], minlength=len(words.start) + 1) - np.bincount(found.stop[again], minlength=len(words.start) + 1)
        gone = np.cumsum(change)[:-1] > 0
        cut_into = np.add.reduceat(gone.astype(np.int64), found.first) > 0 if len(gone) else gone
        of_text = np.searchsorted(found.first, words.first)
        removed = np.diff(np.append(0, np.cumsum(cut_into))[of_text])
        texts = rows.column("text").to_pylist()
        data, _ = utf8(pa.concat_arrays(pc.fill_null(rows.column("text"), "").chunks))
        for i in np.flatnonzero(removed):
            at = slice(words.first[i], words.first[i + 1])
            edges = np.concatenate((words.texts_at[i:i + 1], words.start[at], words.texts_at[i + 1:i + 2]))
            texts[i] = data[edges[0]:edges[-1]][np.repeat(np.append(True, ~gone[at]), np.diff(edges))].tobytes().decode()
        out = rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, rows.schema.field("text").type))
        return (out.drop_columns(["span_group"]).append_column("n_sentences", pa.array(np.diff(of_text)))
                .append_column("n_removed", pa.array(removed)))

    first = F.min(F.struct("doc", "span_group")).over(Window.partitionBy("run"))
    later = (by_group.applyInArrow(runs, "run long, span_group long, doc long").withColumn("first", first)
             .where("span_group <> first.span_group").select("span_group", "run"))
    fields = [T.StructField(n, T.LongType()) for n in ("n_sentences", "n_removed")]
    return by_group.cogroup(later.groupBy("span_group")).applyInArrow(cut, T.StructType([*docs.schema, *fields]))


def run_repeated_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of three sentences and the long passages that an earlier place already holds."""
    return remove_repeated_sentences(read_table(spark, root, "documents").select("doc_id", "text"))
