"""Removal of byte strings that an earlier document already holds, with hash-compared suffix sorting.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Every such string holds an anchor, the smallest of
the hashes of its short substrings, and equal strings hold equal anchors at
equal places.  So the work is dealt out by anchors:

1. Documents are dealt into groups of a few megabytes.  Each group sends the
   hashes of its anchors, once each, and learns which of them another group has.
2. Those anchors are sent with the bytes around them.  Copies inside a group
   are settled there, so a passage that a third of all documents share costs one
   entry per group and not one per document.  An anchor that is found all over, as
   in a short line that many different texts hold, would fill one task; its
   strings are dealt out one by one, by their own hash.
3. Per anchor, the suffixes of these bytes are merge-sorted.  Two suffixes are
   compared by binary search for their common extension over prefix hashes, and
   suffixes that seem equal are compared byte by byte.  In sorted order equal
   strings are neighbours, and all but the first document's copy are marked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.blocks import PrefixHash, mix, utf8
from starmart.sources import read_table

LENGTH = 50
ANCHOR_BYTES = 20
GROUP_BYTES = 2 << 20
BUCKET_BYTES = 2 << 20
#: An anchor found that often is dealt out by strings; counts below the second number are not sent.
COMMON, NOTED = 1 << 14, 4
LOW = np.uint64(0xFFFFFFFF)
PLACE = np.uint64(0xFFFFFF)

#: What is known of an anchor that is sent: place in its group and number of its windows, and how far before it they start.
ENTRY = np.dtype([("key", "<u4"), ("start", "<u4"), ("windows", "u1"), ("lead", "u1")])
SPAN = np.dtype([("start", "<u4"), ("size", "<u4")])
COUNT = np.dtype([("hash", "<u4"), ("more", "<u4")])


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 0..n-1 repeated by their counts: the number, and the place within its run."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)


def anchors(data: np.ndarray, prefix: PrefixHash, texts_at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all ``length``-byte windows inside the texts: hash, place, first and last window start, text."""
    width = length - ANCHOR_BYTES + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none, none
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = mix(prefix(at, at + ANCHOR_BYTES))
    # The smallest hash of each window, by doubling the span that is covered;
    # the low bits carry the place, so the leftmost of equal hashes wins.
    best, span = hashes & ~PLACE | at.astype(np.uint64) & PLACE, 1
    while span < width:
        step = min(span, width - span)
        best, span = np.minimum(best[:-step], best[step:]), span + step
    text, inside = expand(np.maximum(np.diff(texts_at) - length + 1, 0))
    inside += texts_at[text]
    if not len(inside):
        return none.astype(np.uint64), none, none, none, none
    place = inside + ((best[inside] - inside.astype(np.uint64)) & PLACE).astype(np.int64)
    new = np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    heads = np.flatnonzero(new)
    tails = np.concatenate((heads[1:], [len(inside)])) - 1
    return hashes[place[heads]], place[heads], inside[heads], inside[tails], text[heads]


def compare(data: np.ndarray, prefix: PrefixHash, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Signs of comparing the suffixes at ``a`` and ``b`` on ``length`` bytes: binary search for their common extension."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    while (open_ := low < high).any():
        middle = (low + high + 1) >> 1
        same = prefix(a, a + middle) == prefix(b, b + middle)
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    differ = low < length
    last = np.minimum(low, length - 1)
    return np.where(differ, data[a + last].astype(np.int64) - data[b + last], 0)


def sort_suffixes(data: np.ndarray, prefix: PrefixHash, group: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Order of the suffixes within each group (ascending, contiguous) by a bottom-up merge sort.

    All groups are merged side by side: a suffix's new place is its place in its
    own run plus its rank in the neighbouring one, found by binary search.
    """
    count = len(group)
    order = np.arange(count)
    first = np.searchsorted(group, group)
    last = np.searchsorted(group, group, "right")
    width = 1
    while (last - first).max(initial=0) > width:
        place = np.arange(count)
        run = (place - first) // width
        other = first + (run ^ 1) * width
        low = np.minimum(other, last)
        high = np.minimum(other + width, last)
        begin = low.copy()
        after = run % 2 == 1  # ties keep the left run first
        while len(todo := np.flatnonzero(low < high)):
            middle = (low[todo] + high[todo]) >> 1
            sign = compare(data, prefix, start[order[middle]], start[order[todo]], length)
            less = np.where(after[todo], sign <= 0, sign < 0)
            low[todo] = np.where(less, middle + 1, low[todo])
            high[todo] = np.where(less, high[todo], middle)
        target = first + (run & ~1) * width + (place - first) % width + (low - begin)
        merged = np.empty_like(order)
        merged[target] = order
        order, width = merged, 2 * width
    return order


def repeated_windows(data: np.ndarray, group: np.ndarray, start: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """The smallest ``doc`` that has the ``length`` bytes at each start, among the starts of its group."""
    prefix = PrefixHash(data)
    order = sort_suffixes(data, prefix, group, start, length)
    a, b = start[order[:-1]], start[order[1:]]
    near = np.flatnonzero((group[order[:-1]] == group[order[1:]]) & (prefix(a, a + length) == prefix(b, b + length)))
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    same = np.zeros(len(order), bool)
    for part in np.array_split(near, len(near) // 65536 + 1):
        same[part + 1] = (windows[a[part]] == windows[b[part]]).all(axis=1)
    heads = np.flatnonzero(~same)
    least = np.minimum.reduceat(doc[order], heads)
    out = np.empty_like(doc)
    out[order] = np.repeat(least, np.diff(np.concatenate((heads, [len(order)]))))
    return out


def same_ends(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """Whether ranges of ``length`` to twice as many bytes are equal, byte by byte."""
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    out = np.ones(len(a), bool)
    for part in np.array_split(np.arange(len(a)), len(a) // 65536 + 1):
        for shift in (0, size[part] - length):
            out[part] &= (windows[a[part] + shift] == windows[b[part] + shift]).all(axis=1)
    return out


def first_equal(data: np.ndarray, prefix: PrefixHash, entries: np.ndarray, doc: np.ndarray, first: np.ndarray,
                length: int) -> np.ndarray:
    """For each entry the one with the same anchor and bytes in the earliest document."""
    size = entries["windows"].astype(np.int64) + length - 1
    content = prefix(first, first + size) ^ mix(entries["key"].astype(np.uint64) << np.uint64(16)
                                                | entries["windows"].astype(np.uint64) << np.uint64(8) | entries["lead"])
    order = np.lexsort((doc, content))
    heads = np.flatnonzero(np.insert(content[order[1:]] != content[order[:-1]], 0, True)) if len(order) else order
    head = np.empty(len(order), np.int64)
    head[order] = np.repeat(order[heads], np.diff(np.append(heads, len(order))))
    again = np.flatnonzero(head != np.arange(len(head)))
    size = np.minimum(size, size[head])[again]
    head[again] = np.where(same_ends(data, first[again], first[head[again]], size, length), head[again], again)
    return head


def merged(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Ranges as spans, with those that touch joined."""
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order]) if len(order) else stop
    heads = np.flatnonzero(np.insert(start[1:] > stop[:-1], 0, True)) if len(order) else order
    out = np.zeros(len(heads), SPAN)
    out["start"], out["size"] = start[heads], stop[np.append(heads[1:], len(order))[:len(heads)] - 1] - start[heads]
    return out


def covered_spans(data: np.ndarray, entries: np.ndarray, doc: np.ndarray, first: np.ndarray,
                  length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that an earlier document has, as entry, first window and last window.

    ``data`` holds the bytes of the entries one after another, ``first`` where
    each begins.  Entries with equal bytes form a class, and one of each is sorted.
    """
    counts = entries["windows"].astype(np.int64)
    chosen, of_class = np.unique(first_equal(data, PrefixHash(data), entries, doc, first, length), return_inverse=True)

    window_of, step = expand(counts[chosen])
    least = doc[chosen][window_of]
    _, anchor, classes = np.unique(entries["key"][chosen], return_inverse=True, return_counts=True)
    open_ = np.flatnonzero(classes[anchor][window_of] > 1)
    if len(open_):
        lead = entries["lead"][chosen][window_of[open_]].astype(np.int64) - step[open_] + 256
        group = anchor[window_of[open_]].astype(np.int64) << 10 | lead
        order = np.argsort(group, kind="stable")
        open_ = open_[order]
        least[open_] = repeated_windows(data, group[order], first[chosen][window_of[open_]] + step[open_], least[open_], length)

    at = (np.cumsum(counts[chosen]) - counts[chosen])[of_class]
    entry, step = expand(counts)
    covered = np.flatnonzero(least[at[entry] + step] < doc[entry])
    entry, step = entry[covered], step[covered]
    new = np.ones(len(entry), bool)
    new[1:] = (entry[1:] != entry[:-1]) | (step[1:] != step[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.concatenate((begin[1:], [len(entry)])) - 1 if len(begin) else begin
    return entry[begin], step[begin], step[end]


class Group:
    """The documents of one group in a fixed order, their bytes and anchors."""

    def __init__(self, rows: pa.Table, length: int):
        rows = rows.combine_chunks()
        texts = pc.fill_null(rows.column("text"), "").combine_chunks()
        ids = pc.fill_null(rows.column("doc_id").cast(pa.int64()), np.iinfo(np.int64).max)
        order = pc.sort_indices(pa.table({"doc": ids, "text": texts}), [("doc", "ascending"), ("text", "ascending")])
        self.rows, self.doc = rows.take(order), ids.take(order).to_numpy()
        texts = texts.take(order)
        self.data, self.texts_at = utf8(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts)
        self.prefix, self.length = PrefixHash(self.data), length

    def anchors(self) -> tuple[np.ndarray, ...]:
        return anchors(self.data, self.prefix, self.texts_at, self.length)


def pieces(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for each of ``counts``: that many of the ``values``, one after another."""
    ends = np.concatenate(([0], np.cumsum(counts))) * values.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def joined(column: pa.ChunkedArray, kind: np.dtype | str) -> tuple[np.ndarray, np.ndarray]:
    """The values in all rows of a binary column, and how many each row has."""
    counts = pc.binary_length(column).to_numpy().astype(np.int64) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind), counts


def heads_of(sorted_: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.insert(sorted_[1:] != sorted_[:-1], 0, True)) if len(sorted_) else np.zeros(0, np.int64)


def sums(values: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Sums over the runs that begin at ``heads``."""
    return np.add.reduceat(values.astype(np.int64), heads) if len(heads) else np.zeros(0, np.int64)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every row and column stays; columns with these names are replaced.  A null
    text is empty.  Rows that share a doc_id don't remove from one another, and
    a null doc_id counts as later than all others.  ``length`` is 40 to 120 bytes.
    Memory follows the groups, or the longest single text.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "repeat_group")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = total // GROUP_BYTES + 1, total // BUCKET_BYTES + 1
    dealt = docs.withColumn("repeat_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))

    def hash_anchors(rows: pa.Table) -> pa.Table:
        found, counts = np.unique(Group(rows, length).anchors()[0], return_counts=True)
        bucket = ((found >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, counts, bucket = found[order], counts[order], bucket[order]
        heads = heads_of(bucket)
        noted = np.zeros(len(found), COUNT)
        noted["hash"], noted["more"] = found & LOW, counts - 1
        often = counts >= NOTED
        return pa.table({"bucket": bucket[heads], "repeat_group": np.full(len(heads), rows.column("repeat_group")[0].as_py(), np.int64),
                         "hashes": pieces(noted["hash"], np.diff(np.append(heads, len(found)))),
                         "common": pieces(noted[often], sums(often, heads))})

    def shared_anchors(rows: pa.Table) -> pa.Table:
        """Of each group's anchors those that another group has, and which of these are common."""
        hashes, sizes = joined(rows.column("hashes"), "<u4")
        noted, _ = joined(rows.column("common"), COUNT)
        values, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        shared, total = counts > 1, counts.astype(np.int64)
        np.add.at(total, np.searchsorted(values, noted["hash"]), noted["more"])
        first = np.cumsum(sizes) - sizes  # no row is without hashes
        among = lambda chosen: pieces(hashes[chosen[place]], sums(chosen[place], first))
        return rows.set_column(2, "hashes", among(shared)).set_column(3, "common", among(shared & (total >= COMMON)))

    def entries(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["bucket", "repeat_group", "docs", "entries", "data"]
        if not len(left):
            return pa.table([[]] * 5, pa.schema(list(zip(names, (pa.int64(), pa.int64(), *[pa.binary()] * 3)))))
        group = Group(left, length)
        hashes, place, begin, end, text = group.anchors()
        bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
        known = bucket << np.uint64(32) | hashes & LOW
        received = right.column("bucket").to_numpy().astype(np.uint64) << np.uint64(32)
        shared, common = (np.repeat(received, sizes) | found for found, sizes in (joined(right.column(name), "<u4") for name in ("hashes", "common")))
        order = np.lexsort((group.doc[text], hashes))
        same = hashes[order[1:]] == hashes[order[:-1]]
        local = np.zeros(len(hashes), bool)
        local[order[1:]] |= same
        local[order[:-1]] |= same
        keep = np.flatnonzero(local | np.isin(known, shared))
        out = np.zeros(len(keep), ENTRY)
        out["key"], out["start"] = hashes[keep] & LOW, begin[keep]
        out["windows"], out["lead"] = end[keep] - begin[keep] + 1, place[keep] - begin[keep]
        doc, bucket, number = group.doc[text[keep]], bucket[keep], left.column("repeat_group")[0].as_py()
        settled = doc > doc[first_equal(group.data, group.prefix, out, doc, begin[keep], length)]
        rest = np.flatnonzero(~settled)
        # The strings of a common anchor become entries of one window each, which meet where their own hash sends them.
        single = np.isin(known[keep][rest], common)
        of, step = expand(np.where(single, out["windows"][rest], 1).astype(np.int64))
        rest, single = rest[of], single[of]
        first, sent = begin[keep][rest] + step, out[rest]
        sent["start"], sent["lead"] = first, sent["lead"] - step
        sent["windows"][single] = 1
        bucket = np.where(single, mix(group.prefix(first, first + length)) % np.uint64(buckets), bucket[rest])
        bucket = bucket.astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        rest, first, sent, bucket = rest[order], first[order], sent[order], bucket[order]
        heads = heads_of(bucket)
        size = sent["windows"].astype(np.int64) + length - 1
        texts = [np.zeros(0, np.uint8)]
        for part in np.array_split(np.arange(len(sent)), len(sent) // 4096 + 1):
            of, step = expand(size[part])
            texts.append(group.data[first[part][of] + step])
        count = np.diff(np.append(heads, len(sent)))
        # The row before all others holds the spans that are settled here.
        own = merged(begin[keep][settled], end[keep][settled] + length)
        ahead = lambda bytes_, column: pa.concat_arrays([pa.array([bytes_], pa.binary()), column])
        return pa.table({"bucket": np.insert(bucket[heads], 0, number % buckets), "repeat_group": np.full(len(heads) + 1, number, np.int64),
                         "docs": ahead(b"", pieces(doc[rest], count)), "entries": ahead(b"", pieces(sent, count)),
                         "data": ahead(own.tobytes(), pieces(np.concatenate(texts), sums(size, heads)))})

    def spans(rows: pa.Table) -> pa.Table:
        # Rows without entries hold the spans that were settled in their group.
        sent = pc.greater(pc.binary_length(rows.column("entries")), 0)
        settled, rows = rows.filter(pc.invert(sent)), rows.filter(sent)
        settled = pa.table({"repeat_group": settled.column("repeat_group"), "spans": settled.column("data")})
        if not len(rows):
            return settled
        all_, sizes = joined(rows.column("entries"), ENTRY)
        doc, data = joined(rows.column("docs"), np.int64)[0], joined(rows.column("data"), np.uint8)[0]
        size = all_["windows"].astype(np.int64) + length - 1
        entry, begin, end = covered_spans(data, all_, doc, np.cumsum(size) - size, length)
        out = np.zeros(len(entry), SPAN)
        out["start"], out["size"] = all_["start"][entry] + begin, end - begin + length
        counts = np.diff(np.searchsorted(entry, np.cumsum(sizes)), prepend=0)
        found = pa.table({"repeat_group": rows.column("repeat_group"), "spans": pieces(out, counts)})
        return pa.concat_tables([settled, found])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left):
            return left.schema.empty_table()
        group = Group(left, length)
        found = np.frombuffer(b"".join(right.column("spans").to_pylist()), SPAN)
        change = np.bincount(found["start"], minlength=len(group.data) + 1).astype(np.int64)
        change -= np.bincount(found["start"].astype(np.int64) + found["size"], minlength=len(group.data) + 1)
        gone = np.cumsum(change)[:-1] > 0
        heads = gone & ~np.concatenate(([False], gone[:-1]))[:len(gone)]
        inner = group.texts_at[:-1][group.texts_at[:-1] < len(gone)]
        heads[inner] = gone[inner]
        count = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[group.texts_at])
        kept = [group.data[a:b][~gone[a:b]] for a, b in zip(group.texts_at, group.texts_at[1:])]
        out = group.rows.drop_columns(["repeat_group"])
        for name, values in (("kept", binary(kept)), ("n_bytes", np.diff(group.texts_at)), ("n_removed", count(gone)), ("n_spans", count(heads))):
            out = out.append_column(name, pa.array(values))
        return out

    by_group = dealt.groupBy("repeat_group")
    shared = (by_group.applyInArrow(hash_anchors, "bucket long, repeat_group long, hashes binary, common binary")
              .groupBy("bucket").applyInArrow(shared_anchors, "bucket long, repeat_group long, hashes binary, common binary"))
    found = (by_group.cogroup(shared.groupBy("repeat_group"))
             .applyInArrow(entries, "bucket long, repeat_group long, docs binary, entries binary, data binary")
             .groupBy("bucket").applyInArrow(spans, "repeat_group long, spans binary"))
    fields = [T.StructField("kept", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))]
    return by_group.cogroup(found.groupBy("repeat_group")).applyInArrow(cut, T.StructType([*docs.schema, *fields]))


def run_repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 50-byte strings of earlier ones: counts and a digest of what remains."""
    found = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
