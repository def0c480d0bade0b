"""Runs of repeated words in texts, found with suffix trees, and texts with their repetitions collapsed.

A run is a longest stretch of words that repeats with a smallest period: every
word equals the one a period before it, and the stretch holds two periods or more.

1. Hashes of word sequences show where a sequence comes back after at most twice
   its length.  Every run lies in such a region, and most texts have none.
2. Ukkonen's algorithm builds the suffix tree of the regions and the one of
   their reversal.  A tour of a tree visits its leaves in order; the depth of the
   lowest common ancestor of two leaves is how far their suffixes agree, which a
   table of minima gives at once for any two.
3. Every run holds its Lyndon root, which ends where the next smaller suffix
   begins, in the order of words or in the reverse order.  Both candidates of
   each place are extended in both directions as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import PrefixHash, mix, text_blocks, utf8

LEAST_WORDS = 12
TREE_WORDS = 1 << 17
BLANK = np.isin(np.arange(256), [*range(9, 14), 32])

RUNS = "doc_id {}, runs array<struct<start:long,length:long,period:long>>, n_words long, collapsed string"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between blanks, and the number of the first word of each text."""
    data, texts_at = utf8(texts)
    inside = np.concatenate(([False], ~BLANK[data], [False]))
    heads, tails = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = texts_at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    heads[cuts] |= inside[cuts + 1]
    tails[cuts - 1] |= inside[cuts]
    start = np.flatnonzero(heads)
    return mix(PrefixHash(data)(start, np.flatnonzero(tails) + 1)), np.searchsorted(start, texts_at)


def repeated_regions(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Word ranges [start, stop) that hold every run of ``least`` words or more; none spans two texts.

    A run with a period from ``size`` up to twice that repeats each of its
    sequences of ``size`` words within that distance.  The first size also
    serves all shorter periods, as it is half of the shortest run.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    stop, hashes = first[1:][text], PrefixHash(words)
    edges, size = np.zeros(len(words) + 1, np.int64), max(1, least // 2)
    at = np.arange(len(words))
    while len(at):
        at = at[at + size <= stop[at]]
        key = mix(hashes(at, at + size) + text[at].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        here, there = at[order[:-1]][same], at[order[1:]][same]
        near = there - here < 2 * size
        np.add.at(edges, here[near], 1)
        np.add.at(edges, there[near] + size, -1)
        at, size = np.unique(np.concatenate((here, there))), 2 * size
    covered = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
    border = np.zeros(len(words) + 1, bool)
    border[first] = True
    starts = np.flatnonzero(covered[1:] & (border | ~covered[:-1]))
    stops = np.flatnonzero(covered[:-1] & (border | ~covered[1:]))
    return np.stack((starts, stops), axis=1)


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers whose last one is unique.

    ``rank`` is the place of each suffix in sorted order, and ``agree`` tells
    how many numbers two suffixes have in common at their start.
    """

    def __init__(self, symbols: list[int]):
        keys, nodes, begin, end, suffix = self.build(symbols)
        self.tour(len(symbols), max(symbols) + 1, keys, nodes, begin, end, suffix)

    @staticmethod
    def build(symbols: list[int]) -> tuple[np.ndarray, np.ndarray, list[int], list[int], list[int]]:
        """Children by parent and first symbol; the range of symbols above each node; the suffix of each leaf."""
        width, length = max(symbols) + 1, len(symbols)
        child: dict[int, int] = {}
        begin, end, link, suffix = [0], [0], [0], [-1]
        node = edge = depth = leaves = 0  # the active point: ``depth`` symbols below ``node``, from ``edge`` on
        for at, symbol in enumerate(symbols):
            waiting = 0  # the inner node made last, which still lacks its link
            while leaves <= at:
                if not depth:
                    edge = at
                key = node * width + symbols[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    begin.append(at)
                    end.append(length)
                    link.append(0)
                    suffix.append(leaves)
                    if waiting:
                        link[waiting], waiting = node, 0
                else:
                    span = end[below] - begin[below]
                    if depth >= span and suffix[below] < 0:
                        node, edge, depth = below, edge + span, depth - span
                        continue
                    split = begin[below] + depth
                    if symbols[split] == symbol:
                        if waiting:
                            link[waiting] = node
                        depth += 1
                        break
                    inner = len(begin)
                    child[key] = inner
                    child[inner * width + symbol], child[inner * width + symbols[split]] = inner + 1, below
                    begin += begin[below], at
                    end += split, length
                    link += 0, 0
                    suffix += -1, leaves
                    begin[below] = split
                    if waiting:
                        link[waiting] = inner
                    waiting = inner
                leaves += 1
                if node:
                    node = link[node]
                elif depth:
                    depth, edge = depth - 1, leaves
        return np.fromiter(child.keys(), np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child)), begin, end, suffix

    def tour(self, length: int, width: int, keys: np.ndarray, nodes: np.ndarray, begin: list[int], end: list[int],
             suffix: list[int]) -> None:
        """Visit the leaves in order, with the depth of the highest node passed since the leaf before."""
        order = np.argsort(keys)[::-1]
        parents, below = keys[order] // width, nodes[order].tolist()
        ends = np.searchsorted(-parents, -np.arange(len(begin)), "right").tolist()
        starts = np.searchsorted(-parents, -np.arange(len(begin)), "left").tolist()
        leaves, passed, stack = [], [], [(0, 0, 0)]
        while stack:
            node, above, highest = stack.pop()
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                passed.append(highest)
                continue
            depth = above + end[node] - begin[node]
            children = below[starts[node]:ends[node]]
            stack += [(x, depth, depth) for x in children[:-1]]
            stack.append((children[-1], depth, highest))
        self.rank = np.empty(length, np.int64)
        self.rank[leaves] = np.arange(length)
        self.minima = [np.array(passed, np.int32)]
        while 2 << len(self.minima) <= 2 * length:
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of suffixes ``a`` and ``b``, which differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for i in np.unique(level):
            at = level == i
            out[at] = np.minimum(self.minima[i][low[at]], self.minima[i][high[at] - (1 << int(i))])
        return out


def next_smaller(rank: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank, or -1."""
    out, open_ = [-1] * len(rank), []
    for at, value in enumerate(rank):
        while open_ and rank[open_[-1]] > value:
            out[open_.pop()] = at
        open_.append(at)
    return np.array(out)


def runs_of(symbols: list[int], least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of ``least`` symbols or more as rows (start, length, period), ordered so; the last symbol is unique."""
    tree, reverse = SuffixTree(symbols), SuffixTree([*symbols[-2::-1], symbols[-1]])
    size, found = len(symbols), []
    for rank in (tree.rank, -tree.rank):
        until = next_smaller(rank.tolist())
        root = np.flatnonzero(until >= 0)
        until = until[root]
        ahead, back = tree.agree(root, until), np.zeros(len(root), np.int64)
        inner = root > 0
        back[inner] = reverse.agree(size - 1 - root[inner], size - 1 - until[inner])
        length, period = until + ahead - root + back, until - root
        good = length >= np.maximum(2 * period, least)
        found.append(np.stack((root - back, length, period), axis=1)[good])
    return np.unique(np.concatenate(found), axis=0)


def runs_in_block(texts: pa.Array, least: int = LEAST_WORDS) -> tuple[list[list[bytes]], list[np.ndarray]]:
    """The words of every text of a block, and its runs with word numbers of that text."""
    words = [t.encode().split() for t in texts.to_pylist()]
    hashes, first = word_hashes(texts)
    regions = repeated_regions(hashes, first, least)
    text = np.searchsorted(first, regions[:, 0], "right") - 1
    found: list[list[np.ndarray]] = [[] for _ in words]
    waiting, total = [], 0
    for region, (number, start, stop) in enumerate(zip(text.tolist(), *(regions - first[text][:, None]).T.tolist())):
        waiting.append((number, start, stop))
        total += stop - start
        if total >= TREE_WORDS or region == len(regions) - 1:
            ids: dict[bytes, int] = {}
            symbols, places = [], []
            for number, start, stop in waiting:  # each region ends with a number of its own
                places.append(len(symbols))
                symbols += [ids.setdefault(w, len(ids)) for w in words[number][start:stop]]
                symbols.append(ids.setdefault(len(places), len(ids)))
            runs = runs_of(symbols, least)
            for (number, start, _), place, own in zip(waiting, places, np.split(runs, np.searchsorted(runs[:, 0], places[1:]))):
                found[number].append(own + [start - place, 0, 0])
            waiting, total = [], 0
    return words, [np.concatenate(x) if x else np.zeros((0, 3), np.int64) for x in found]


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by blanks, without those that lie in a run behind its first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its ``runs``, ordered by start, ``n_words``, and the text ``collapsed``.

    Words are separated by ASCII blanks and line breaks and compared byte by
    byte; runs have at least ``least`` words.  A null or empty text has no words
    and no runs.  Every row counts by itself, so doc_id may repeat or be null.
    Other columns are ignored.  Rows stay in their partitions.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words, runs = runs_in_block(texts, least)
            flat = np.concatenate(runs)
            listed = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], [f.name for f in kind.value_type]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), listed, pa.array(map(len, words), pa.int64()), pa.array(map(collapse, words, runs), pa.string())],
                ["doc_id", "runs", "n_words", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(find, RUNS.format(docs.schema["doc_id"].dataType.simpleString()))


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per row of ``find_runs``: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of several longest runs the first counts, then the one with the shortest
    period.  The exponent is how often its period fits, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
