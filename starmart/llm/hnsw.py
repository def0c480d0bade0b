"""Approximate nearest neighbours with a navigable small-world graph per shard.

Equal vectors are combined and the distinct ones dealt into shards of a fixed
size.  Each shard gets a hierarchical graph, stored as one row of flat arrays:
in every layer each vector keeps links to near neighbours in different
directions.  A search goes down the layers in each shard, and the shards'
results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root
from starmart.sources import read_table

NEAREST = 10
SHARD_ROWS = 4096
QUERY_ROWS = 512
SHARE_BLOCKS = 32
LINKS, POOL = 16, 48
LAYER_SHARE = 16
BEAM = 96


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def layer_links(vectors: np.ndarray) -> np.ndarray:
    """Up to twice ``LINKS`` neighbours of each vector, -1 where there are fewer.

    From its nearest vectors each one keeps those that are nearer to it than to
    any neighbour kept before, then the nearest of the rest; links go both ways.
    """
    count = len(vectors)
    near = min(POOL, count - 1)
    out = np.full((count, 2 * LINKS), -1, np.int32)
    if near < 1:
        return out
    chosen = np.empty((count, min(LINKS, near)), np.int64)
    for rows in np.array_split(np.arange(count), count // 256 + 1):
        apart = distances(vectors[rows], vectors)
        apart[np.arange(len(rows)), rows] = np.inf
        pool = np.argpartition(apart, near - 1, axis=1)[:, :near]
        pool = np.take_along_axis(pool, np.argsort(np.take_along_axis(apart, pool, 1), axis=1), 1)
        own = np.take_along_axis(apart, pool, 1)
        points = vectors[pool]
        squares = (points * points).sum(2)
        mutual = squares[:, :, None] + squares[:, None] - 2 * points @ points.transpose(0, 2, 1)
        hidden = np.zeros((len(rows), near), bool)
        for k in range(near):
            hidden[:, k + 1:] |= ~hidden[:, k, None] & (mutual[:, k, k + 1:] < own[:, k + 1:])
        first = np.argsort(hidden, axis=1, kind="stable")[:, :chosen.shape[1]]
        chosen[rows] = np.take_along_axis(pool, first, 1)
    source = np.repeat(np.arange(count), chosen.shape[1])
    target = chosen.ravel()
    rank = np.tile(np.arange(chosen.shape[1]), count)
    ends = np.concatenate((source, target)), np.concatenate((target, source))
    rank = np.concatenate((rank, rank + chosen.shape[1]))
    _, new = np.unique(ends[0] * count + ends[1], return_index=True)
    order = new[np.lexsort((rank[new], ends[0][new]))]
    start = np.searchsorted(ends[0][order], np.arange(count))
    place = np.arange(len(order)) - start[ends[0][order]]
    fit = place < out.shape[1]
    out[ends[0][order][fit], place[fit]] = ends[1][order][fit]
    return out


def build(vectors: np.ndarray, seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top: the vectors in each, and their links by place in the layer."""
    layers, members = [], np.arange(len(vectors))
    rng = np.random.default_rng(seed)
    while True:
        layers.append((members, layer_links(vectors[members])))
        if len(members) <= 2 * LAYER_SHARE:
            return layers[::-1]
        members = np.sort(rng.choice(members, len(members) // LAYER_SHARE, replace=False))


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    """The nearest vectors that each query reaches from its entries, nearest first, -1 where there are fewer."""
    rows = np.arange(len(queries))[:, None]
    beam = max(beam, entry.shape[1])
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True

    def measured(found: np.ndarray) -> np.ndarray:
        fresh = ~seen[rows, found]
        order = np.sort(np.where(fresh, found, -1), axis=1)
        order[:, 1:][order[:, 1:] == order[:, :-1]] = -1
        seen[rows, order] = True
        apart = ((vectors[order] - queries[:, None]) ** 2).sum(2)
        return order, np.where(order < 0, np.inf, apart)

    best, apart = measured(entry)
    done = np.zeros(best.shape, bool)
    while True:
        waiting = np.where(done | (best < 0), np.inf, apart)
        next_ = np.argsort(waiting, axis=1)[:, :4]
        open_ = np.take_along_axis(waiting, next_, 1) < np.inf
        if not open_.any():
            break
        np.put_along_axis(done, next_, True, 1)
        chosen = np.where(open_, np.take_along_axis(best, next_, 1), -1)
        found = np.where(chosen[:, :, None] < 0, -1, links[chosen]).reshape(len(queries), -1)
        more, further = measured(found)
        best, apart = np.concatenate((best, more), 1), np.concatenate((apart, further), 1)
        done = np.concatenate((done, np.zeros(more.shape, bool)), 1)
        order = np.argsort(apart, axis=1, kind="stable")[:, :beam]
        best, apart, done = (np.take_along_axis(x, order, 1) for x in (best, apart, done))
    order = np.argsort(apart, axis=1, kind="stable")
    return np.where(np.isinf(np.take_along_axis(apart, order, 1)), -1, np.take_along_axis(best, order, 1))


def search(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, nearest: int) -> np.ndarray:
    """The nearest vectors found for each query, going down the layers."""
    entry = np.tile(np.arange(len(layers[0][0])), (len(queries), 1))
    for i, (members, links) in enumerate(layers):
        last = i == len(layers) - 1
        found = beam_search(vectors[members], links, queries, entry, max(BEAM, 2 * nearest) if last else LINKS)
        if not last:
            entry = np.where(found < 0, -1, np.searchsorted(layers[i + 1][0], members[found]))
    return found[:, :nearest]


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) without ids or vectors that are null or zero, or hold null or non-finite values."""
    value = F.col("embedding")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where("vec_id is not null and embedding is not null").select("vec_id", value.cast("array<double>").alias("embedding"))
            .where(~bad & F.exists(value, lambda x: x != 0)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """For each row of ``queries`` its nearest rows of ``vectors`` (both vec_id, embedding) by Euclidean distance.

    Returns query_id, rank from 1, vec_id and ``score``, the distance; ties go
    to the smaller vec_id, and a row is never its own neighbour.  Copies of a
    vector are combined in the graph and listed one by one in the result.  Only
    vectors of a query's own length are compared.  Unusable vectors take no part.
    """
    checkpoint_root(vectors.sparkSession)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    members = (usable(vectors).dropDuplicates(["vec_id"]).withColumn("copy", F.row_number().over(copies))
               .where(F.col("copy") <= nearest + 1).withColumn("point", F.first("vec_id").over(copies)).checkpoint())
    points = members.where("copy = 1").withColumn("size", F.size("embedding"))
    shards = points.count() // SHARD_ROWS + 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")

    def index(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        found = np.stack(rows.column("embedding").to_numpy())
        layers = build(found)
        return pa.table({"shard": rows.column("shard")[:1], "size": rows.column("size")[:1], "ids": binary([rows.column("vec_id").to_numpy()]),
                         "vectors": binary([found]), "layers": pa.array([[m.astype("<i4").tobytes() for m, _ in layers]]),
                         "links": pa.array([[n.tobytes() for _, n in layers]])})

    def block(rows: pa.Table) -> pa.Table:
        return pa.table({"block": rows.column("block")[:1], "size": rows.column("size")[:1], "query_ids": binary([rows.column("vec_id").to_numpy()]),
                         "queries": binary([np.stack(rows.column("embedding").to_numpy())])})

    def binary(arrays: list[np.ndarray]) -> pa.Array:
        return pa.array([a.tobytes() for a in arrays], pa.binary())

    def results(graph: pa.Table, asked: pa.Table) -> pa.Table:
        """The nearest vectors of one shard for one share of the queries, block by block."""
        parts = [pa.table({"query_id": pa.array([], pa.int64()), "point": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if len(graph) and len(asked):
            ids, layers, links, vectors, size = (graph.column(c)[0].as_py() for c in ("ids", "layers", "links", "vectors", "size"))
            ids, vectors = np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, size)
            shard_layers = [(np.frombuffer(m, "<i4").astype(np.int64), np.frombuffer(n, "<i4").reshape(-1, 2 * LINKS)) for m, n in zip(layers, links)]
            for query_ids, queries in zip(asked.column("query_ids"), asked.column("queries")):
                query_ids, queries = np.frombuffer(query_ids.as_py(), np.int64), np.frombuffer(queries.as_py()).reshape(-1, size)
                found = search(vectors, shard_layers, queries, nearest + 1)
                query, place = np.nonzero(found >= 0)
                found = found[query, place]
                apart = np.sqrt(((vectors[found] - queries[query]) ** 2).sum(1))
                parts.append(pa.table({"query_id": query_ids[query], "point": ids[found], "score": apart}))
        return pa.concat_tables(parts)

    graphs = (points.select(shard, "size", "vec_id", "embedding").groupBy("shard", "size")
              .applyInArrow(index, "shard long, size int, ids binary, vectors binary, layers array<binary>, links array<binary>").checkpoint())
    asked = usable(queries).dropDuplicates(["vec_id"]).withColumn("size", F.size("embedding"))
    blocks = asked.count() // QUERY_ROWS + 1
    shares = (blocks - 1) // SHARE_BLOCKS + 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))
    dealt = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).select("block", "size", "vec_id", "embedding")
             .groupBy("block", "size").applyInArrow(block, "block long, size int, query_ids binary, queries binary")
             .select("size", F.pmod("block", F.lit(shares)).alias("share"), "query_ids", "queries", every(shards).alias("shard")))
    # A shard is sent once per share of the queries, not once per block, and has a task of its own: searching takes far longer than reading.
    key, tasks = ["shard", "size", "share"], shards * shares
    found = (graphs.withColumn("share", every(shares)).repartition(tasks, *key).groupBy(*key)
             .cogroup(dealt.repartition(tasks, *key).groupBy(*key)).applyInArrow(results, "query_id long, point long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "point")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest + 1).drop("rank")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (best.join(members.select("point", "vec_id"), "point").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all the others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
