"""Approximate nearest neighbours by a robust-pruned directed graph in each shard.

Equal vectors are one node, which keeps only the ids that can appear in a result.
Nodes are dealt over shards of a few thousand.  In each shard every node links to a
few others: a greedy search proposes neighbours, and pruning drops a candidate that
is much closer to a neighbour already chosen than to the node, so that links point
in different directions.  The task that builds a graph also searches all queries in it,
so that no graph is stored or sent, and the nearest of all shards win.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.storage import stored

DEGREE, BEAM, RELAXED, SEEDS = 32, 64, 1.2, 16
SHARD_NODES, SIDE_BY_SIDE = 4000, 2000  # nodes of a graph; queries that walk it together
UNITS, UNIT_SHARDS, QUERY_BLOCK = 64, 16, 200_000  # tasks wanted, most shards and queries in one


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and squared distances of the nearest found for each query, nearest first.

    All queries walk the graph side by side; each step opens the nearest node not yet opened.
    """
    n, q = len(vectors), len(queries)
    rows = np.arange(q)[:, None]
    seen = np.zeros((q, n), bool)
    start = np.unique(np.linspace(0, n - 1, SEEDS).astype(np.int64))
    ids = np.tile(start, (q, 1))
    seen[:, start] = True
    far = 2 - 2 * queries @ vectors[start].T
    opened = np.zeros(ids.shape, bool)
    while True:
        waiting = np.where(opened, np.inf, far)
        best = waiting.argmin(axis=1)
        active = np.flatnonzero(np.isfinite(waiting[np.arange(q), best]))
        if not len(active):
            order = np.argsort(far, axis=1, kind="stable")
            return ids[rows, order], far[rows, order]
        opened[active, best[active]] = True
        near = links[ids[active, best[active]]]
        new = 2 - 2 * np.matmul(vectors[near], queries[active][:, :, None])[:, :, 0]
        new[seen[active[:, None], near]] = np.inf
        seen[active[:, None], near] = True
        more = np.full((q, links.shape[1]), np.inf, far.dtype)
        more_ids = np.zeros(more.shape, np.int64)
        more[active], more_ids[active] = new, near
        ids, far = np.hstack([ids, more_ids]), np.hstack([far, more])
        opened = np.hstack([opened, np.zeros(more.shape, bool)])
        if ids.shape[1] > beam:
            keep = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            ids, far, opened = ids[rows, keep], far[rows, keep], opened[rows, keep]


def prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, relaxed: float) -> np.ndarray:
    """Up to ``DEGREE`` links for each node from its candidates (-1: none); free places link to the node itself."""
    own = vectors[nodes]
    points = vectors[candidates]
    far = 2 - 2 * np.matmul(points, own[:, :, None])[:, :, 0]
    ordered = np.sort(candidates, axis=1)
    far[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(candidates, axis=1, kind="stable")
    repeated = np.zeros(candidates.shape, bool)
    np.put_along_axis(repeated, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
    far[repeated] = np.inf
    alive, rows = far.copy(), np.arange(len(nodes))
    links = np.tile(nodes[:, None], (1, DEGREE))
    for place in range(DEGREE):
        best = alive.argmin(axis=1)
        found = np.isfinite(alive[rows, best])
        if not found.any():
            break
        links[found, place] = candidates[rows, best][found]
        between = 2 - 2 * np.matmul(points, points[rows, best][:, :, None])[:, :, 0]
        alive[found[:, None] & (relaxed**2 * between <= far)] = np.inf
        alive[rows, best] = np.inf
    return links


def build_graph(vectors: np.ndarray, seed: int = 5, batch: int = 500) -> np.ndarray:
    """Links of all nodes of a shard; ``vectors`` have length 1."""
    n, random = len(vectors), np.random.default_rng(seed)
    links = random.integers(0, n, (n, DEGREE))
    for relaxed in (1.0, RELAXED):
        order = random.permutation(n)
        for nodes in np.split(order, range(batch, n, batch)):
            found, _ = beam_search(vectors, links, vectors[nodes], BEAM)
            links[nodes] = prune(vectors, nodes, np.hstack([found, links[nodes]]), relaxed)
            # Link back, and prune the nodes that this touches.
            target, source = links[nodes].ravel(), np.repeat(nodes, DEGREE)
            target, source = target[target != source], source[target != source]
            by = np.argsort(target, kind="stable")
            touched, first, count = np.unique(target[by], return_index=True, return_counts=True)
            if not len(touched):
                continue
            back = np.full((len(touched), count.max()), -1)
            back[np.repeat(np.arange(len(touched)), count), np.arange(len(by)) - np.repeat(first, count)] = source[by]
            for part in np.split(np.arange(len(touched)), range(batch, len(touched), batch)):
                nodes_back = touched[part]
                links[nodes_back] = prune(vectors, nodes_back, np.hstack([back[part], links[nodes_back]]), relaxed)
    return links


def components(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = embeddings.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(embeddings), -1)


def search_shard(raw: np.ndarray, names: list[list[int]], asking: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest ids that the graph of a shard gives for each query; ``names`` has the ids of each node."""
    largest = np.abs(raw).max(1, keepdims=True)
    links = build_graph((raw / np.linalg.norm(raw / largest, axis=1, keepdims=True) / largest).astype(np.float32))
    norm = np.linalg.norm(raw, axis=1)
    unit, out = (raw / norm[:, None]).astype(np.float32), []
    for start in range(0, asking.num_rows, SIDE_BY_SIDE):
        part = asking.slice(start, SIDE_BY_SIDE)
        q = components(part["embedding"])
        q_norm = np.linalg.norm(q, axis=1)
        found, far = beam_search(unit, links, (q / q_norm[:, None]).astype(np.float32), BEAM)
        for j, query in enumerate(part["vec_id"].to_pylist()):
            near = found[j][np.isfinite(far[j])]
            scores = (raw[near] * q[j]).sum(axis=1) / (norm[near] * q_norm[j])
            if len(near) > k + 1:  # one node may hold nothing but the query itself
                first = scores >= np.partition(scores, -k - 1)[-k - 1]
                near, scores = near[first], scores[first]
            rows = sorted((-s, v) for s, node in zip(scores.tolist(), near) for v in names[node] if v != query)
            out += [(query, v, -s) for s, v in rows[:k]]
    ids, found, scores = zip(*out) if out else ((), (), ())
    return pa.table({"query_id": pa.array(ids, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                     "score": pa.array(scores, pa.float64())})


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by cosine.

    Both have vec_id and embedding, of one length.  Vectors that are NULL, zero, or hold
    NULL or non-finite components take no part.  A query never finds its own vec_id; rows
    that repeat a vec_id count once.  With fewer than ``k`` candidates all are returned,
    and without any the query has no rows.  Ties go to the smaller vec_id.  Other columns are ignored.

    Returns query_id, rank from 1, vec_id and score (the cosine in double precision).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = finite & F.exists("embedding", lambda x: x != 0)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    ids = vectors.filter(valid).select("vec_id", "embedding").distinct().withColumn("place", F.row_number().over(order))
    nodes = ids.filter(F.col("place") <= k + 1).groupBy("embedding").agg(
        F.sort_array(F.collect_set("vec_id")).alias("vec_ids"))
    nodes = stored(spark, nodes, "vector-nodes")
    shards = max(1, -(-nodes.count() // SHARD_NODES))

    # A task takes a few whole shards and every query of a block, and keeps only the nearest it found for each query.
    asked = queries.filter(valid).select("vec_id", "embedding").distinct()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    units = -(-shards // max(1, min(UNIT_SHARDS, shards // UNITS)))

    def search(nodes: pa.Table, asking: pa.Table) -> pa.Table:
        found = [pa.table([[], [], []], schema=pa.schema(
            [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))]
        for shard in pc.unique(nodes["shard"]).to_pylist() if asking.num_rows else []:
            table = nodes.filter(pc.equal(nodes["shard"], shard)).sort_by("embedding_hash")
            found.append(search_shard(components(table["embedding"]), table["vec_ids"].to_pylist(), asking, k))
        found = pa.concat_tables(found).sort_by([("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")])
        # A row is among the first k of its query if the row k places before it belongs to another.
        ids = found["query_id"].to_numpy()
        return found.filter(pa.array(np.concatenate([np.ones(min(k, len(ids)), bool), ids[k:] != ids[:-k]])))

    hashed = F.xxhash64("embedding")
    nodes = nodes.select(
        F.pmod(hashed, F.lit(shards)).cast("int").alias("shard"), hashed.alias("embedding_hash"), "embedding", "vec_ids",
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).withColumn("unit", F.col("shard") % units)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "unit", F.explode(F.sequence(F.lit(0), F.lit(units - 1))))
    nodes, asked = (df.repartition(units * blocks, "unit", "block").groupBy("unit", "block") for df in (nodes, asked))
    found = nodes.cogroup(asked).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(spark, vectors, vectors.filter("vec_id % 50 = 0"))
