"""Approximate nearest neighbours: a navigable small-world graph per shard, merged results.

Vectors are dealt to shards of bounded size by a hash of their id.  Each shard gets a
hierarchy of graphs: every vector is in the lowest layer, and each layer above keeps a
random fraction of the one below.  A vector links to near vectors in its layer that
aren't already nearer to one of its other links.  Links are stored as flat arrays.
A search walks greedily down the layers and explores the lowest one best-first;
the best results of all shards are then merged.  Equal vectors are a single node.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4_000
#: Links per node, doubled in the lowest layer; nearest nodes they are chosen from.
LINKS, CHOICES = 12, 48
#: Nodes kept in view while the lowest layer is explored.
BREADTH = 120
#: Queries searched together, on average.
QUERY_BLOCK = 500


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def layer_links(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of each vector in one layer, -1 where there are fewer; links go both ways where there is room."""
    n, width = len(vectors), min(CHOICES, len(vectors) - 1)
    chosen = np.full((n, links), -1)
    for at in range(0, n if width > 0 else 0, 256):
        rows = np.arange(at, min(n, at + 256))
        far = _distances(vectors[rows], vectors)
        far[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(far, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), axis=1), 1)
        own = np.take_along_axis(far, near, 1)
        among = np.stack([_distances(v, v) for v in vectors[near]])
        taken = np.zeros(near.shape, bool)
        for c in range(width):  # a choice is passed over if a taken link is nearer to it
            taken[:, c] = ((among[:, c] >= own[:, c, None]) | ~taken).all(1) & (taken.sum(1) < links // 2 + 1)
        for i, row in enumerate(rows):
            kept = near[i][taken[i]]
            rest = near[i][~taken[i]][: max(0, links // 2 + 1 - len(kept))]  # nearest of the others, so that no node is cut off
            chosen[row, : len(kept) + len(rest)] = np.concatenate((kept, rest))
    used = (chosen >= 0).sum(1)
    for row in range(n):
        for other in chosen[row, : links // 2 + 1]:
            if other >= 0 and used[other] < links and row not in chosen[other]:
                chosen[other, used[other]] = row
                used[other] += 1
    return chosen


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(nodes, links) of each layer, the lowest first; links are positions in ``vectors``."""
    draw = np.random.default_rng(len(vectors)).random(len(vectors))
    layers, nodes = [], np.arange(len(vectors))
    while len(nodes):
        links = layer_links(vectors[nodes], LINKS if layers else 2 * LINKS)
        layers.append((nodes, np.where(links >= 0, nodes[links], -1)))
        nodes = nodes[draw[nodes] < LINKS ** -float(len(layers))] if len(nodes) > LINKS else nodes[:0]
    return layers


def search_graph(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], query: np.ndarray, breadth: int) -> list[tuple[float, int]]:
    """The ``breadth`` nearest nodes found, as (squared distance, node), nearest first."""
    far = lambda nodes: ((vectors[nodes] - query) ** 2).sum(1)
    node = int(layers[-1][0][0])
    best = float(far([node])[0])
    for nodes, links in layers[:0:-1]:
        while True:
            near = links[np.searchsorted(nodes, node)]
            near = near[near >= 0]
            d = far(near)
            if not len(near) or d.min() >= best:
                break
            node, best = int(near[d.argmin()]), float(d.min())
    links = layers[0][1]
    seen = np.zeros(len(vectors), bool)
    seen[node] = True
    ahead, found = [(best, node)], [(-best, node)]
    while ahead:
        d, node = heapq.heappop(ahead)
        if len(found) >= breadth and d > -found[0][0]:
            break
        near = links[node]
        near = near[near >= 0]
        near = near[~seen[near]]
        seen[near] = True
        for d, other in zip(far(near).tolist(), near.tolist()):
            if len(found) < breadth or d < -found[0][0]:
                heapq.heappush(ahead, (d, other))
                heapq.heappush(found, (-d, other))
                if len(found) > breadth:
                    heapq.heappop(found)
    return sorted((-d, node) for d, node in found)


_INDEX = ("dim int, shard int, ids array<long>, vector_of array<int>, vectors array<double>, layers array<struct<nodes:array<int>,links:array<int>>>")


def _build(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("vec_id")
    vectors, vector_of = np.unique(np.stack(frame["embedding"].tolist()).astype(np.float64), axis=0, return_inverse=True)
    layers = [{"nodes": nodes.tolist(), "links": links.ravel().tolist()} for nodes, links in build_graph(vectors)]
    return pd.DataFrame({"dim": [frame["dim"].iloc[0]], "shard": [frame["shard"].iloc[0]], "ids": [frame["vec_id"].tolist()],
                         "vector_of": [vector_of.ravel().tolist()], "vectors": [vectors.ravel().tolist()], "layers": [layers]})


def _valid(vectors: DataFrame) -> DataFrame:
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)).withColumn("dim", F.size("embedding"))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index ``vectors`` (``vec_id``, ``embedding``): one row per shard with its ids, vectors and layers.

    Vectors that are null, all zero or hold a null or non-finite number are left out,
    as are rows without id.  Vectors of different lengths are indexed apart.
    """
    rows = _valid(vectors)
    shards = max(1, -(-rows.count() // shard_rows))
    return rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("dim", "shard").applyInPandas(_build, _INDEX)


def _search(k: int, breadth: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                vectors = np.asarray(row.vectors).reshape(-1, row.dim)
                layers = [(np.asarray(x["nodes"]), np.asarray(x["links"]).reshape(len(x["nodes"]), -1)) for x in row.layers]
                ids, vector_of = np.asarray(row.ids), np.asarray(row.vector_of)
                order = np.argsort(vector_of, kind="stable")
                first = np.searchsorted(vector_of[order], np.arange(len(vectors) + 1))
                out = []
                for query in row.queries:
                    point, own = np.asarray(query["embedding"]), query["vec_id"]
                    hits = []
                    for _, node in search_graph(vectors, layers, point, breadth):
                        if len(hits) >= 2 * k:
                            break
                        score = float(np.sqrt(((vectors[node] - point) ** 2).sum()))
                        members = ids[order[first[node] : min(first[node + 1], first[node] + k + 1)]]
                        hits += [(own, i, score) for i in members[members != own][:k].tolist()]
                    out += sorted(hits, key=lambda h: (h[2], h[1]))[:k]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def nearest(index: DataFrame, queries: DataFrame, k: int = 10, breadth: int = BREADTH) -> DataFrame:
    """The ``k`` nearest indexed vectors found for each query, by Euclidean distance.

    ``queries`` has ``vec_id`` and ``embedding``; a query never finds its own id.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in
    double precision; ties go to the smaller id.  Queries with an unusable vector have no rows.
    """
    queries = _valid(queries).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    groups = queries.groupBy("dim", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    pairs = groups.join(index.select("dim", "shard"), "dim")
    found = pairs.join(index, ["dim", "shard"]).repartition("shard", "block").mapInPandas(_search(k, breadth), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
