"""Approximate nearest neighbours by inner product, over pruned directed graphs.

Vectors are dealt over shards of bounded size. Each shard builds a graph: points
join in growing batches, a greedy beam search proposes their neighbours, and a
relaxed distance test keeps those that lead in different directions. One more
dimension makes all vectors equally long, so that the nearest point is the one with
the largest inner product. Blocks of queries then search every shard with a beam.
Equal vectors are one point that carries their smallest ids, as many as any answer
can hold.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqgate.llm.tables import read_table, stored

#: Points in a shard and queries in a block, about.
SHARD, BLOCK = 8192, 2048


def _search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, n: int, beam: int) -> np.ndarray:
    """Beam search of many queries at once among the first n points: the nearest found, -1 where there are fewer.

    The last row of ``points`` stands for no point and lies far from everything.
    """
    none = len(points) - 1
    entry = np.unique(np.linspace(0, n - 1, min(n, beam)).astype(np.int64))
    near = np.full((len(queries), beam), none)
    near[:, : len(entry)] = entry
    gap = np.full(near.shape, np.inf, dtype=np.float32)
    gap[:, : len(entry)] = 1 - queries @ points[entry].T
    open_ = gap < np.inf
    order = np.argsort(gap, axis=1)
    near, gap, open_ = (np.take_along_axis(x, order, 1) for x in (near, gap, open_))
    open_[:, max(8, beam // 4) :] = False  # far entries only fill the beam
    live = np.arange(len(queries))
    while len(live):
        own, at = near[live], open_[live].argmax(axis=1)
        row = np.arange(len(live))
        open_[live, at] = False
        new = graph[own[row, at]]
        new = np.where((new[:, :, None] == own[:, None, :]).any(axis=2), none, new)
        d = 1 - np.einsum("qd,qnd->qn", queries[live], points[new])
        d[new == none] = np.inf
        ids, gaps = np.concatenate([own, new], axis=1), np.concatenate([gap[live], d], axis=1)
        fresh = np.concatenate([open_[live], d < np.inf], axis=1)
        order = np.argsort(gaps, axis=1, kind="stable")[:, :beam]
        near[live], gap[live], open_[live] = (np.take_along_axis(x, order, 1) for x in (ids, gaps, fresh))
        live = live[open_[live].any(axis=1)]
    return np.where(gap < np.inf, near, -1)


def _prune(points: np.ndarray, own: np.ndarray, near: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Robust pruning: the nearest candidate stays and removes those that are closer to it than to the point."""
    none = len(points) - 1
    near = np.where((near < 0) | (near == own[:, None]), none, np.sort(near, axis=1))
    near[:, 1:][near[:, 1:] == near[:, :-1]] = none
    there = points[near]
    gap = 1 - np.einsum("pd,pnd->pn", points[own], there)
    gap[near == none] = np.inf
    kept, row = np.full((len(own), degree), none), np.arange(len(own))
    for k in range(degree):
        best = gap.argmin(axis=1)
        found = gap[row, best] < np.inf
        if not found.any():
            break
        kept[found, k] = near[row, best][found]
        between = 1 - np.einsum("pd,pnd->pn", there[row, best], there)
        gap[(relax * between <= gap) & found[:, None]] = np.inf
        gap[row, best] = np.inf
    return kept


def build(points: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2) -> np.ndarray:
    """Neighbours of each point; ``points`` are of length one and end in a row that stands for no point."""
    n, none = len(points) - 1, len(points) - 1
    graph = np.full((n + 1, degree), none)
    done = min(n, 64)
    if done > 1:
        graph[:done] = _prune(points, np.arange(done), np.tile(np.arange(done), (done, 1)), degree, relax)
    while done < n:
        new = np.arange(done, min(n, done + min(done, 1024)))
        graph[new] = _prune(points, new, _search(points, graph, points[new], done, beam), degree, relax)
        # The new points' neighbours point back, and choose anew among old and new ones.
        back, source = graph[new].ravel(), np.repeat(new, degree)
        order = np.argsort(back, kind="stable")
        back, source = back[order], source[order]
        node, first, count = np.unique(back[back < none], return_index=True, return_counts=True)
        place = np.arange(len(source)) - np.repeat(np.append(first, count.sum()), np.append(count, len(back) - count.sum()))
        for low in range(0, int(count.max(initial=0)), degree):
            near = np.full((len(node), degree), none)
            use = np.flatnonzero((back < none) & (place >= low) & (place < low + degree))
            near[np.searchsorted(node, back[use]), place[use] - low] = source[use]
            graph[node] = _prune(points, node, np.concatenate([graph[node], near], axis=1), degree, relax)
        done = int(new[-1]) + 1
    return graph


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor zero and hold only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 192) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is no candidate. Nearness is the inner product in double
    precision, ties go to the smaller id. Vectors that are not ``usable`` or have no id take no part, nor do those whose
    number of components differs from that of the most vectors. Repeated ids count once for each different vector.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias(
            "embedding")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())

    spark = vectors.sparkSession
    rows, asked = clean(vectors), clean(queries)
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("most")).orderBy(
        F.desc("n"), "size").first()
    answer = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, longest = sizes["size"], sizes["most"]
    order = Window.partitionBy("embedding").orderBy("vec_id")
    points = rows.where(F.size("embedding") == width).withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= k + 1).groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    points = stored(points, "points")
    shards = -(-points.count() // SHARD)

    def index(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sample(frac=1, random_state=5) if len(part) > 1 else part
        original = np.stack(part["embedding"].to_numpy()).astype(np.float64)
        rest = np.sqrt(np.maximum(0, longest - (original**2).sum(axis=1)))
        unit = np.concatenate([original, rest[:, None]], axis=1) / np.sqrt(longest)
        unit = np.concatenate([unit, np.zeros((1, width + 1))]).astype(np.float32)
        data = pickle.dumps((original, unit, build(unit).astype(np.int32), [np.asarray(i) for i in part["ids"]]))
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "index": [data]})

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for data, ids, asked_ in zip(part["index"], part["ids"], part["vectors"]):
                original, unit, graph, members = pickle.loads(data)
                queries_ = np.stack(asked_).astype(np.float64)
                lengths = np.sqrt((queries_**2).sum(axis=1, keepdims=True))
                near = _search(unit, graph, np.pad(queries_ / lengths, ((0, 0), (0, 1))).astype(np.float32),
                               len(unit) - 1, beam)
                out = []
                for query, vector, found in zip(ids, queries_, near):
                    found = found[found >= 0]
                    score = (original[found] * vector).sum(axis=1)
                    own = np.concatenate([members[f] for f in found])
                    score = np.repeat(score, [len(members[f]) for f in found])
                    own, score = own[own != query], score[own != query]
                    best = np.lexsort((own, -score))[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": own[best], "score": score[best]}))
                yield pd.concat(out)

    indexes = stored(points.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")).groupBy(
        "shard").applyInPandas(index, "shard int, index binary"), "index")
    asked = asked.where(F.size("embedding") == width)
    blocks = -(-asked.count() // BLOCK) or 1
    asked = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("vec_id").alias("ids"), F.collect_list("embedding").alias("vectors"))
    found = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(indexes, "shard").select(
        "index", "ids", "vectors").mapInPandas(search, answer)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
