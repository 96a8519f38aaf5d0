"""Mixing sources to target weights.

Documents are grouped by the set of sources they belong to. A minimum-cost flow
sends words from these groups to the sources' targets, where each further
repetition of a group costs more than the one before. A group's flow then becomes
whole copies of all its documents plus one more copy of some, chosen by a seeded
hash. Only one row for each group and hash slice reaches the driver's plan; the
choice of documents runs on the executors.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.llm.tables import read_table, stored
from dqgate.llm.words import WORD

#: Documents in a slice of a group, about: the slice in which a group's flow ends is chosen from one by one.
SLICE = 1000


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what is over goes to the others by weight."""
    result, open_ = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}
    left = min(float(total), most * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in full or open_:
            result[i] = most * sizes[i] if full else weights[i] * unit
        left -= sum(result[i] for i in full)
        open_ = open_ - full if full else set()
    return result


def flow(groups: Mapping[tuple, int], quota: Mapping[object, int], copies: int = 2) -> dict[tuple, int]:
    """Words to take from each group of documents so that the sources' quotas fill at least cost.

    ``groups`` maps a set of sources (a tuple) to its words. The n-th copy of a group costs n - 1 a word. Successive
    shortest paths, each found with Dijkstra's algorithm on reduced costs.
    """
    names = ["from", "to", *(("g", g) for g in groups), *(("s", s) for s in quota)]
    node = {n: i for i, n in enumerate(names)}
    edges: list[list[int]] = []  # target, capacity left, cost; the reverse edge is next to it
    out: list[list[int]] = [[] for _ in names]

    def connect(a, b, capacity, cost):
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[node[x]].append(len(edges))
            edges.append([node[y], room, price])

    for g, size in groups.items():
        for n in range(copies):
            connect("from", ("g", g), size, n)
        for s in g:
            connect(("g", g), ("s", s), copies * size, 0)
    for s, words in quota.items():
        connect(("s", s), "to", words, 0)
    height = [0] * len(names)
    while True:
        far, via, heap = {0: 0}, {}, [(0, 0)]
        while heap:
            d, a = heapq.heappop(heap)
            if d > far[a]:
                continue
            for e in out[a]:
                b, room, cost = edges[e]
                if room and (new := d + cost + height[a] - height[b]) < far.get(b, 1 << 62):
                    far[b], via[b] = new, e
                    heapq.heappush(heap, (new, b))
        if 1 not in far:
            break
        height = [h + far.get(i, max(far.values())) for i, h in enumerate(height)]
        path, at = [], 1
        while at:
            path.append(via[at])
            at = edges[via[at] ^ 1][0]
        room = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= room
            edges[e ^ 1][1] += room
    return {g: sum(edges[e ^ 1][1] for e in out[0] if edges[e][0] == node["g", g]) for g in groups}


def mix(documents: DataFrame, quota: Mapping[str | None, float], seed: int = 11, copies: int = 2) -> DataFrame:
    """Adds ``copies``, how often the mix takes each document, to rows of ``doc_id``, ``size`` and ``sources``.

    ``sources`` is an array of the names a document belongs to, null allowed; repeats and order don't matter. Sources
    without a quota take nothing. The same rows and seed give the same mix in any order and partitioning.
    """
    rows = documents.withColumn("sources", F.array_sort(F.array_distinct("sources")))
    by_group = rows.groupBy("sources").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    words = {tuple(r["sources"]): r["words"] for r in by_group}
    taken = flow({g: w for g, w in words.items() if w}, {s: round(q) for s, q in quota.items()}, copies)
    plan = [(list(g), taken.get(g, 0) // w if w else 0, taken.get(g, 0) % w if w else 0, -(-r["n"] // SLICE))
            for r in by_group for g, w in [(tuple(r["sources"]), r["words"])]]
    spark = documents.sparkSession
    plan_rows = spark.createDataFrame(plan, T.StructType([
        T.StructField("sources", rows.schema["sources"].dataType), T.StructField("whole", T.LongType()),
        T.StructField("rest", T.LongType()), T.StructField("slices", T.LongType())]))
    # One row for each set of sources, all of which the plan above already holds.
    key = F.to_json(F.struct("sources"), {"ignoreNullFields": "false"})
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = rows.withColumn("group", key).join(
        F.broadcast(plan_rows.select(key.alias("group"), "whole", "rest", "slices")), "group")
    rows = rows.withColumn("draw", draw).withColumn("slice", F.pmod("draw", "slices"))
    before = rows.groupBy("group", "slice").agg(F.sum("size").alias("in_slice"), F.first("rest").alias("rest"))
    ends = before.groupBy("group").agg(
        F.array_sort(F.collect_list(F.struct("slice", "in_slice"))).alias("all"), F.first("rest").alias("rest"))
    ends = ends.select("group", "rest", F.aggregate(
        "all", F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(-1).cast("bigint").alias("last"),
                        F.lit(0).cast("bigint").alias("below")),
        lambda s, x: F.when(s["sum"] + x["in_slice"] <= F.col("rest"), F.struct(
            (s["sum"] + x["in_slice"]).alias("sum"), x["slice"].alias("last"), s["below"].alias("below")))
        .otherwise(F.struct(F.lit(1 << 62).cast("bigint").alias("sum"), s["last"].alias("last"),
                            F.when(s["sum"] < (1 << 61), s["sum"]).otherwise(s["below"]).alias("below")))).alias("end"))
    ends = ends.select("group", F.col("end.last").alias("last"),
                       F.when(F.col("end.sum") < (1 << 61), F.col("end.sum")).otherwise(F.col("end.below")).alias("below"))
    rows = rows.join(ends, "group")

    def fill(slice_: pd.DataFrame) -> pd.DataFrame:
        """Takes documents in the order of their draw as long as they fit, then one more if that comes nearer."""
        slice_ = slice_.sort_values(["draw", "doc_id", "size"], na_position="last", ignore_index=True)
        left, extra = int(slice_["rest"].iloc[0] - slice_["below"].iloc[0]), []
        for size in slice_["size"]:
            extra.append(size <= left)
            left -= size if extra[-1] else 0
        out = [i for i, e in enumerate(extra) if not e]
        if out and (i := min(out, key=lambda i: slice_["size"].iloc[i])) is not None and slice_["size"].iloc[i] < 2 * left:
            extra[i] = True
        return slice_.assign(extra=extra)[names]

    edge = rows.withColumn("extra", F.lit(False))
    names = edge.columns
    chosen = edge.where(F.col("slice") == F.col("last") + 1).groupBy("group").applyInPandas(fill, edge.schema)
    settled = rows.where(F.col("slice") != F.col("last") + 1).withColumn("extra", F.col("slice") <= F.col("last"))
    return chosen.unionByName(settled).withColumn(
        # An empty document can be in the last slice of a source that is taken in full as often as it may be.
        "copies", F.least(F.col("whole") + F.when(F.col("extra"), 1).otherwise(0), F.lit(copies))).drop(
        "group", "whole", "rest", "slices", "draw", "slice", "last", "below", "extra")


def source_targets(sizes: DataFrame, share: float = 1.5, weights: Sequence[int] = (5, 2, 1)) -> dict[str | None, tuple[int, float]]:
    """Words and target of each source: ``weights`` repeat over the sources in code point order, null last."""
    found = {r["source"]: r["words"] for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    order = sorted(found, key=lambda s: (s is None, s or ""))
    words = [found[s] for s in order]
    wanted = targets(words, [weights[i % len(weights)] for i in range(len(order))], share * sum(words))
    return {s: (w, t) for s, w, t in zip(order, words, wanted)}


def mixed(documents: DataFrame) -> tuple[DataFrame, dict[str | None, tuple[int, float]]]:
    """Ids, sizes and copies of documents mixed by their one ``source``, and the sources' words and targets."""
    sizes = stored(documents.select("doc_id", word_count(F.col("text")).alias("size"), "source"), "sizes")
    plan = source_targets(sizes)
    return mix(sizes.select("doc_id", "size", F.array("source").alias("sources")),
               {s: t for s, (_, t) in plan.items()}), plan


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    rows, plan = mixed(read_table(spark, folder, "documents"))
    table = spark.createDataFrame([(s, w, t) for s, (w, t) in plan.items()],
                                  "name string, source_size bigint, target double")
    return rows.join(F.broadcast(table), F.col("sources")[0].eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
