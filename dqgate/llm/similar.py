"""Documents whose sets of word shingles overlap, joined exactly at scale.

Two sets can only reach the threshold if they share a token within a short prefix,
whatever order the tokens are in, as long as it is the same for all sets. Tokens are
ordered by the number of sets that hold them, the rarest first, and ties differently
in each of several orders; only pairs that share a prefix token under every order are
compared. Counts come from sketches of fixed size, which can only make a token look
more frequent: any order is valid, and a token that looks unshared is. A set whose
prefix holds unshared tokens alone is done at once.

A text is only compared if enough of its shingles occur in other texts, which is counted
by ranges of hashes, at any size of the data; only the sets of such texts are written.

Equal sets are compared as one. Large families of near copies would still make pairs
by the square of their size. So each set is first compared with a few likely copies,
and more pairs are sought only between sets that aren't in one family yet. Sets that
common prefix tokens connect under every order form clusters, which are compared in
tiles of bounded size; each tile returns no more links than connect its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqgate.functions.row_rules import all_of
from dqgate.llm.components import components
from dqgate.llm.shared import shared_items
from dqgate.llm.sketch import may_repeat, occurrences, occurs, repeated_items
from dqgate.llm.tables import read_table, stored
from dqgate.llm.words import blocks, mix, split_words, text_buffer, window_starts, windows

#: Token orders whose prefix filters must all agree, as the number that seeds each.
ORDERS = (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0x243F6A8885A308D3)

#: Sets from which on a prefix token is common: sets with such tokens are compared in clusters instead of pair by pair.
COMMON = 16

#: Sets and shingles in half a tile, about.
TILE_SETS, TILE_SHINGLES = 1500, 1_500_000

#: Orders whose least tokens name likely copies.
SAMPLES = (0x452821E638D01377, 0x3BD39E10CB0EF593, 0x2F50F2A84C9DE5B1, 0x6C8E9CF570932BD5, 0x0D95748F728EB658)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first text, sorted distinct shingles of all, and where each text's shingles start.

    Words are read in lower case (A-Z). A text with fewer words than a shingle has is one shingle; one without words has none.
    """
    data, at = text_buffer(texts)
    for i, j in blocks(at):
        words = split_words(data[at[i] : at[j]], at[i : j + 1] - at[i], lower=True)
        start, count = window_starts(words.first, size)
        found, text = windows(words.hashes, size)[start], np.repeat(np.arange(j - i), count)
        n_words = np.diff(words.first)
        short = np.flatnonzero((n_words > 0) & (n_words < size))
        if len(short):
            whole = [windows(words.hashes[words.first[k] : words.first[k + 1]], int(n_words[k]))[0] for k in short]
            whole = mix(np.array(whole, dtype=np.uint64) + n_words[short].astype(np.uint64))
            found, text = np.concatenate([found, whole]), np.concatenate([text, short])
        order = np.lexsort((found, text))
        found, text = found[order], text[order]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
        yield i, found[new], np.searchsorted(text[new], np.arange(j - i + 1))


def _least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of n must share with any set similar to it."""
    return -(-n * percent // 100)


def _links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the similar pairs among some sets: members and the sets they hang on."""
    n, size = len(sets), np.array([len(s) for s in sets], dtype=np.int64)
    token, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    head = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    count = np.diff(np.append(head, len(token)))
    shared = np.zeros((n, n), dtype=np.float32)
    common = np.flatnonzero(count > 24)
    for k in range(0, len(common), 2048):  # frequent tokens by matrix product
        part = common[k : k + 2048]
        held = np.zeros((n, len(part)), dtype=np.float32)
        held[np.concatenate([owner[head[t] : head[t] + count[t]] for t in part]), np.repeat(np.arange(len(part)), count[part])] = 1
        shared += held @ held.T
    rare = np.repeat((count > 1) & (count <= 24), count)
    token, owner = token[rare], owner[rare]
    for step in range(1, 24):  # the rest pair by pair
        same = np.flatnonzero(token[step:] == token[:-step])
        if not len(same):
            break
        pair, times = np.unique(owner[same] * n + owner[same + step], return_counts=True)
        shared.ravel()[pair] += times
    upper = np.triu(shared, 1)  # owners of a token are in order, so pairs count above the diagonal
    both = size[:, None] + size[None, :]
    a, b = np.nonzero((upper > 0) & (100 * upper.astype(np.int64) >= percent * (both - upper.astype(np.int64))))
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all() and (label[a] == label[b]).all():
            break
    member = np.flatnonzero(label != np.arange(n))
    return member, label[member]


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                at = np.searchsorted(x, y)
                both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    near = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b")), "b")
    return near.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def _near_copies(sets: DataFrame) -> DataFrame:
    """Pairs that are likely similar: sets with the same least token in some order, each with one of them.

    They only spare the search for all pairs the many pairs within large families.
    """
    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[int(mix(np.frombuffer(s.as_buffer(), dtype=np.uint64) ^ np.uint64(seed)).min()) >> 1 for seed in SAMPLES]
                     for s in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["key", "least"])

    marked = sets.select("key", "shingles").mapInArrow(least, "key long, least array<long>").select(
        "key", F.posexplode("least").alias("turn", "token"))
    # Another member is the one to compare with in every order.
    chosen = marked.groupBy("turn", "token").agg(F.min_by("key", F.xxhash64("turn", "key")).alias("b"), F.count(F.lit(1)).alias("n"))
    pairs = marked.join(chosen.where("n > 1"), ["turn", "token"]).where("key <> b")
    return pairs.select(F.least("key", "b").alias("a"), F.greatest("key", "b").alias("b")).distinct()


def _clusters(common: DataFrame) -> DataFrame:
    """Sets connected by common prefix tokens: ``key`` and for every order the ``clusters``, null where it has none."""
    order = F.expr("CAST(token & 3 AS int)")
    seed = F.element_at(F.array(*(F.lit(s >> 1) for s in ORDERS)), order + 1)
    # Nodes of different orders differ by a mask, so one search finds the clusters of every order.
    node = F.col("key").bitwiseXOR(seed)
    found = components(common.select(node.alias("a"), F.col("first").bitwiseXOR(seed).alias("b")))
    members = common.select("key", order.alias("turn"), node.alias("node")).distinct().join(found, "node")
    return members.groupBy("key").agg(F.array(*(F.max(F.when(F.col("turn") == i, F.col("label"))) for i in range(len(ORDERS)))).alias("clusters"))


def _pairs(rare: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that meet under every order, in a rare prefix token or a cluster, but not in clusters alone."""
    other = rare.select("token", *(F.col(c).alias(f"other_{c}") for c in ("key", "n", "family")))
    fits = (F.col("key") < F.col("other_key")) & (F.col("family") != F.col("other_family")) & (
        100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
    met = rare.join(other, "token").where(fits).groupBy(F.col("key").alias("a"), F.col("other_key").alias("b")).agg(
        *(F.bool_or(F.expr(f"token & 3 = {i}")).alias(f"met_{i}") for i in range(len(ORDERS))))
    for side in ("a", "b"):
        met = met.join(clusters.select(F.col("key").alias(side), F.col("clusters").alias(f"of_{side}")), side, "left")
    together = [F.coalesce(F.col("of_a")[i] == F.col("of_b")[i], F.lit(False)) for i in range(len(ORDERS))]
    everywhere = all_of([F.col(f"met_{i}") | t for i, t in enumerate(together)])
    return met.where(everywhere & ~all_of(together)).select("a", "b")


def _links_in_clusters(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that are in one cluster under every order, compared in tiles of bounded size."""
    meeting = clusters.where(all_of([F.col("clusters")[i].isNotNull() for i in range(len(ORDERS))])).join(
        sets.select("key", "n"), "key").select("key", "n", F.xxhash64("clusters").alias("group"))
    whole = meeting.groupBy("group").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("words")).where("sets > 1").select(
        "group", F.greatest(F.ceil(F.col("sets") / TILE_SETS), F.ceil(F.col("words") / TILE_SHINGLES)).alias("parts"))
    part = F.pmod(F.xxhash64("key"), F.col("parts"))
    tiles = F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda other: F.struct(
        F.least(F.col("part"), other).alias("low"), F.greatest(F.col("part"), other).alias("high"))))
    placed = meeting.join(whole, "group").withColumn("part", part).select("key", "group", tiles.alias("tile"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        keys = tile["key"].to_numpy()
        member, root = _links([np.frombuffer(s, dtype=np.uint64) for s in tile["shingles"]], percent)
        return pd.DataFrame({"a": keys[member], "b": keys[root]})

    return placed.join(sets.select("key", "shingles"), "key").groupBy("group", "tile").applyInPandas(compare, "a long, b long")


def _set_keys(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.zeros(len(found) + 1, dtype=np.uint64)
    np.cumsum(mix(found), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _chosen(rows: DataFrame) -> Broadcast:
    """Bits that are set for the hashed rows, and hardly for others."""
    return rows.sparkSession.sparkContext.broadcast(
        repeated_items(rows, lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]), 4, times=1))


def _of_chosen(batch: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
    """The rows of a batch whose hash, in the last column, is among the chosen ones."""
    return batch.filter(pa.array(may_repeat(bits, batch.column(batch.num_columns - 1).to_numpy().view(np.uint64), 4)))


def _measured(texts: DataFrame, first: DataFrame, size: int, n_bytes: int) -> DataFrame:
    """Of each different text: ``row``, ``text_hash``, ``n`` shingles, the set's ``key``, and how many are ``shared`` with others."""
    chosen = _chosen(first)

    def items(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        batch = _of_chosen(batch, chosen.value)
        text_hash, row = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        for i, found, at in shingle_sets(batch.column(0), size):
            these = slice(i, i + len(at) - 1)
            yield np.column_stack([row[these], text_hash[these], np.diff(at), _set_keys(found, at)]), found, at

    measured = stored(shared_items(texts, items, ["row", "text_hash", "n", "key"], n_bytes), "measured")
    chosen.destroy()
    return measured


def _sets(texts: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """The shingle sets of some rows, one for each ``key``."""
    chosen = _chosen(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, at in shingle_sets(_of_chosen(batch, chosen.value).column(0), size):
                n = np.diff(at)
                sets = pa.array([found[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(_set_keys(found, at)), pa.array(n, pa.int64()), sets],
                                                 ["key", "n", "shingles"]).filter(pa.array(n > 0))

    sets = stored(texts.mapInArrow(read, "key long, n long, shingles binary"), "sets")
    chosen.destroy()
    if sets.groupBy("key").count().where("count > 1").isEmpty():
        return sets
    return stored(sets.dropDuplicates(["key"]), "sets")  # rows that repeat both id and text


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Documents with the number of their shingles and the component they belong to.

    Two documents link when their sets' intersection is at least ``percent`` of the union. Returns ``doc_id``,
    ``n_shingles``, ``component_id``, the smallest id reachable by links, and ``text_hash`` (``xxhash64`` of the text), which
    tells rows that repeat an id apart. Documents without words, null texts
    included, link with nothing. A null id is reported as such and names a component only if the document is alone.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    ids = stored(texts.select("doc_id", "text_hash", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")), "ids")
    row = F.xxhash64("doc_id", "text_hash").alias("row")
    # Of equal texts one is read, and of equal sets one is compared.
    first = ids.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), F.first("bytes").alias("bytes"))
    measured = _measured(texts.select("text", "text_hash", row), first.select(row), size, first.agg(F.sum("bytes")).first()[0] or 0)
    open_ = measured.where((F.col("n") > 0) & (100 * F.col("shared") >= percent * F.col("n")))
    sets = _sets(texts.select("text", row), open_.groupBy("key").agg(F.min("row").alias("row")).select("row"), size)
    by_text = measured.groupBy("text_hash").agg(F.first("n").alias("n"), F.first("key").alias("key"))
    reduced = stored(ids.join(by_text, "text_hash").select("doc_id", "text_hash", "n", "key"), "reduced")

    def tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield from (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in batch.column(0))

    counters = spark.sparkContext.broadcast(occurrences(sets.select("shingles"), tokens))
    known = components(_verified(_near_copies(sets), sets, percent))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prefix tokens of sets under every order, with the order in the last two bits."""
        for batch in batches:
            token, row = [], []
            for i, raw in enumerate(batch.column(3)):
                found = np.frombuffer(raw.as_buffer(), dtype=np.uint64)
                times = occurs(counters.value, found)
                shared = times > 1
                length = len(found) - int(_least_shared(np.int64(len(found)), percent)) + 1 - int((~shared).sum())
                if length <= 0:
                    continue
                rare = times[shared].astype(np.uint64) << np.uint64(55)
                for turn, seed in enumerate(ORDERS):
                    rank = rare | mix(found[shared] ^ np.uint64(seed)) >> np.uint64(9)
                    rank = rank if len(rank) <= length else np.partition(rank, length - 1)[:length]
                    token.append(rank & ~np.uint64(3) | np.uint64(turn))
                    row.append(np.full(len(rank), i))
            if token:
                row = pa.array(np.concatenate(row))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(token).view(np.int64)), *(
                    batch.column(k).take(row) for k in range(3))], ["token", "key", "n", "family"])

    family = F.coalesce("label", "key").alias("family")
    placed = sets.join(known.withColumnRenamed("node", "key"), "key", "left").select("key", "n", family, "shingles").mapInArrow(
        prefixes, "token long, key long, n long, family long")
    same = Window.partitionBy("token")
    # Within a family all is settled, so only tokens that several families share lead to comparisons.
    shared = stored(placed.select(
        "*", F.min("family").over(same).alias("low"), F.max("family").over(same).alias("high"),
        F.min("key").over(same).alias("first"), F.count(F.lit(1)).over(same).alias("sets")).where("low <> high").drop(
        "low", "high"), "shared-tokens")
    counters.destroy()
    clusters = stored(_clusters(shared.where(F.col("sets") >= COMMON)), "clusters")
    pairs = _pairs(shared.where(F.col("sets") < COMMON), clusters, percent)
    linked = components(known.toDF("a", "b").unionByName(_verified(pairs, sets, percent)).unionByName(
        _links_in_clusters(clusters, sets, percent)))
    own = reduced.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("own"))
    named = linked.join(own.withColumnRenamed("key", "node"), "node")
    label = named.groupBy("label").agg(F.min("own").alias("component_id"))
    named = named.join(label, "label").select(F.col("node").alias("key"), "component_id")
    alone = own.join(named, "key", "left").select("key", F.coalesce("component_id", "own").alias("component_id"))
    return reduced.select("doc_id", "text_hash", F.col("n").alias("n_shingles"), F.when(
        F.col("n") > 0, F.col("key")).otherwise(F.xxhash64("doc_id")).alias("key")).join(alone, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash")


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate families of all documents."""
    return similar_documents(read_table(spark, folder, "documents")).drop("text_hash")
