"""Removing passages that repeat an earlier one.

Every window of a whole text that stands in an earlier document repeats, so later exact
copies are settled first and take no part in what follows. In the other texts a window
is a run of consecutive words. Every window is represented by the smallest hash among
the shorter runs inside it, so that equal windows share it and neighbouring windows
mostly do. A count-min sketch of these representatives shows which windows may repeat;
only those are grouped exactly, by 128 bits of hash. A task first groups its own
windows, so a passage in very many documents reaches the shuffle once for each block
of texts, and windows that repeat within the block travel as runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqgate.llm.sketch import may_repeat, repeated_items
from dqgate.llm.tables import read_table, stored
from dqgate.llm.words import blocks, mix, split_words, text_buffer, window_starts, windows

DEPTH = 2
_LAST = np.iinfo(np.int64).max
#: Stands for all windows of a text.
_ALL = np.iinfo(np.int32).max


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """Best of each ``size`` values in a row."""
    width, out = 1, values
    while 2 * width <= size:
        out = best(out[:-width], out[width:])
        width *= 2
    return best(out[: len(out) - (size - width)], out[size - width :]) if size > width else out


def _representatives(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the half-length runs, and the smallest one inside each window."""
    short = size // 2
    runs = windows(hashes, short)
    return runs, _sliding(runs, size - short + 1, np.minimum)


def _without_suspects(batch: pa.RecordBatch, copied: np.ndarray) -> pa.RecordBatch:
    """The batch without rows whose ``hash``, the last column, may be that of several texts; rows without a hash stay."""
    hashes = batch.column(batch.num_columns - 1)
    alone = ~may_repeat(copied, hashes.fill_null(0).to_numpy().view(np.uint64), 1)
    return batch.filter(pa.array(alone | hashes.is_null().to_numpy(zero_copy_only=False)))


def _blocks_of(column: pa.Array) -> Iterator[tuple[int, int, object]]:
    data, at = text_buffer(column)
    for i, j in blocks(at):
        yield i, j, split_words(data[at[i] : at[j]], at[i : j + 1] - at[i])


def split_copies(documents: DataFrame) -> tuple[DataFrame, Broadcast, DataFrame]:
    """Tells later exact copies from other documents, which have ``place``, ``tag`` and ``text``.

    A sketch of the texts' hashes shows which texts may have copies; only these are grouped, by 128 bits of hash, and
    shuffled. Returns all documents with their ``hash``, followed by the first of each suspected text without one; the
    sketch, by which rows with a suspected hash are to be passed over; and ``place`` and ``tag`` of the later copies.
    """
    hashed = documents.withColumn("hash", F.xxhash64("text"))
    bits = documents.sparkSession.sparkContext.broadcast(repeated_items(
        hashed.select("hash"), lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]), 1))

    @F.arrow_udf("boolean")
    def may_have_copies(hashes: pa.Array) -> pa.Array:
        return pa.array(may_repeat(bits.value, hashes.to_numpy().view(np.uint64), 1))

    suspects = hashed.where(may_have_copies("hash"))
    first = suspects.groupBy("hash", F.xxhash64(F.lit(1), "text").alias("hash2")).agg(
        F.min(F.struct("place", "tag")).alias("first")).select("first.*")
    first = stored(first, "first-copies")
    later = suspects.select("place", "tag").distinct().join(first, ["place", "tag"], "left_anti")
    kept = stored(suspects.join(first, ["place", "tag"], "left_semi").select("place", "tag", "text"), "copied-texts")
    return hashed.unionByName(kept, allowMissingColumns=True).select("place", "tag", "text", "hash"), bits, later


def repeats(documents: DataFrame, copied: Broadcast, size: int = 20) -> DataFrame:
    """Windows whose words also start earlier: ``place``, ``tag``, ``start`` and ``n``, the number of windows from there on.

    Reads ``place`` (a document's rank among all), ``tag`` (a hash of the text below 2^31), ``text`` and ``hash``, and
    passes over rows whose hash is in the sketch ``copied``. Earlier means a smaller place, then a smaller tag, then an
    earlier start.
    """

    def counted(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        batch = _without_suspects(batch, copied.value)
        for _, _, words in _blocks_of(batch.column(2)):
            start, _ = window_starts(words.first, size)
            if not len(start):
                continue
            runs, least = _representatives(words.hashes, size)
            # A run counts once if it is the smallest of any window that lies in one text.
            inside = np.zeros(len(least), dtype=np.uint64)
            inside[start] = least[start]
            reach = size - size // 2
            edge = np.zeros(reach, dtype=np.uint64)
            yield runs[_sliding(np.concatenate([edge, inside, edge]), reach + 1, np.maximum) == runs]

    bits = documents.sparkSession.sparkContext.broadcast(repeated_items(documents, counted, DEPTH))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _without_suspects(batch, copied.value)
            places = batch.column(0).to_numpy()
            tags = batch.column(1).to_numpy()
            for i, j, words in _blocks_of(batch.column(2)):
                start, count = window_starts(words.first, size)
                if not len(start):
                    continue
                least = _representatives(words.hashes, size)[1][start]
                text = np.repeat(np.arange(i, j), count)
                kept = np.flatnonzero(may_repeat(bits.value, least, DEPTH))
                if not len(kept):
                    continue
                start, text, least = start[kept], text[kept], least[kept]
                key = windows(words.hashes, size)[start]
                at = (tags[text] << 32) | (start - words.first[text - i])
                place = places[text]
                order = np.lexsort((at, place, key))
                key, least, place, at = key[order], least[order], place[order], at[order]
                head = np.ones(len(key), dtype=bool)
                head[1:] = key[1:] != key[:-1]
                first = np.maximum.accumulate(np.where(head, np.arange(len(key)), 0))
                again = (place != place[first]) | (at != at[first])
                yield rows(key[~again], least[~again], place[~again], at[~again], np.zeros(int((~again).sum())))
                # Windows seen before in this block need no further look: runs of them go on, with keys that only spread them.
                order = np.lexsort((at[again], place[again]))
                place, at = place[again][order], at[again][order]
                head = np.ones(len(at), dtype=bool)
                head[1:] = (place[1:] != place[:-1]) | (at[1:] > at[:-1] + 1)
                begin = np.flatnonzero(head)
                last = np.append(begin[1:], len(at)) - 1 if len(at) else begin
                place, at, n = place[begin], at[begin], at[last] - at[begin] + 1
                spread = mix(at.astype(np.uint64) ^ mix(place.astype(np.uint64)))
                yield rows(spread, spread, place, at, n)

    def rows(key: np.ndarray, least: np.ndarray, place: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(least.view(np.int64)), pa.array(place), pa.array(at),
             pa.array(n.astype(np.int32))], ["key", "least", "place", "at", "n"])

    found = documents.mapInArrow(find, "key long, least long, place long, at long, n int")
    earlier = F.rank().over(Window.partitionBy("key", "least").orderBy("place", "at")) > 1
    return found.withColumn("n", F.when(earlier, F.greatest("n", F.lit(1))).otherwise(F.col("n"))).where("n > 0").select(
        "place", F.shiftright("at", 32).alias("tag"), F.col("at").bitwiseAND(0xFFFFFFFF).cast("int").alias("start"), "n")


def without_repeats(documents: DataFrame, size: int = 20) -> DataFrame:
    """Documents without the words that an earlier equal window covers.

    Returns ``doc_id``, ``text`` (the words left, joined by one space), ``n_words`` and ``n_removed``. A null text has no
    words. Rows that repeat an id and its text count as one document and keep the same words.
    """
    doc_id = F.col("doc_id").cast("bigint")
    tagged = documents.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(int(_LAST))).alias("place"),
                              F.xxhash64("text").bitwiseAND(0x7FFFFFFF).alias("tag"), "text")
    texts, copied, copies = split_copies(tagged.drop("doc_id"))
    covered = repeats(texts, copied, size).unionByName(copies.withColumns({"start": F.lit(0), "n": F.lit(int(_ALL))}))
    # Dealt out before they are gathered: most documents' windows lie in many tasks, so lists made there save nothing.
    covered = covered.repartition("place", "tag").groupBy("place", "tag").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))
    joined = tagged.join(covered, ["place", "tag"], "left")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffer(batch.column(1))
            texts, total, removed = [], [], []
            for i, (starts, counts) in enumerate(zip(batch.column(2), batch.column(3))):
                words = split_words(data[at[i] : at[i + 1]], np.array([0, at[i + 1] - at[i]]))
                change = np.zeros(len(words.start) + 1, dtype=np.int64)
                if starts.is_valid and len(words.start) >= size:
                    begin, n = starts.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
                    np.add.at(change, begin, 1)
                    np.add.at(change, np.minimum(begin + n + size - 1, len(words.start)), -1)
                kept = np.cumsum(change[:-1]) == 0
                total.append(len(kept))
                removed.append(len(kept) - int(kept.sum()))
                start, end = words.start[kept], words.end[kept]
                spread = np.zeros(len(words.data) + 2, dtype=np.int8)
                spread[start] += 1
                spread[end + 1] -= 1  # with the blank after the word
                out = np.append(words.data, np.uint8(32))
                out[end] = 32
                texts.append(out[np.cumsum(spread[:-1], dtype=np.int8) > 0].tobytes()[:-1].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return joined.select("doc_id", "text", "starts", "counts").mapInArrow(
        rebuild, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand earlier."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
