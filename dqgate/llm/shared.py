"""How many items of each document other documents hold too, at any size of the data.

Items are dealt by ranges of their hashes. One task sees all items of a range, tells
which occur more than once, and returns the documents that hold those. An item costs
about four bytes on the way there, whatever their number. Hashes are cut to a length
that grows with the data, so an item can look shared without being so, but never
the other way round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dqgate.llm.sketch import gaps, places

#: Places of one range, as a power of two; items and documents that a task gathers before it sends them.
_RANGE, _ITEMS, _DOCUMENTS = 23, 4_000_000, 50_000
#: Documents read at a time: with those gathered, their numbers fit 16 bits.
ROWS = 10_000


def shared_items(df: DataFrame, items: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]],
                 columns: list[str], size: int) -> DataFrame:
    """The 64-bit ``columns`` of each document and ``shared``, the number of its items that another one holds.

    ``items`` yields for some documents of a batch: their columns, one row each, the distinct hashed items of all, and where
    each document's items start. ``size`` is about the number of items or more.
    """
    bits = min(48, max(16, size.bit_length()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        chunk = (context.partitionId() if context else 0) << 32
        about, gathered, documents, n = [], [], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                for rows, found, first in items(batch.slice(at, ROWS)):
                    owner = np.repeat(np.arange(documents, documents + len(rows), dtype=np.uint64), np.diff(first))
                    place = (found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
                    about.append(rows)
                    gathered.append(place << np.uint64(16) | owner)
                    documents, n = documents + len(rows), n + len(found)
                    if n > _ITEMS or documents > _DOCUMENTS:
                        yield sent(chunk, about, gathered)
                        chunk, about, gathered, documents, n = chunk + 1, [], [], 0, 0
        if about:
            yield sent(chunk, about, gathered)

    def sent(chunk: int, about: list[np.ndarray], gathered: list[np.ndarray]) -> pa.RecordBatch:
        """The documents of a chunk, in a range of their own below zero, and its items by range."""
        found = np.concatenate(gathered)
        found.sort()
        place, owner = (found >> np.uint64(16)).astype(np.int64), found.astype(np.uint16)
        starts = np.arange(0, (1 << bits) + (1 << _RANGE), 1 << _RANGE)
        cut = np.searchsorted(place, starts)
        rows = [(-1 - chunk, chunk, None, np.concatenate(about).astype(np.int64).tobytes())]
        rows += [(i, chunk, gaps(place[a:b], int(starts[i]), np.uint16), owner[a:b].tobytes())
                 for i, (a, b) in enumerate(zip(cut, cut[1:])) if a < b]
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["range", "chunk", "at", "owner"])

    def meet(table: pa.Table) -> pa.Table:
        """Of the items of one range, the owners of those that occur again."""
        chunk, owner = table["chunk"], table["owner"]
        listed = table["range"][0].as_py() < 0
        if not listed:
            place = [places(x.as_buffer(), np.uint16) for x in table["at"]]
            key = np.concatenate(place).astype(np.uint64) << np.uint64(32)
            key |= np.arange(len(key), dtype=np.uint64)
            key.sort()
            same = (key[1:] ^ key[:-1]) >> np.uint64(32) == 0
            again = np.zeros(len(key) + 1, dtype=bool)
            again[1:-1] = same
            again[:-2] |= same
            held = np.zeros(len(key), dtype=bool)
            held[(key & np.uint64(0xFFFFFFFF))[again[:-1]]] = True
            cut = np.cumsum([0, *map(len, place)])
            owner = pa.array([np.frombuffer(x.as_buffer(), dtype=np.uint16)[held[a:b]].tobytes()
                              for x, a, b in zip(owner, cut, cut[1:])], pa.binary())
        return pa.table({"chunk": chunk, "listed": pa.array([listed] * len(table)), "owner": owner})

    def count(table: pa.Table) -> pa.Table:
        """Documents of one chunk with the number of their shared items."""
        about, total = None, np.zeros(1 << 16, dtype=np.int64)
        for listed, owner in zip(table["listed"].to_pylist(), table["owner"]):
            if listed:
                about = np.frombuffer(owner.as_buffer(), dtype=np.int64).reshape(-1, len(columns))
            else:
                total += np.bincount(np.frombuffer(owner.as_buffer(), dtype=np.uint16), minlength=1 << 16)
        return pa.table({**{c: about[:, i] for i, c in enumerate(columns)}, "shared": total[: len(about)]})

    dealt = df.mapInArrow(deal, "range long, chunk long, at binary, owner binary")
    met = dealt.groupBy("range").applyInArrow(meet, "chunk long, listed boolean, owner binary")
    return met.groupBy("chunk").applyInArrow(count, ", ".join(f"{c} long" for c in [*columns, "shared"]))
