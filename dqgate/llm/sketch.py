"""A count-min sketch that tells which hashed items may occur more than once.

Tasks send the counters they touched, as gaps between sorted positions, so traffic
follows the number of items and not the size of the sketch. Counters stop at two.
The merged sketch never misses a repeated item; a fuller one only lets more single
items through. Its size is fixed, so it can be broadcast at any scale of data.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Positions of the sketch, as a power of two, over all its rows: one bit each when broadcast (32 MB).
BITS = 28
_SLICE = 22
#: Positions that a task gathers before it sends them.
_GATHER = 6_000_000
#: Counters of an exact count of items, and those that one task merges, as powers of two: one byte each when broadcast (32 MB).
_COUNTERS, _PART = 25, 20
_TURN = [np.uint64(x) for x in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def positions(hashes: np.ndarray, row: int, depth: int) -> np.ndarray:
    """Counters of hashed items in one row of the sketch."""
    width = np.uint64((1 << BITS) // depth)
    return (((hashes * _TURN[row]) >> np.uint64(32)) * width >> np.uint64(32)).astype(np.uint32) + np.uint32(row * int(width))


def gaps(sorted_positions: np.ndarray, start: int, kind: type = np.uint8) -> bytes:
    """Distances between positions, one number of a kind each; its largest value adds up with what follows."""
    most = np.iinfo(kind).max
    gap = np.diff(sorted_positions.astype(np.int64), prepend=start - 1)
    out = np.full(int((gap // most).sum()) + len(gap), most, dtype=kind)
    out[np.cumsum(gap // most + 1) - 1] = gap % most
    return out.tobytes()


def places(distances: bytes, kind: type = np.uint8) -> np.ndarray:
    """Positions from the start of a slice on."""
    gap = np.frombuffer(distances, dtype=kind)
    return (np.cumsum(gap, dtype=np.int64) - 1)[gap != np.iinfo(kind).max]


def _sent(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if not gathered:
        return
    at = np.sort(np.concatenate(gathered))
    new = np.ones(len(at), dtype=bool)
    new[1:] = at[1:] != at[:-1]
    again = at[1:][~new[1:]]
    again = again[np.flatnonzero(np.diff(again, prepend=np.uint32(0xFFFFFFFF)))] if len(again) else again
    once = at[new]
    starts = np.arange(0, (1 << BITS) + 1, 1 << _SLICE, dtype=np.int64)
    cut, cut2 = np.searchsorted(once, starts), np.searchsorted(again, starts)
    rows = [(i, gaps(once[cut[i] : cut[i + 1]], int(starts[i])), gaps(again[cut2[i] : cut2[i + 1]], int(starts[i])))
            for i in range(len(starts) - 1) if cut[i] < cut[i + 1]]
    if rows:
        a, b, c = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.binary()), pa.array(c, pa.binary())],
                                         ["slice", "once", "again"])


def _gathered(parts: DataFrame) -> Iterator[tuple[int, bytes]]:
    """The parts of a merged sketch, 32 MB together at most, by one job for all partitions."""
    for batch in parts.toArrow().to_batches():
        yield from zip(*(c.to_pylist() for c in batch.columns))


def repeated_items(df: DataFrame, items: Callable[[pa.RecordBatch], Iterator[np.ndarray]], depth: int, times: int = 2) -> np.ndarray:
    """Bits of the merged sketch: set where a counter reached ``times``, one or two. ``items`` yields 64-bit hashes of a batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for batch in batches:
            for hashes in items(batch):
                for row in range(depth):
                    gathered.append(positions(hashes, row, depth))
                n += depth * len(hashes)
                if n > _GATHER:
                    yield from _sent(gathered)
                    gathered, n = [], 0
        yield from _sent(gathered)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, once, again in zip(*(c.to_pylist() for c in batch.columns)):
                counter = counters.setdefault(i, np.zeros(1 << _SLICE, dtype=np.uint8))
                at = places(once)
                counter[at] = np.minimum(counter[at] + 1, 2)
                counter[places(again)] = 2
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counters), pa.int32()), pa.array(
                [zlib.compress(np.packbits(c >= times), 1) for c in counters.values()], pa.binary())], ["slice", "bits"])

    found = np.zeros(1 << (BITS - 3), dtype=np.uint8)
    size = 1 << (_SLICE - 3)
    counted = df.mapInArrow(count, "slice int, once binary, again binary").repartition("slice")
    for i, bits in _gathered(counted.mapInArrow(merge, "slice int, bits binary")):
        found[i * size : (i + 1) * size] = np.frombuffer(zlib.decompress(bits), dtype=np.uint8)
    return found


def occurrences(df: DataFrame, items: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Counters of hashed items, up to 255; :func:`occurs` reads them. Items that share a counter add up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for batch in batches:
            for hashes in items(batch):
                gathered.append(_counter(hashes))
                n += len(hashes)
                if n > _GATHER:
                    yield from sent(gathered)
                    gathered, n = [], 0
        yield from sent(gathered)

    def sent(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if gathered:
            at, times = np.unique(np.concatenate(gathered), return_counts=True)
            cut = np.searchsorted(at, np.arange(0, (1 << _COUNTERS) + 1, 1 << _PART))
            rows = [(i, gaps(at[a:b], i << _PART), np.minimum(times[a:b], 255).astype(np.uint8).tobytes())
                    for i, (a, b) in enumerate(zip(cut, cut[1:])) if a < b]
            kinds = (pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "at", "times"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, at, times in zip(*(c.to_pylist() for c in batch.columns)):
                counter = counters.setdefault(i, np.zeros(1 << _PART, dtype=np.uint8))
                at = places(at)
                counter[at] = np.minimum(counter[at] + np.frombuffer(times, dtype=np.uint8).astype(np.uint16), 255)
        yield pa.RecordBatch.from_arrays([pa.array(list(counters), pa.int32()), pa.array(
            [zlib.compress(c, 1) for c in counters.values()], pa.binary())], ["part", "counters"])

    found = np.zeros(1 << _COUNTERS, dtype=np.uint8)
    counted = df.mapInArrow(count, "part int, at binary, times binary").repartition("part")
    for i, part in _gathered(counted.mapInArrow(merge, "part int, counters binary")):
        found[i << _PART : (i + 1) << _PART] = np.frombuffer(zlib.decompress(part), dtype=np.uint8)
    return found


def _counter(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _TURN[1]) >> np.uint64(64 - _COUNTERS)).astype(np.uint32)


def occurs(counters: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often items occur: never less than this says up to 255, which stands for any number above, too."""
    return counters[_counter(hashes)]


def may_repeat(bits: np.ndarray, hashes: np.ndarray, depth: int) -> np.ndarray:
    """True for items that may occur more than once, and for all that do."""
    result = np.ones(len(hashes), dtype=bool)
    for row in range(depth):
        at = positions(hashes, row, depth)
        result &= (bits[at >> np.uint32(3)] >> (7 - (at & np.uint32(7))).astype(np.uint8)) & 1 == 1
    return result
