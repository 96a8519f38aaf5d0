"""Words of whole texts, hashed in bulk with numpy.

A word is a run of characters other than the six ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). Texts stay UTF-8 bytes in one
buffer, so a batch costs a few vector operations instead of one Python object
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pattern of one word, for Python's and Java's regular expressions alike.
WORD = r"[^\x20\x09-\x0D]+"

#: UTF-8 bytes hashed at a time; a longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one to one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE[_BLANK] = 0
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


@dataclass
class Words:
    """Words of consecutive texts: those of text i are first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray  # in data
    end: np.ndarray
    data: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(at):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(at: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts holding about size bytes each."""
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = j


def split_words(data: np.ndarray, at: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts in a buffer; lower reads A-Z as a-z."""
    n = len(at) - 1
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(n + 1, dtype=np.int64), none, none, data)
    blank = _BLANK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    begins = ~blank
    begins[1:] &= blank[:-1] | edge[1:-1]
    ends = ~blank
    ends[:-1] &= blank[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, at)
    if not len(start):
        return Words(np.zeros(0, dtype=np.uint64), first, start, end, data)
    place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
    power = np.full(int((end - start).max()) + 1, np.uint64(0xD6E8FEB86659FD95))
    power[0] = 1
    np.cumprod(power, out=power)
    np.minimum(place, len(power) - 1, out=place)  # blanks after a word count nothing
    value = (_BYTE_LOWER if lower else _BYTE)[data[start[0] :]] * power[place]
    return Words(mix(np.add.reduceat(value, start - start[0])), first, start, end, data)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the size words from each word on; needs that many words after it."""
    done, have, part, width = None, 0, hashes, 1
    while True:
        if size & width:
            if done is None:
                done = part
            else:
                n = len(hashes) - have - width + 1
                if n <= 0:
                    return hashes[:0]
                done = mix(done[:n] * _ODD + part[have : have + n])
            have += width
        if have == size:
            return done[: max(0, len(hashes) - size + 1)]
        if len(part) <= width:
            return hashes[:0]
        part = mix(part[:-width] * _ODD + part[width:])
        width *= 2


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words from which size words lie in one text, and the number of them in each text."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    begin = np.repeat(first[:-1] - np.cumsum(count) + count, count)
    return begin + np.arange(int(count.sum())), count
