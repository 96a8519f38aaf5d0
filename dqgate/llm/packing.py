"""Packing tokenized documents into sequences of a fixed length.

Every document is tokenized and closed with an end token. A document longer than
a sequence is cut into full sequences and one shorter first piece. The pieces of
a partition then go, in order, through a bounded-space online best fit: a fixed
number of sequences stays open, a bitset holds which amounts of free space they
have, a piece goes where it leaves the least space, and when a new sequence is
needed the fullest open one is closed. Partitions pack on their own, so nothing
is shuffled and a lost task repeats alone.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.llm.tables import read_table

PACKED = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"

#: A token never runs over a space that a character other than white space follows.
_CUT = re.compile(r" (?=\S)")

#: In texts of Latin letters, a run of letters with one space before it is encoded on its own, except where the text
#: holds a contraction, a special token, other letters or numerals, or several blanks that end in another than a space.
_LETTERS = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)")
_OTHER = re.compile("['\u00aa\u00b2\u00b3\u00b5\u00b9\u00ba\u00bc-\u00be]|[^\x00-\u024f\u2010-\u2027]|<\\||\\s[^\\S ]")
#: Without any of these, only "<|" and a line feed after a blank can match the above; one set of characters is searched much faster.
_RARE = re.compile("['\t\x0b-\r\x1c-\x1f\x85\xa0\u00aa\u00b2\u00b3\u00b5\u00b9\u00ba\u00bc-\u00be\u0250-\u200f\u2028-\U0010ffff]")


def _in_letters(text: str) -> bool:
    """Whether runs of letters can be encoded on their own."""
    if "<|" in text or "\n\n" in text or " \n" in text:
        return False
    return not _RARE.search(text) or not _OTHER.search(text)


class _Tokens(dict):
    """Token ids of text chunks as little-endian 32-bit integers, encoded on first use."""

    def __init__(self, tokenizer, before: str, most: int = 800_000):
        super().__init__()
        self.tokenizer, self.before, self.most = tokenizer, before, most

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self.tokenizer.encode(self.before + chunk, add_special_tokens=False).ids
        value = self[chunk] = array("I", ids).tobytes()
        return value


def encoder(tokenizer):
    """Function from a text to its token ids as bytes, the same as encoding the text at once."""
    bare, spaced = _Tokens(tokenizer, ""), _Tokens(tokenizer, " ")

    def encode(text: str) -> bytes:
        if _in_letters(text):
            return b"".join(map(bare.__getitem__, _LETTERS.split(text)))
        chunks = _CUT.split(text)
        return b"".join((bare[chunks[0]], *map(spaced.__getitem__, chunks[1:])))

    return encode


class OpenSequences:
    """Bounded-space best fit over sequences of one length."""

    def __init__(self, length: int, most_open: int, first_id: int = 0):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self.free = 0  # bit f: some open sequence has f places left
        self.open: dict[int, list[int]] = defaultdict(list)
        self.count = 0

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset of a piece."""
        fits = self.free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            sequence = self._take(left)
        else:
            left, sequence = self.length, self.next_id
            self.next_id += 1
            if size < self.length and self.count == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
        if left > size:
            self.open[left - size].append(sequence)
            self.free |= 1 << (left - size)
            self.count += 1
        return sequence, self.length - left

    def _take(self, left: int) -> int:
        bins = self.open[left]
        sequence = bins.pop()
        if not bins:
            self.free &= ~(1 << left)
        self.count -= 1
        return sequence


def pack(
    documents: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2, open_sequences: int = 512,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece of each document: its ids and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit token ids. A null or empty text is the end token alone; a null id
    stays null; repeated rows are packed each. Sequences have no gaps before their last piece.
    """
    # A Python worker keeps a broadcast value between tasks, and so the chunks that its encoder already knows.
    kept = documents.sparkSession.sparkContext.broadcast({})

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if not kept.value:
            kept.value["encode"] = encoder(Tokenizer.from_file(tokenizer_file))
        encode = kept.value["encode"]
        end = array("I", [end_id]).tobytes()
        context = TaskContext.get()
        bins = OpenSequences(length, open_sequences, (context.partitionId() if context else 0) << 36)
        full = 4 * length
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows: list[tuple] = []
                part = batch.slice(at, 512)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encode(text or "") + end
                    first = len(ids) % full or full
                    for piece, stop in enumerate(range(first, len(ids) + 1, full)):
                        start = max(0, stop - full)
                        own = ids[start:stop] if piece else ids[:first]
                        sequence, offset = bins.place(len(own) // 4)
                        rows.append((doc_id, piece, start // 4 if piece else 0, len(own) // 4, sequence, offset, own))
                columns = list(zip(*rows))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])

    slim = documents.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"))
    return slim.mapInArrow(tasks, PACKED)


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with a CRC-32 of their ids in place of the ids."""
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id",
                         "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 1024 tokens with the tokenizer in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_checksums(pack(read_table(spark, folder, "documents"), tokenizer))
