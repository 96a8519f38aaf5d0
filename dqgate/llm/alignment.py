"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizations cover the same bytes. Where a token of each ends at the same byte, a group closes; tokens in one
group are linked. To find these bytes, the two sorted lists of token ends are merged in pieces of equal work: a
binary search along evenly spaced diagonals of the merge tells where each piece starts in either list, pieces are
then independent, and an end shared across the border of two pieces is stitched afterwards.

Neither tokenizer has tokens that run from a word into a following space, so texts are taken apart before spaces
and every distinct word of a block of documents is encoded and aligned once. A block then needs corpus-wide counts
for its own distinct links only: these are requested and returned by one join, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.llm.tables import read_table, stored

#: Token ends merged in one piece.
PIECE = 1 << 16
#: Distinct words, and bytes of distinct words, from which on a block of documents closes.
BLOCK_WORDS, BLOCK_BYTES = 250_000, 16 << 20
#: Words of documents whose links are counted at a time.
SLICE = 300_000

#: Split pattern of the byte-level tokenizer.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SEVERAL_BLANKS = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S) ")

_BLOCKS = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "words binary, first binary, link binary, times binary, pairs array<bigint>, documents array<bigint>")
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups_sha256 string")


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two increasing lists that hold the same value."""
    diagonal = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():  # where each diagonal crosses the path of the merge; of equal ends a's goes first
        middle = (low + high) // 2
        open_ = low < high
        before = np.zeros(len(low), dtype=bool)
        before[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    in_a, in_b = np.append(low, len(a)), np.append(diagonal - low, len(b))
    found_a, found_b = [], []
    for i, j, k, m in zip(in_a, in_a[1:], in_b, in_b[1:]):
        at = np.searchsorted(b[k:m], a[i:j])
        same = np.flatnonzero(at < m - k)
        same = same[b[k:m][at[same]] == a[i:j][same]]
        found_a.append(i + same)
        found_b.append(k + at[same])
    # An end of a may be the last of its piece and its equal in b the first of the next.
    border = np.flatnonzero((in_a[1:-1] > 0) & (in_b[1:-1] < len(b))) + 1
    border = border[a[in_a[border] - 1] == b[in_b[border]]]
    found_a, found_b = np.concatenate([*found_a, in_a[border] - 1]), np.concatenate([*found_b, in_b[border]])
    return np.sort(found_a), np.sort(found_b)


class Tokenizers:
    """A byte-level BPE tokenizer (a) and a sentence-piece BPE model (b) with the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        with open(byte_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids = model["vocab"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if any(ids[token] != 256 + i for i, token in enumerate(merged)):
            raise ValueError(f"{byte_file}: tokens aren't numbered in the order of their merges")
        # Printable Latin-1 characters stand for their bytes, the characters from 256 on for the others.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte[c] for c in token): i for token, i in ids.items() if i < 256 + len(merged)}
        self._a = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{piece_file}: a token runs from a word into a space")
        self._bytes_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(pieces)]
        self.size_a = np.zeros(len(ranks), dtype=np.int64)
        self.size_a[list(ranks.values())] = list(map(len, ranks))
        self.size_b = np.array(list(map(len, self._bytes_b)))
        # Tokens as they stand in a list of groups: not last in their part of a group, and last.
        self.texts = [f"{i}{mark}".encode() for n, marks in ((len(ranks), ",|"), (len(pieces), ",;")) for mark in marks for i in range(n)]
        self.text_sizes = np.array(list(map(len, self.texts)))

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Tokens of words, each with a space before it, where they give back the words' bytes; else none."""
        found_a, found_b = [self._a.encode_ordinary(" " + word) for word in words], self._b.encode(words, num_threads=1)
        if "" in words:  # the piece model puts no space before nothing
            found_b[words.index("")] = [self._b.piece_to_id("▁")]
        # The byte-level tokenizer loses nothing. Words are looked at one by one only if some word of theirs differs.
        whole = [b" " + word.encode() for word in words]
        flat, first = _flat(found_b)
        ends = np.append(0, np.cumsum(self.size_b[flat]))[first[1:]]
        if (ends != np.cumsum(list(map(len, whole)))).any() or b"".join(map(self._bytes_b.__getitem__, flat.tolist())) != b"".join(whole):
            for at, word in enumerate(whole):
                if b"".join(map(self._bytes_b.__getitem__, found_b[at])) != word:
                    found_a[at] = found_b[at] = []
        return found_a, found_b


def words_of(text: str) -> list[str]:
    """The text cut before every run of spaces that follows another character, each part without its first space."""
    return _BEFORE_SPACE.split(text) if _SEVERAL_BLANKS.search(" " + text) else text.split(" ")


class _Numbers(dict):
    """Words by the order in which they came."""

    size = 0

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.size += len(word)
        return number


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and where each list starts."""
    first = np.append(0, np.cumsum(np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))))
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(first[-1])), first


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.arange(int(count.sum())) + np.repeat(start - np.cumsum(count) + count, count)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values)
    head = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, dtype=np.int64)
    return values[head], np.diff(np.append(head, len(values)))


def _word_links(tokenizers: Tokenizers, words: list[str]) -> tuple:
    """For each word: tokens of either kind, groups, links, and its groups as text; then its links, and how often each occurs."""
    (a, first_a), (b, first_b) = map(_flat, tokenizers.encode(words))
    end_a, end_b = shared_ends(np.cumsum(tokenizers.size_a[a]), np.cumsum(tokenizers.size_b[b]))
    cut_a, cut_b = np.append(0, end_a + 1), np.append(0, end_b + 1)
    size_a, size_b = np.diff(cut_a), np.diff(cut_b)
    groups = np.searchsorted(cut_a, first_a)  # words end where groups do
    links = np.append(0, np.cumsum(size_a * size_b))
    # Tokens of a group as text, those of a before those of b.
    text = np.empty(len(a) + len(b), dtype=np.int64)
    at_a, at_b = np.arange(len(a)) + np.repeat(cut_b[:-1], size_a), np.arange(len(b)) + np.repeat(cut_a[1:], size_b)
    text[at_a], text[at_b] = a, b + 2 * len(tokenizers.size_a)
    text[at_a[end_a]] += len(tokenizers.size_a)
    text[at_b[end_b]] += len(tokenizers.size_b)
    until = np.append(0, np.cumsum(tokenizers.text_sizes[text]))[first_a + first_b].tolist()
    joined = b"".join(map(tokenizers.texts.__getitem__, text.tolist()))
    texts = [joined[i:j] for i, j in zip(until, until[1:])]
    # Equal tokens of a group count once, with their number, so a long group of repeated tokens stays small.
    number = np.arange(len(size_a))
    held_a, times_a = _distinct(np.repeat(number, size_a) << 32 | a)
    held_b, times_b = _distinct(np.repeat(number, size_b) << 32 | b)
    start_b = np.searchsorted(held_b >> 32, np.arange(len(size_a) + 1))
    count = np.diff(start_b)[held_a >> 32]
    other = _spread(start_b[held_a >> 32], count)
    held_a = np.repeat(held_a, count)
    pairs = (held_a & 0xFFFFFFFF) << 32 | held_b[other] & 0xFFFFFFFF
    own = np.diff(np.searchsorted(held_a >> 32, groups))
    counts = np.stack([np.diff(first_a), np.diff(first_b), np.diff(groups), np.diff(links[groups])])
    return counts, texts, own, pairs, np.repeat(times_a, count) * times_b[other]


class WordLinks:
    """Groups and links of the distinct words of a block: those of word i are first[i] to first[i + 1]."""

    def __init__(self, tokenizers: Tokenizers, words: list[str], part: int = 50_000):
        parts = [_word_links(tokenizers, words[i : i + part]) for i in range(0, max(len(words), 1), part)]
        self.counts = np.concatenate([p[0] for p in parts], axis=1)
        self.texts = list(chain.from_iterable(p[1] for p in parts))
        self.first = np.append(0, np.cumsum(np.concatenate([p[2] for p in parts])))
        self.times = np.concatenate([p[4] for p in parts])
        pairs = np.concatenate([p[3] for p in parts])
        del parts
        self.pairs = _distinct(pairs)[0]
        self.link = np.searchsorted(self.pairs, pairs).astype(np.uint32)


def _documents_with(links: WordLinks, words: list[np.ndarray]) -> np.ndarray:
    """How many of the documents, given by their words, hold each link."""
    found, size = np.zeros(len(links.pairs), dtype=np.int64), np.diff(links.first)
    ends = np.cumsum([0, *map(len, words)])
    at = 0
    while at < len(words):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE, "right")) - 1)
        document = np.repeat(np.arange(to - at), np.diff(ends[at : to + 1]))
        own = _distinct(document << 32 | np.concatenate(words[at:to]))[0]
        word = own & 0xFFFFFFFF
        held = _distinct(np.repeat(own >> 32 << 32, size[word]) | links.link[_spread(links.first[word], size[word])])[0]
        found += np.bincount(held & 0xFFFFFFFF, minlength=len(found))
        at = to
    return found


def _block(tokenizers: Tokenizers, block: int, numbers: _Numbers, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    """One row for each document and one for what their words share."""
    links = WordLinks(tokenizers, list(numbers))
    out, readable = [], []
    for doc_id, words in rows:
        words = np.frombuffer(words, dtype=np.uint32)
        if not len(words) or not links.counts[0, words].all():  # a word without tokens can't be read back
            out.append((block, doc_id, 0, 0, 0, 0, "", b"") + (None,) * 5)
            continue
        readable.append(words)
        digest = hashlib.sha256(b"".join(map(links.texts.__getitem__, words.tolist()))[:-1]).hexdigest()
        out.append((block, doc_id, *links.counts[:, words].sum(axis=1).tolist(), digest, words.tobytes()) + (None,) * 5)
    out.append((block, None, None, None, None, None, None, None, links.first.astype(np.int64).tobytes(),
                links.link.tobytes(), links.times.astype(np.int64).tobytes(),
                links.pairs, _documents_with(links, readable)))
    kinds = [pa.int64()] * 6 + [pa.string()] + [pa.binary()] * 4 + [pa.list_(pa.int64())] * 2
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                     [part.split()[0] for part in _BLOCKS.split(", ")])


def align(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token, group and link counts of every document, and how common its links are.

    Reads ``doc_id`` and ``text``. A link is a pair of tokens, one of each tokenizer, in one group; its count is the number of
    documents that hold it. ``count_sum`` adds up the counts of a document's links, ``n_best`` numbers the links that no
    other of the same first token exceeds. ``groups_sha256`` is the digest of all groups, as token ids: ``a1,a2|b1;a3|b2``. Special
    tokens in a text are plain text. A text that is null or empty, or that a tokenizer doesn't give back byte for byte, has
    zeros and an empty digest. Repeated rows count each.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(byte_file, piece_file)
        context = TaskContext.get()
        block = (context.partitionId() if context else 0) << 32
        numbers, rows = _Numbers(), []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                rows.append((doc_id, array("I", map(numbers.__getitem__, words_of(text)) if text else ())))
                if len(numbers) >= BLOCK_WORDS or numbers.size >= BLOCK_BYTES or len(rows) >= BLOCK_WORDS:
                    yield from _block(tokenizers, block, numbers, rows)
                    block, numbers, rows = block + 1, _Numbers(), []
        if rows:
            yield from _block(tokenizers, block, numbers, rows)

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    table = stored(texts.mapInArrow(blocks, _BLOCKS), "aligned")
    requests = table.where("pairs is not null").select(
        "block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("at", "held")).select("block", "at", "held.*")
    counts = stored(requests.groupBy("pairs").agg(F.sum("documents").alias("count")), "link-counts")
    token = F.shiftright("pairs", 32).alias("token")
    highest = counts.groupBy(token).agg(F.max("count").alias("highest"))  # a row for each token of the vocabulary at most
    marked = counts.select("pairs", "count", token).join(F.broadcast(highest), "token").select(
        "pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = requests.select("block", "at", "pairs").join(marked, "pairs").select(F.col("block").alias("of"), "at", "count", "best")

    def total(held: pa.Table, answers: pa.Table) -> pa.Table:
        shared = held.filter(pa.compute.is_valid(held["first"]))
        first, link, times = (np.frombuffer(shared[name][0].as_py(), dtype=kind) for name, kind in (
            ("first", np.int64), ("link", np.uint32), ("times", np.int64)))
        at, sums = answers["at"].to_numpy(), []
        for values in (answers["best"].to_numpy(), answers["count"].to_numpy()):
            of_link = np.zeros(len(at), dtype=np.int64)
            of_link[at] = values
            running = np.append(0, np.cumsum(of_link[link] * times))
            sums.append(running[first[1:]] - running[first[:-1]])
        rows = held.filter(pa.compute.is_valid(held["words"]))
        words = [np.frombuffer(w.as_py(), dtype=np.uint32) for w in rows["words"]]
        best, count = (pa.array([int(of_word[w].sum()) for w in words], pa.int64()) for of_word in sums)
        return pa.table([*(rows[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), best, count, rows["groups_sha256"]],
                        names=[part.split()[0] for part in ALIGNED.split(", ")])

    return table.drop("pairs", "documents").groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(total, ALIGNED)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Aligns the two tokenizers in TOKENIZER_DIR over all documents."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align(read_table(spark, folder, "documents"), *files)
