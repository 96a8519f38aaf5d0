"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.llm.tables import bounded_sample, held_out, read_table
from dqgate.llm.words import blocks, text_buffer

UNDETERMINED = "und"

#: Lengths of the n-grams in characters, and the bits of their hash.
SIZES, BITS = (2, 3, 4), 16

_LOWER = np.arange(128, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Blanks, digits and ASCII punctuation all read as one space.
_LOWER[[b for b in range(128) if not chr(b).isalpha()]] = 32


def characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of UTF-8 texts, and where each text starts among them."""
    first = (data & 0xC0) != 0x80
    start = np.flatnonzero(first)
    size = np.diff(np.append(start, len(data)))
    code = data[start].astype(np.uint32)
    plain = code < 128
    code[plain] = _LOWER[code[plain]]
    for i in range(1, 4):
        longer = np.flatnonzero(size > i)
        code[longer] |= data[start[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return code, np.searchsorted(start, at)


def ngrams(code: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of each length that start at each character; a text's last ones end in spaces."""
    gap = max(SIZES) - 1
    place = np.arange(len(code)) + gap * np.repeat(np.arange(len(at) - 1), np.diff(at))
    spaced = np.full(len(code) + gap * (len(at) - 1), 32, dtype=np.uint32)
    spaced[place] = code
    for size in SIZES:
        gram = np.full(len(spaced) - gap, size, dtype=np.uint32) if len(code) else code
        for i in range(size):
            gram = (gram * np.uint32(0x01000193)) ^ spaced[i : i + len(gram)]
        yield ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))[place]


def learn(documents: DataFrame, most: int = 4000, text_column: str = "text",
          language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each n-gram bucket in each.

    Learns from about ``most`` texts of each language, chosen by a hash of the text. Rows without a text or a
    language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, at = text_buffer(batch.column(1))
            for i, language in enumerate(batch.column(0).to_pylist()):
                total = totals.setdefault(language, np.zeros(1 << BITS, dtype=np.int64))
                for grams in ngrams(*characters(data[at[i] : at[i + 1]], at[i : i + 2] - at[i])):
                    total += np.bincount(grams, minlength=1 << BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
            ["language", "counts"])

    known = documents.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    sample = bounded_sample(known, "language", "text", most).coalesce(8)
    totals: dict[str, np.ndarray] = {}
    for language, counts in sample.mapInArrow(count, "language string, counts binary").toLocalIterator():
        totals[language] = totals.get(language, 0) + np.frombuffer(counts, dtype=np.int64)
    languages = sorted(totals)
    if not languages:
        return [], np.zeros((0, 1 << BITS), dtype=np.float32)
    counts = np.stack([totals[x] for x in languages]) + 0.5
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def identify(documents: DataFrame, languages: list[str], weights: np.ndarray, text_column: str = "text",
             language_as: str = "lang_pred", score_as: str = "score") -> DataFrame:
    """Documents with their likeliest language and its probability.

    Null texts and texts without a letter are ``und`` with score 0, and so is everything if no language was
    learned. Equal probabilities go to the language that sorts first.
    """
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value
        for batch in batches:
            data, at = text_buffer(batch.column(batch.schema.get_field_index(text_column)))
            best, sure = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows)
            for i, j in blocks(at) if len(languages) else ():
                code, first = characters(data[at[i] : at[j]], at[i : j + 1] - at[i])
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                total = np.zeros((len(languages), len(full)))
                for grams in ngrams(code, first):
                    for k, row in enumerate(table):
                        total[k] += np.add.reduceat(row[grams], first[full], dtype=np.float64)
                total -= total.max(axis=0)
                best[i + full] = total.argmax(axis=0)
                sure[i + full] = 1 / np.exp(total).sum(axis=0)
            names = pa.array([languages[b] for b in best] if languages else [None] * batch.num_rows, pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, pa.array(sure)],
                                             [*batch.schema.names, language_as, score_as])

    base = documents.drop(language_as, score_as)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema)
    scored = base.mapInArrow(score, f"{fields}, `{language_as}` string, `{score_as}` double")
    known = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)) & F.col(language_as).isNotNull()
    return scored.withColumns({language_as: F.when(known, F.col(language_as)).otherwise(UNDETERMINED),
                               score_as: F.when(known, F.col(score_as)).otherwise(0.0)})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    languages, weights = learn(documents.where(~held_out(F.col("doc_id"))))
    return identify(documents.select("doc_id", "text"), languages, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
