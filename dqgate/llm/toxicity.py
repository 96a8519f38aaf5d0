"""Toxic text, told by which of two Zstandard dictionaries compresses it better.

Two dictionaries are trained on labelled texts. Both hold the common words of
ordinary text; the toxic one also holds the words that mark toxic text: those seen
after many different words there and after few elsewhere, so that a passage copied
many times counts once. A text is read in windows of one word. A window that the
toxic dictionary shortens by several bytes more than the ordinary one speaks for
toxicity, and a logistic curve over the counts of such windows, fitted to texts
kept apart from those the dictionaries saw, turns them into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.llm.tables import bounded_sample, held_out, read_table

#: Savings are counted from 1 byte to this many.
MOST_SAVED = 8

#: Probability from which a text is toxic.
TOXIC_FROM = 0.3

#: Compression level; lower ones overlook matches as short as a word.
LEVEL = 12

_WORD = re.compile(r"[^\W\d_]+")
#: Both dictionaries end in these bytes and every window starts with them, so that even one word is worth a
#: compressed block and lengths differ by single bytes.
_LEAD = bytes(range(0x80, 0xA8))


def windows_of(text: str | None) -> list[str]:
    """Lower-case words, without digits, marks and blanks."""
    return _WORD.findall((text or "").lower())


def marked_words(toxic: list[np.ndarray], ordinary: list[np.ndarray], names: list[str],
                 evidence: float = 12.0) -> tuple[list[str], list[str]]:
    """Words that mark toxic text, least evidence first, and common ordinary words, rarest first.

    Texts are arrays of places in ``names``. A word counts once for each word it follows. ``evidence`` is the least
    log-likelihood ratio (G).
    """
    def seen(texts: list[np.ndarray]) -> np.ndarray:
        pairs = [np.concatenate([[len(names)], t[:-1]]) * len(names) + t for t in texts if len(t)]
        return np.bincount(np.unique(np.concatenate(pairs)) % len(names), minlength=len(names)) if pairs else np.zeros(
            len(names), dtype=np.int64)

    a, b = seen(toxic), seen(ordinary)
    n_a, n_b = max(1, a.sum()), max(1, b.sum())
    mean = np.maximum(a + b, 1) / (n_a + n_b)
    g = 2 * (a * np.log(np.maximum(a, 1) / (mean * n_a)) + b * np.log(np.maximum(b, 1) / (mean * n_b)))
    marks = (a / n_a > 4 * b / n_b) & (g > evidence)
    marked = sorted((g[i], names[i]) for i in np.flatnonzero(marks))
    common = sorted((-b[i], names[i]) for i in np.flatnonzero((b > 0) & ~marks))[:4000]
    return [w for _, w in marked[-2000:]], [w for _, w in common[::-1]]


@dataclass
class Model:
    """Contents of the two dictionaries, and weights of the logistic curve."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def savings(self, most: int = 500_000):
        """Function from a text to how many of its windows save 1, 2, … bytes."""
        import zstandard

        def compressor(content: bytes):
            content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False,
                                            write_checksum=False, write_dict_id=False).compress

        plain, toxic = compressor(self.ordinary), compressor(self.toxic)

        class Saved(dict):
            def __missing__(self, word: str) -> int:
                if len(self) >= most:
                    self.clear()
                window = _LEAD + b" " + word.encode("utf-8", "replace") + b" "
                value = self[word] = min(MOST_SAVED, max(0, len(plain(window)) - len(toxic(window))))
                return value

        saved = Saved()

        def count(text: str | None) -> np.ndarray:
            words = windows_of(text)
            tally = np.bincount(np.fromiter(map(saved.__getitem__, words), dtype=np.int64, count=len(words)),
                                minlength=MOST_SAVED + 1)
            reach = tally[:0:-1].cumsum()[::-1]  # windows that save at least 1, 2, … bytes
            return np.concatenate([[1.0], np.log1p(reach), np.sqrt(reach / max(1, len(words)))])

        return count


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(labelled: DataFrame, most: int = 3000, text_column: str = "text", label_column: str = "toxic") -> Model | None:
    """Dictionaries and curve from about ``most`` texts of each label, chosen by a hash of the text.

    Of these texts, three quarters fill the dictionaries and the rest fit the curve. Rows without a text or label teach
    nothing; without both labels there is no model.
    """
    known = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("toxic")).dropna()
    rows = bounded_sample(known, "toxic", "text", most).withColumn(
        "fits", F.pmod(F.xxhash64(F.lit(3), "text"), F.lit(4)) == 0).toLocalIterator()
    places: dict[str, int] = {}
    texts = [(np.array([places.setdefault(w, len(places)) for w in windows_of(r["text"])], dtype=np.int64),
              int(r["toxic"]), r["fits"]) for r in rows]
    groups = [[t for t, toxic, fits in texts if toxic == label and not fits] for label in (1, 0)]
    if not all(groups):
        return None
    names = list(places)
    marked, common = marked_words(*groups, names)
    ordinary, toxic = " ".join(["", *common, ""]).encode(), " ".join(["", *marked, ""]).encode()
    model = Model(ordinary + _LEAD, ordinary + toxic + _LEAD, np.zeros(0))
    count = model.savings()
    kept = [t for t in texts if t[2]] or texts
    kept = [(count(" ".join(names[i] for i in t)), y) for t, y, _ in kept]
    model.weights = _logistic(np.array([x for x, _ in kept]), np.array([y for _, y in kept], dtype=float))
    return model


def toxicity(model: Model | None, text: Column) -> Column:
    """Probability that a whole text is toxic. Without a model it is 0; null counts as empty."""
    if model is None:
        return F.lit(0.0)
    counters: list = []

    def score(value: str | None) -> float:
        if not counters:
            counters.append(model.savings())
        return float(1 / (1 + np.exp(-np.clip(counters[0](value) @ model.weights, -30, 30))))

    return F.udf(score, "double")(text)


def trained_on(spark: SparkSession, folder: str, documents: DataFrame, most: int = 3000) -> Model | None:
    """A model from about ``most`` documents of each label that are not held out.

    The sample is drawn from the labels, so that their few ids go to the texts and no text is shuffled.
    """
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    sample = bounded_sample(labels.dropna().dropDuplicates(["doc_id"]), "toxic", "doc_id", most)
    return train(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), most)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    documents = read_table(spark, folder, "documents")
    score = toxicity(trained_on(spark, folder, documents), F.col("text"))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
