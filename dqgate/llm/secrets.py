"""Secrets in whole texts, plain or under layers of encoding.

The text itself is scanned first. Then a worklist unwraps what it holds: percent
escapes and ``\\uXXXX`` escapes are decoded in place, base64 runs become layers of
their own, also when they are broken into lines, and gzip or zlib data inside them
is decompressed for as long as it is compressed, as is such data in percent escapes.
Bytes that stand for no character don't hide what is around them. Each new layer is scanned and
searched for further layers until nothing new appears; a layer seen before is not
visited again. Every character of a layer knows which characters of the original
text it came from, so each finding is reported as a span there.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from urllib.parse import unquote_to_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.llm.tables import read_table

#: Kinds of secrets, in the order that breaks ties: pattern, the group whose length counts, and its least length.
KINDS = {
    "assign": (re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
_ORDER = {kind: i for i, kind in enumerate(KINDS)}
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
#: Compressed data in percent escapes; bytes that are letters, digits or marks can stand for themselves, a plus for a blank.
_PACKED = re.compile(
    r"(?:%1[Ff]%8[Bb]|(?:x|%78)(?:%01|%5[Ee]|%9[Cc]|%[Dd][Aa]))(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~/+*!'()-])+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_PARTS = re.compile(r"[A-Za-z0-9]{16,}={0,2}")
#: Line ends inside base64, real ones or written as escapes, with the blanks around them.
_LINE_END = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*")
_BROKEN = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}(?:{_LINE_END.pattern}[A-Za-z0-9+/_-]+)+={{0,2}}")
_LINE_DONE = re.compile(r"""[ \t]*(?:[\r\n"'<>\\,;)}\]]|\Z)""")

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("depth", T.IntegerType())]))


class Layer:
    """A text and, for runs of its characters, the characters of the document they came from.

    ``runs`` holds (position here, start there, end there, one to one): characters of a run that is one to one map
    singly, those of other runs map to the whole run.
    """

    def __init__(self, text: str, runs: list[tuple[int, int, int, bool]], depth: int):
        self.text, self.runs, self.depth = text, runs, depth
        self.at = [r[0] for r in runs]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Where characters start to end lie in the document."""
        first, last = self._run(start), self._run(end - 1)
        here, there, _, single = self.runs[first]
        begin = there + start - here if single else there
        here, there, stop, single = self.runs[last]
        return begin, there + end - here if single else stop

    def decoded(self, start: int, end: int) -> bool:
        """Whether the characters hold any that an escape stood for."""
        return any(not self.runs[i][3] for i in range(self._run(start), self._run(end - 1) + 1))

    def _run(self, position: int) -> int:
        i = bisect_left(self.at, position)
        return i if i < len(self.at) and self.at[i] == position else i - 1


def find(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets that stand in a text as it is."""
    for kind, (pattern, group, least) in KINDS.items():
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                yield kind, m.start(), m.end()


def _characters(run: str) -> Iterator[tuple[str, int]]:
    """Characters that a run of escapes stands for and the length of each one's escapes; U+FFFD for what is none."""
    if run[0] == "%":
        for c in bytes.fromhex(run.replace("%", "")).decode(errors="surrogateescape"):
            yield ("\ufffd" if "\ud800" <= c <= "\udfff" else c), 3 * len(c.encode(errors="surrogateescape"))
    else:
        for c in bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "surrogatepass"):
            yield ("\ufffd" if "\ud800" <= c <= "\udfff" else c), 12 if c > "\uffff" else 6


def _unescaped(layer: Layer) -> Layer | None:
    """The layer with its escapes decoded in place; None without any that stand for text."""
    parts, runs, here, seen = [], [], 0, 0

    def plain(start: int, end: int) -> None:
        nonlocal here
        while start < end:  # keeps the runs that the layer has
            i = layer._run(start)
            stop = min(end, layer.at[i + 1] if i + 1 < len(layer.at) else end)
            begin, finish = layer.origin(start, stop)
            runs.append((here, begin, finish, layer.runs[i][3]))
            parts.append(layer.text[start:stop])
            here += stop - start
            start = stop

    for m in _ESCAPES.finditer(layer.text):
        value = list(_characters(m[0]))
        if all(c == "\ufffd" for c, _ in value):
            continue
        plain(seen, m.start())
        at = m.start()
        for c, width in value:
            runs.append((here, *layer.origin(at, at + width), False))
            parts.append(c)
            here += 1
            at += width
        seen = m.end()
    if not seen:
        return None
    plain(seen, len(layer.text))
    return Layer("".join(parts), runs, layer.depth + 1)


def _decompressed(raw: bytes) -> bytes | None:
    """What gzip or zlib data holds, all members of it; None for other bytes."""
    parts = []
    while raw[:2] == b"\x1f\x8b" or raw[:1] == b"\x78" and not parts:
        stream = zlib.decompressobj(31 if raw[:1] == b"\x1f" else 15)
        try:
            inner = stream.decompress(raw)
        except zlib.error:
            break
        if not stream.eof and raw.isascii():  # text that starts like compressed data
            break
        parts.append(inner)
        raw = stream.unused_data
    return b"".join(parts) or None


def _readable(raw: bytes, strict: bool = False) -> str | None:
    """The text that bytes hold, however often compressed; None if they hold none.

    ``strict`` takes plain text only if all of it is UTF-8; otherwise U+FFFD stands for the bytes that are not.
    """
    seen = set()
    while (inner := _decompressed(raw)) is not None and inner not in seen:  # data can unpack to itself
        seen.add(inner)
        raw = inner
    try:
        return raw.decode(errors="strict" if strict and not seen else "replace") or None
    except UnicodeDecodeError:
        return None


def _broken_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Lines of base64 runs that go over several lines: as long as each other, but for the first and last."""
    for m in _BROKEN.finditer(text):
        lines, at = [], m.start()
        for end in _LINE_END.finditer(text, m.start(), m.end()):
            lines.append((at, end.start()))
            at = end.end()
        if _LINE_DONE.match(text, m.end()):  # else the last line is other text
            lines.append((at, m.end()))
        size, i = [end - start for start, end in lines], 0
        while i + 1 < len(lines):
            j = i + 1
            while j + 1 < len(lines) and size[j] == max(size[i], size[i + 1]) and size[j + 1] <= size[j]:
                j += 1
            yield lines[i : j + 1]
            i = j + 1


def _decoded(layer: Layer, lines: list[tuple[int, int]], strict: bool = False) -> Layer | None:
    """The text that a base64 run holds, given by its lines."""
    run = "".join(layer.text[start:end] for start, end in lines).rstrip("=").replace("-", "+").replace("_", "/")
    if len(run) % 4 == 1:
        return None
    raw = base64.b64decode(run + "=" * (-len(run) % 4))
    text = _readable(raw, strict)
    if text is None:
        return None
    if text.isascii() and text.encode() == raw:
        at = [i for start, end in lines for i in range(start, end)]
        runs = [(i, *layer.origin(at[i * 4 // 3], at[min(len(at), -(-(i + 1) * 4 // 3)) - 1] + 1), False)
                for i in range(len(text))]
    else:
        runs = [(0, *layer.origin(lines[0][0], lines[-1][1]), False)]
    return Layer(text, runs, layer.depth + 1)


def _enclosed(layer: Layer) -> Iterator[Layer]:
    """Texts that base64 runs and compressed data of the layer hold."""
    for m in _PACKED.finditer(layer.text):
        raw = unquote_to_bytes(m[0].replace("+", " "))
        if _decompressed(raw) is not None:
            yield Layer(_readable(raw), [(0, *layer.origin(*m.span()), False)], layer.depth + 1)
    taken: set[int] = set()
    for lines in _broken_runs(layer.text):
        # A word on the next line may look like the last one, so a part that is text throughout comes first.
        for part, strict in ((lines, True), (lines[:-1], True), (lines, False)):
            new = _decoded(layer, part, strict) if len(part) > 1 else None
            if new:
                taken.update(start for start, _ in part)
                yield new
                break
    for m in _BASE64.finditer(layer.text):
        if m.start() in taken:
            continue
        spans = [m.span()]
        if re.search(r"[/+_-]", m[0]):  # a path or name may stand before the run proper
            spans += [(m.start() + p.start(), m.start() + p.end()) for p in _PARTS.finditer(m[0])]
        for span in spans:
            new = _decoded(layer, [span])
            if new:
                yield new
                if all(c.isprintable() or c in "\t\n\r" for c in new.text):
                    break


def scan(text: str | None) -> list[tuple[str, int, int, int]]:
    """Secrets of a text as (kind, start, end, depth of its layer), by start, then kind; end is exclusive."""
    text = text or ""
    found = {(kind, start, end): 0 for kind, start, end in find(text)}
    work, seen = [Layer(text, [(0, 0, len(text), True)], 0)] if text else [], set()
    while work:
        layer = work.pop()
        for new in filter(None, (_unescaped(layer), *_enclosed(layer))):
            mark = blake2b(f"{new.runs[0][1]}:{new.runs[-1][2]}:".encode() + new.text.encode("utf-8", "replace"),
                           digest_size=16).digest()
            if not new.text or mark in seen:
                continue
            seen.add(mark)
            work.append(new)
            for kind, start, end in find(new.text):
                if new.decoded(start, end):
                    found.setdefault((kind, *new.origin(start, end)), new.depth)
    return sorted(((*k, depth) for k, depth in found.items()), key=lambda s: (s[1], _ORDER[s[0]], s[2], s[3]))


def find_secrets(documents: DataFrame, text_column: str = "text", spans_column: str = "secrets") -> DataFrame:
    """Documents with an array of their secrets; a null text has none. Positions count code points."""
    return documents.withColumn(spans_column, F.udf(scan, SPANS)(F.col(text_column)))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many secrets of each kind stand in plain text, and the spans of all secrets."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    return found.select("doc_id", "secrets").withColumn("plain", plain).select(
        "doc_id",
        *map(of, KINDS),
        F.sha2(joined(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size("plain")).cast("bigint").alias("n_encoded"))
