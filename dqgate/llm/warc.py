"""Web captures in WARC archives: writing them, reading them back, and joining their records.

Every capture is a transaction of three records: the request, the response (or a revisit of an earlier equal
response) and metadata. They name each other by identifier, so they may lie anywhere in any archive. Archives are
gzip files that Spark's text source writes and reads with the blank line that ends every record as its line end. A
compressed file is never split, so a task sees its bytes in order, one stretch at a time, and can follow the lengths
that the records state.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.llm.tables import read_table, stored
from dqgate.sources.layers import shared_folder

END = "\r\n\r\n"
VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Payloads from this size on are stored once.
REVISIT_FROM = 1000

RECORDS = ("record_id string, record_type string, uri string, date string, concurrent_to array<string>, "
           "refers_to string, fields map<string,string>, payload_bytes bigint, payload_digest string, payload binary, "
           "complete boolean")


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record as text, without the blank line after it; headers that are null are left out."""
    lines = [F.lit(f"{VERSION}\r\nWARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
             *(F.concat(F.lit(f"{name}: "), value) for name, value in headers),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def originals(captures: DataFrame, smallest: int = REVISIT_FROM) -> DataFrame:
    """Captures whose payload a later one (larger id) repeats: ``digest``, ``last`` (its id), for payloads of some size."""
    return captures.where(F.col("size") >= smallest).groupBy("digest").agg(
        F.max("id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1 and last is not null").select("digest", "last")


def write_archives(pages: DataFrame, folder: str, smallest: int = REVISIT_FROM, when: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a request, a response or revisit, and a metadata record for every row of ``id``, ``url`` and ``html``.

    The payload is the html in UTF-8; null is empty. Of rows with equal payloads of at least ``smallest`` bytes, the
    one with the largest id keeps its payload and the others revisit it; rows that repeat that id keep theirs too, and
    a null id counts as smallest. A null url or id is left out of the headers; blanks and line ends of a url
    are percent-encoded, as a header can't hold line ends. ``when`` is the time of capture. Payloads are told apart by SHA-1.
    """
    rows = pages.select("id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": F.sha1("html"), "size": F.octet_length("html")})
    # Only ids and digests are grouped; what is joined to the pages holds repeated payloads alone.
    repeated = originals(rows, smallest)
    extra = rows.where(F.col("size") >= smallest).select("id", "digest").join(repeated, "digest").where(
        "id is null or id < last").select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "last").distinct()
    rows = rows.join(extra, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    address = F.col("url")
    for code in (0x20, 0x09, 0x0A, 0x0D):
        address = F.replace(address, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    named = {kind: F.concat(F.lit("urn:uuid:"), F.uuid()) for kind in ("response", "request", "metadata")}
    rows = rows.withColumns({"uri": address, **named})
    date = ("WARC-Date", F.lit(when))
    uri = ("WARC-Target-URI", F.col("uri"))
    of_response = ("WARC-Concurrent-To", F.concat(F.lit("<"), F.col("response"), F.lit(">")))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    http = ("Content-Type", F.lit("application/http; msgtype=response"))
    answer = F.when(F.col("last").isNull(), _record(
        "response", F.col("response"), [uri, date, digest, http], F.concat(head, F.col("html")))).otherwise(_record(
            "revisit", F.col("response"), [uri, date, digest, ("WARC-Profile", F.lit(SAME_PAYLOAD)), http], head))
    question = _record("request", F.col("request"), [
        uri, date, of_response, ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1" + END)))
    about = _record("metadata", F.col("metadata"), [
        uri, date, of_response, ("Content-Type", F.lit("application/warc-fields"))],
        F.coalesce(F.concat(F.lit("id: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit("")))
    rows.select(F.explode(F.array(question, answer, about)).alias("value")).write.option("lineSep", END).option(
        "compression", "gzip").text(folder)


def _headers(lines: list[bytes]) -> dict[str, list[str]]:
    """Header lines by lower-case name; a line that starts with a blank goes on with the one before."""
    found: dict[str, list[str]] = {}
    last: list[str] = []
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t") and last:
            last[-1] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        last = found.setdefault(name.strip().lower(), [])
        last.append(value.strip())
    return found


def _digest(label: str | None) -> str | None:
    """A labelled SHA-1 digest as bare lower-case hex; archives write them in base 32 or hex."""
    kind, _, value = (label or "").partition(":")
    if kind.lower() != "sha1":
        return None
    if len(value) == 32:
        return base64.b32decode(value.upper()).hex()
    return value.lower()


class Records:
    """Records of one archive, from its bytes in order."""

    def __init__(self, payloads: bool):
        self.payloads, self.left, self.parts = payloads, 0, []
        self.head: dict[str, list[str]] | None = None
        self.before = b""  # of a header whose end hasn't come yet
        self.between = b""  # the blank line that ended the last stretch

    def feed(self, stretch: bytes) -> Iterator[tuple]:
        """Takes the bytes between two blank lines."""
        data, self.between = self.between + stretch, b"\r\n\r\n"
        while data:
            if self.head is None:
                data = (self.before + data).lstrip(b"\r\n")
                end = data.find(b"\r\n\r\n")
                if end < 0:
                    self.before = data
                    return
                self._start(data[:end])
                self.before, data = b"", data[end + 4 :]
            self.parts.append(data[: self.left])
            data, self.left = data[self.left :], self.left - len(self.parts[-1])
            if not self.left:
                yield self._record(True)

    def end(self) -> Iterator[tuple]:
        """The last record, if the archive ends inside it."""
        if self.before:
            self._start(self.before)
        if self.head is not None:
            yield self._record(self.left == 0)

    def _start(self, header: bytes) -> None:
        version, *lines = header.split(b"\r\n")
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a record of a WARC archive: {version[:80]!r}")
        self.head = _headers(lines)
        self.left = int(self.head.get("content-length", ["0"])[0])

    def _record(self, complete: bool) -> tuple:
        head, block = self.head or {}, b"".join(self.parts)
        self.head, self.parts = None, []
        kind = head.get("warc-type", [None])[0]

        def one(name: str) -> str | None:
            return head[name][0].strip("<>") if name in head else None

        fields, payload = None, block
        if head.get("content-type", [""])[0].startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = _headers(http.split(b"\r\n")[1:])
        elif head.get("content-type", [""])[0].startswith("application/warc-fields"):
            fields = _headers([line for line in block.split(b"\r\n") if line])
        if kind == "revisit":
            size, digest, payload = None, _digest(one("warc-payload-digest")), None
        else:
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        return (one("warc-record-id"), kind, one("warc-target-uri"), one("warc-date"),
                [x.strip("<>") for x in head.get("warc-concurrent-to", [])], one("warc-refers-to"),
                None if fields is None else [(k, ", ".join(v)) for k, v in fields.items()],
                size, digest, payload if self.payloads else None, complete)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all ``*.gz`` archives at a path, one row each.

    ``fields`` are the HTTP headers or the lines of a metadata record, by lower-case name. ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1) are taken from the payload that was read, with ``payload`` itself unless
    ``payloads`` is off; a revisit has no payload, and its digest is the one it states. ``complete`` is false for a record
    that the archive's end cuts off. Bytes that aren't a record raise an error. An empty archive has no records.
    """
    kinds = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
        ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("complete", pa.bool_())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)

        archive, records, rows, size = None, Records(payloads), [], 0
        for batch in batches:
            for name, stretch in zip(batch.column(0).to_pylist(), batch.column(1)):
                if name != archive:
                    rows.extend(records.end())
                    archive, records = name, Records(payloads)
                for row in records.feed(stretch.as_py()):
                    rows.append(row)
                    size += len(row[9] or b"") + 500
                if size > 16 << 20:
                    yield packed(rows)
                    rows, size = [], 0
        rows.extend(records.end())
        if rows:
            yield packed(rows)

    stretches = spark.read.option("lineSep", END).option("pathGlobFilter", "*.gz").text(path)
    return stretches.select(F.xxhash64("_metadata.file_path").alias("archive"), F.col("value").cast("binary")).mapInArrow(
        parse, RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: the response or revisit with its request and metadata nested in it.

    Columns: ``capture_id``, ``response``, ``request`` (the first by id, if several name the capture) and ``metadata`` (an
    array, by id). A request or metadata record belongs to the responses that it names as concurrent, and to those
    that name it. Records whose response is in no archive make a row without one. Other kinds of records are left out.
    """
    whole = F.struct(*records.columns)
    answers = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), whole.alias("response"))
    others = records.where(F.col("record_type").isin("request", "metadata"))
    named = others.select(F.explode("concurrent_to").alias("capture_id"), whole.alias("record"))
    naming = answers.select("capture_id", F.explode("response.concurrent_to").alias("member")).join(
        others.select(F.col("record_id").alias("member"), whole.alias("record")), "member").select("capture_id", "record")
    asked = F.col("record.record_type") == "request"
    members = named.unionByName(naming).groupBy("capture_id").agg(
        F.min_by("record", F.when(asked, F.col("record.record_id"))).alias("request"),
        F.collect_list(F.when(~asked, F.col("record"))).alias("metadata"))
    members = members.withColumn("metadata", F.array_sort("metadata", lambda a, b: F.when(
        a["record_id"] < b["record_id"], -1).when(a["record_id"] > b["record_id"], 1).otherwise(0)))
    return answers.join(members, "capture_id", "full_outer").select("capture_id", "response", "request", "metadata")


def resolved(captures: DataFrame) -> DataFrame:
    """Adds ``refers_to`` to captures of ``id``, ``record_type``, ``payload_bytes`` and ``payload_digest``.

    A revisit refers to the response with its payload digest (the one with the largest id, if several have it) and
    takes its payload's size from there; both are null if there is no such response.
    """
    known = captures.where("record_type = 'response'").groupBy("payload_digest").agg(
        F.max(F.struct("id", "payload_bytes")).alias("original"))
    revisits = captures.where("record_type = 'revisit'").join(known, "payload_digest", "left")
    return captures.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(
        revisits.withColumns({"payload_bytes": F.col("original.payload_bytes"), "refers_to": F.col("original.id")}).drop(
            "original"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives, reads these back and lists the captures found in them."""
    pages = read_table(spark, folder, "pages")
    archives = shared_folder(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("id"), "url", "html"), archives)
    records = stored(read_archives(spark, archives, payloads=False).drop("payload"), "records")
    captures = assemble(records).select(
        F.col("metadata")[0]["fields"]["id"].cast("bigint").alias("id"), "response.payload_bytes",
        "response.payload_digest", "response.record_type")
    return resolved(captures).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
