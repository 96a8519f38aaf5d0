"""Web archives: what is written comes back, revisits point to the right page, and records of other writers are read."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from dqgate.llm.warc import assemble, read_archives, resolved, write_archives

BIG = "<p>" + "x" * 1200
PAGES = [  # made up for the test: payloads that look like parts of an archive, repeats, and missing values
    (1, "http://a.example/", BIG), (2, "http://b.example/", BIG), (9, "http://c.example/", BIG),
    (3, "http://d.example/x y\r\nz", "a\r\n\r\nb\r\n\r\n"), (4, None, "WARC/1.1\r\nContent-Length: 9\r\n\r\n" * 60),
    (5, "http://e.example/", ""), (6, "http://f.example/", None), (7, "http://g.example/", "small"),
    (8, "http://h.example/", "small"), (None, "http://i.example/", BIG), (10, "http://j.example/", "\r\n" * 700 + "é😀\r"),
    (11, "http://k.example/", "\r\n\r\r\n\r\n"), (9, "http://c.example/", BIG),
]


def _captures(spark, folder):
    from pyspark.sql import functions as F

    return assemble(read_archives(spark, folder)).select(
        F.col("metadata")[0]["fields"]["id"].cast("bigint").alias("id"), "response.uri", "response.payload",
        "response.payload_bytes", "response.payload_digest", "response.record_type", "response.complete",
        F.col("request.record_id").isNotNull().alias("asked"))


def test_pages_come_back(spark, scratch):
    folder = os.path.join(scratch, "archives")
    write_archives(spark.createDataFrame(PAGES, "id bigint, url string, html string").repartition(3), folder)
    captures = _captures(spark, folder).cache()
    rows = captures.collect()
    assert len(rows) == len(PAGES) and all(r.asked and r.complete for r in rows)
    payloads = {r.id: bytes(r.payload) for r in rows if r.record_type == "response"}
    assert payloads == {i: (html or "").encode() for i, _, html in PAGES if i not in (1, 2, None)}
    assert next(r.uri for r in rows if r.id == 3) == "http://d.example/x%20y%0D%0Az"
    digest = hashlib.sha1(BIG.encode()).hexdigest()
    found = {(r.id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest == digest)
             for r in resolved(captures.drop("payload", "uri", "asked", "complete")).collect() if r.id in (1, 2, 9, None)}
    assert found == {(9, "response", None, 1203, True), *((i, "revisit", 9, 1203, True) for i in (1, 2, None))}


def test_no_pages(spark, scratch):
    folder = os.path.join(scratch, "archives")
    write_archives(spark.createDataFrame([], "id bigint, url string, html string"), folder)
    assert assemble(read_archives(spark, folder)).count() == 0


def test_records_of_other_writers(spark, scratch):
    """Every record compressed on its own, digests in base 32, the response naming the request, and a cut-off end."""
    def record(kind, number, block, *more):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x:{number}>", *more, f"Content-Length: {len(block)}"]
        return "\r\n".join(["WARC/1.0", *lines]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http"
    payload = b"hello\r\n\r\nworld"
    label = "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    records = [
        record("warcinfo", 0, b"software: made up for the test\r\n", "Content-Type: application/warc-fields"),
        record("request", 1, b"GET / HTTP/1.1\r\n\r\n", http),
        record("response", 2, b"HTTP/1.1 200 OK\r\nServer: a,\r\n b\r\n\r\n" + payload, http, label, "WARC-Concurrent-To: <urn:x:1>"),
        record("revisit", 3, b"HTTP/1.1 200 OK\r\n\r\n", http, label),
        record("metadata", 4, b"outlink: x\r\n", "Content-Type: application/warc-fields", "WARC-Concurrent-To: <urn:x:99>"),
        record("response", 5, b"HTTP/1.1 200 OK\r\n\r\n" + b"y" * 50, http)[:-20],
    ]
    with open(os.path.join(scratch, "other.warc.gz"), "wb") as file:
        file.write(b"".join(map(gzip.compress, records)))
    read = {r.record_id: r for r in read_archives(spark, scratch).collect()}
    assert len(read) == 6 and bytes(read["urn:x:2"].payload) == payload
    assert read["urn:x:2"].fields["server"] == "a, b"
    assert read["urn:x:3"].payload_digest == read["urn:x:2"].payload_digest == hashlib.sha1(payload).hexdigest()
    assert not read["urn:x:5"].complete and read["urn:x:4"].complete
    rows = {r.capture_id: r for r in assemble(read_archives(spark, scratch, payloads=False)).collect()}
    assert set(rows) == {"urn:x:2", "urn:x:3", "urn:x:5", "urn:x:99"}
    assert rows["urn:x:2"].request.record_id == "urn:x:1" and rows["urn:x:3"].request is None
    assert rows["urn:x:99"].response is None and rows["urn:x:99"].metadata[0].fields["outlink"] == "x"
