"""Scans, classifiers and packing on small rows, against brute force, round trips and held-out accuracy.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import os
import random
import urllib.parse
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dqgate.llm import packing
from dqgate.llm.language import characters, document_languages, identify, learn, ngrams
from dqgate.llm.licenses import TEXTS, licensed
from dqgate.llm.packing import encoder, pack, with_checksums
from dqgate.llm.secrets import find_secrets, scan
from dqgate.llm.toxicity import toxic_documents, toxicity
from tests.conftest import scale_dir

ACCESS = "AKIA" + "QWERTYUIOPASDFGH"  # made up


@pytest.mark.parametrize("wrap", [
    lambda s: urllib.parse.quote(s, safe=""),
    lambda s: urllib.parse.quote(urllib.parse.quote(s, safe=""), safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(zlib.compress(base64.b64encode(s.encode()))).decode(),
])
def test_secret_under_layers_maps_to_its_place(wrap):
    hidden = wrap(f"password={'x1' * 6}")
    text = f"début {hidden} fin"
    found = scan(text)
    assert [f[0] for f in found if f[3]] == ["assign"]
    kind, start, end, depth = next(f for f in found if f[3])
    assert 6 <= start < end <= 6 + len(hidden) and depth >= 1


@pytest.mark.parametrize("wrap", [
    lambda s: base64.encodebytes(s).decode(),
    lambda s: base64.encodebytes(s).decode().replace("\n", "\r\n  "),
    lambda s: base64.encodebytes(s).decode().replace("\n", "\\n"),
    lambda s: base64.encodebytes(gzip.compress(s)).decode(),
    lambda s: base64.b64encode(zlib.compress(gzip.compress(s))).decode(),
    lambda s: base64.b64encode(gzip.compress(b"first") + gzip.compress(s)).decode(),
    lambda s: base64.b64encode("\u00a0\x00".encode() + s).decode(),
])
def test_secret_in_broken_lines_nested_compression_or_odd_characters(wrap):
    words = " ".join(str(i * i) for i in range(7, 60))  # made up, as is the secret; it crosses the first line end
    hidden = wrap(f"{words[:48]} password={'x1' * 6} {words}".encode())
    found = scan(f"begin:\n{hidden}\nend of it")
    assert [f[0] for f in found] == ["assign"] and 7 <= found[0][1] < found[0][2] <= 7 + len(hidden)


def escaped(data: bytes) -> str:
    return "".join(f"%{b:02x}" for b in data)


@pytest.mark.parametrize("wrap", [
    lambda s: escaped(b"\xe9" + s),
    lambda s: "\\ud83d" + "".join(f"\\u{c:04x}" for c in s) + "\\udc00",
    lambda s: base64.b64encode("café ".encode("latin-1") + s).decode(),
    lambda s: base64.encodebytes("café ".encode("latin-1") * 20 + s).decode(),
    lambda s: escaped(gzip.compress(s)),
    lambda s: urllib.parse.quote(gzip.compress(s)),
    lambda s: urllib.parse.quote_plus(zlib.compress(s)),
])
def test_secret_beside_bytes_that_are_no_text(wrap):
    hidden = wrap(b" password=" + b"x1" * 6)  # made up
    found = scan(f"begin {hidden} end")
    assert {f[0] for f in found} == {"assign"} and all(6 <= f[1] < f[2] <= 6 + len(hidden) for f in found)


def test_escapes_map_to_their_own_characters():
    assert [f[:3] for f in scan("é" + escaped("é€ token=abcdef é".encode() + b"\xff"))] == [("assign", 19, 55)]  # made up


def test_secret_in_broken_lines_maps_to_its_characters():
    hidden = base64.encodebytes(b"-" * 51 + b" token=abcdefgh " + b"-" * 80).decode()  # made up
    assert [f[:3] for f in scan(hidden)] == [("assign", 69, 89)] and hidden[76] == "\n"


def test_plain_secrets_and_odd_texts():
    text = f"token: ab token=abcdef {ACCESS} {'0a' * 12} {'0a' * 11}"
    assert [(k, text[s:e]) for k, s, e, _ in scan(text)] == [
        ("assign", "token=abcdef"), ("access", ACCESS), ("hex", "0a" * 12)]
    assert scan(None) == scan("") == [] and scan("%zz \\u12 ====" * 50) == []
    assert scan("ſecret=abcdefgh") == []  # only ASCII letters match in either case


def test_secrets_keep_other_columns(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, "token=abcdef", 6), (None, "", 7)], "doc_id long, text string, kind int")
    assert [(r["kind"], len(r["secrets"])) for r in find_secrets(rows).orderBy("kind").collect()] == [(5, 0), (6, 1), (7, 0)]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_in_parts_equals_encoding_at_once():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    encode, rng = encoder(tokenizer), random.Random(4)
    parts = ["a", "Été", "don't", " ", "  ", "\n", "\n\n", "\t", "12", "x²", "½", ",", "...", "αβ", "漢字", "<|endoftext|>", "'s",
             "_", " ", "é", "ªb", "µ", "\r\n", "—", " ", "-", "\x1c"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), repr(text)


def test_texts_encoded_by_runs_of_letters_are_told_at_once():
    pieces, rng = "ab  \n\t\r\x0b\x1c\x85\xa0'<|é²ªµ¾ɏɐ‏‐‧\u2028\u3000中0.", random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices(pieces[: rng.randrange(1, len(pieces) + 1)], k=rng.randrange(6)))
        assert packing._in_letters(text) == (not packing._OTHER.search(text)), repr(text)


def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer, rng = Tokenizer.from_file(tokenizer_file()), random.Random(1)
    texts = [None, "", "one", *(" ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(rng.randrange(1, 400)))
                                for _ in range(60))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = pack(rows, tokenizer_file(), length=64, open_sequences=4).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["piece"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(bytes(p["ids"]) for p in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert all(p["length"] == 64 for p in own[1:]) and [p["start"] for p in own] == [
            sum(q["length"] for q in own[:k]) for k in range(len(own))]
    assert len(sequences) <= 1.15 * sum(p["length"] for p in pieces) / 64 + 3
    assert with_checksums(pack(rows.limit(0), tokenizer_file())).count() == 0


def test_languages_of_held_out_documents(spark):
    folder = scale_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = document_languages(spark, folder).where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "12 ...", "en"), (4, "the cat and the dog", "en"),
                                  (5, "le chat et le chien", "fr")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify(rows, *learn(rows)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "fr"}
    assert {r["lang_pred"] for r in identify(rows, *learn(rows.limit(0))).collect()} == {"und"}


def test_language_scores_do_not_depend_on_the_next_text(spark):
    rows = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, "это кот и собака", "ru")],
                                 "doc_id long, text string, lang string")
    model = learn(rows)
    texts = ["th", "le", "кот", "é", "dog"]  # made up
    together = identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), *model).collect()
    for i, text in enumerate(texts):
        alone = identify(spark.createDataFrame([(i, text)], "doc_id long, text string"), *model).first()
        assert alone in together


def test_language_ngrams_are_of_characters():
    data = np.frombuffer("añA".encode() + "é漢".encode(), dtype=np.uint8)
    assert [len(g) for g in ngrams(*characters(data, np.array([0, 4, 9])))] == [5, 5, 5]


def test_toxicity_of_held_out_documents(spark):
    folder = scale_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rates = {r["toxic"]: r["rate"] for r in toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").groupBy(
        "toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.7 and rates[0] < 0.05


def test_toxicity_without_labels_is_zero(spark):
    assert spark.range(1).select(toxicity(None, F.lit(None).cast("string"))).first()[0] == 0


def test_licences_come_from_notices_and_directories(spark):
    mit, apache = "<p>Released under the MIT License.</p>", "<p>Licensed under the Apache License, Version 2.0.</p>"
    rows = [(1, "http://h.example/a/", mit), (2, "http://h.example/a/b/x.html?q=1", "<p>text</p>"),
            (3, "http://h.example/a/b/LICENSE.txt", apache), (4, "http://h.example/c/y", "<p>text</p>"), (5, None, mit),
            (6, "http://h.example/a/z", None), (7, "http://h.example", ""), (1, "http://h.example/a/", mit)]
    rows += [(100 + i, f"http://o.example/{i}", f"<p>word{i} and other text</p>") for i in range(40)]
    found = {r["page_id"]: (r["license"], r["inherited_from"]) for r in licensed(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == ("MIT", None) and found[2] == ("Apache-2.0", "h.example/a/b/") and found[3] == ("Apache-2.0", None)
    assert found[4] == (None, None) and found[5] == ("MIT", None) and found[6] == ("MIT", "h.example/a/")
    assert found[7] == (None, None) and found[100] == (None, None)


def test_whole_licence_texts_and_notices_beside_other_text(spark):
    texts = {f.stem: f.read_text() for f in TEXTS.glob("*.txt")}
    rows = [(name, f"<pre>Copyright (c) 2024 Jane Doe\n\n{text}</pre>") for name, text in texts.items()]  # a made-up holder
    rows += [(name, "<p>" + text.replace("\n\n", "</p><p>") + "</p>") for name, text in texts.items()]
    rows += [("CC-BY-4.0", "<p>Copyright 2024 Jane Doe. Licensed under CC BY 4.0.</p>")]
    rows += [(None, f"<p>The {i}th word of the text is in the list of words, and the rest of it is not.</p>" * 20) for i in range(60)]
    pages = spark.createDataFrame([(i, f"http://h{i}.example/LICENSE", html) for i, (_, html) in enumerate(rows)],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["license"] for r in licensed(pages).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]
