"""Licences of pages, from their own notices or from the directories above them.

Licence texts and short notices are templates. A page's passages, their sentences
and the page as a whole are compared with them by the cosine of TF-IDF vectors, so a
notice is found beside other text and a licence also when tags divide it. A match
with a licence text outweighs one with a notice, since licences share sentences.
Repeated words count by the logarithm, or the articles and prepositions of long
texts would make them alike. A page at a directory's own address, or a file named like
a licence file, declares its licence for that directory; pages without a notice
take the licence of the nearest directory above them that has one. Everything runs
as DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqgate.llm.tables import read_table, stored

#: Notices in file headers and openings of licence files.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("ISC", "Released under the ISC License."),
]
#: Whole licence texts, in files named after the licences.
TEXTS = Path(__file__).with_name("licence_texts")

_TOKEN = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_SENTENCE_END = r"(?<=[.:;!?])\s+(?=[A-Z(\"\u201c])|\n\s*\n"
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.\w+)?$"


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), F.lit(0))


def passages(html: Column) -> Column:
    """Texts between the tags of a page, without scripts and styles."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>", "<")
    return F.filter(F.split(bare, r"<[^>]*>"), lambda p: F.length(F.trim(p)) > 0)


def notices(texts: DataFrame, key: str, least: float = 0.75) -> DataFrame:
    """Best template for each key with a text that reaches a cosine of ``least``: ``key``, ``license``, ``similarity``.

    ``texts`` has the array ``passages`` on each row. Null and empty passages match nothing; ties go to the licence that
    sorts first.
    """
    spark = texts.sparkSession
    templates = [(name, 1, text) for name, text in NOTICES] + [
        (file.stem, 0, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    counts = [(name, short, Counter(re.findall(_TOKEN, text.lower()))) for name, short, text in templates]
    vocabulary = sorted({w for _, _, c in counts for w in c})
    read = texts.select(key, F.transform("passages", lambda p: F.struct(p.alias("text"), _tokens(p).alias("words"))).alias("read"))
    once = F.array_union(F.array(F.lit("")), F.col("passage.words"))  # the empty word counts passages
    counted = stored(read.select(F.explode("read").alias("passage")).select(F.explode(once).alias("word")).groupBy(
        "word").agg(F.count(F.lit(1)).alias("seen")), "word-counts")
    seen = {r["word"]: r["seen"] for r in counted.where(F.col("word").isin(["", *vocabulary])).collect()}
    total = max(2, seen.get("", 0))
    idf = {w: math.log(total / (1 + seen.get(w, 0))) + 1 for w in vocabulary}
    rows, needed = [], set()
    for i, (name, short, c) in enumerate(counts):
        value = {w: (1 + math.log(n)) * idf[w] for w, n in c.items()}
        norm = math.sqrt(sum(v**2 for v in value.values()))
        rows += [(i, short, name, w, v / norm) for w, v in value.items()]
        rest = 1.0  # of the template's squared length; without the words taken so far no text reaches least
        for w in sorted(c, key=lambda w: -idf[w]):
            if rest < least**2:
                break
            needed.add(w)
            rest -= (value[w] / norm) ** 2
    weights = F.broadcast(spark.createDataFrame(rows, "template int, short int, license string, word string, weight double"))
    known = F.broadcast(spark.createDataFrame(list(idf.items()), "word string, idf double"))
    wanted = F.array(*map(F.lit, sorted(needed)))
    hit = read.withColumn("hit", F.filter("read", lambda p: F.arrays_overlap(p["words"], wanted))).where(F.size("hit") > 0)
    sentences = F.flatten(F.transform("hit.text", lambda t: F.transform(F.split(t, _SENTENCE_END), _tokens)))
    units = F.array_distinct(F.concat("hit.words", sentences, F.array(F.flatten("read.words"))))
    near = stored(hit.select(key, F.explode(units).alias("words")).where(F.arrays_overlap("words", wanted)).select(
        key, F.xxhash64("words").alias("unit"), "words"), "licence-candidates")
    terms = near.dropDuplicates(["unit"]).select("unit", F.explode("words").alias("word")).groupBy("unit", "word").agg(
        (1 + F.log(F.count(F.lit(1)))).alias("n"))
    inside = terms.join(known, "word").withColumn("value", F.col("n") * F.col("idf"))
    outside = terms.join(known, "word", "left_anti").join(counted, "word").withColumn(
        "value", F.col("n") * (F.log(F.lit(total) / (1 + F.col("seen"))) + 1))
    length = inside.select("unit", "value").union(outside.select("unit", "value")).groupBy("unit").agg(
        F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    dots = inside.join(weights, "word").groupBy("unit", "template", "short", "license").agg(
        F.sum(F.col("value") * F.col("weight")).alias("dot"))
    scored = dots.join(length, "unit").withColumn("similarity", F.round(F.col("dot") / F.col("length"), 9))
    rank = F.min(F.struct("short", (-F.col("similarity")).alias("less"), "license")).alias("best")
    matched = scored.where(F.col("similarity") >= least).groupBy("unit").agg(rank)
    best = near.select(key, "unit").join(matched, "unit").groupBy(key).agg(F.min("best").alias("best"))
    return best.select(key, F.col("best.license").alias("license"), (-F.col("best.less")).alias("similarity"))


def place(url: Column) -> tuple[Column, Column]:
    """Directory of an address, from its host on and ending in a slash, and the file name in it."""
    path = F.lower(F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"^[a-zA-Z][\w+.-]*://", ""))
    path = F.when(path.contains("/"), path).otherwise(F.concat(path, F.lit("/")))
    return F.regexp_extract(path, r"^(.*/)", 1), F.regexp_extract(path, r"([^/]*)$", 1)


def licensed(pages: DataFrame) -> DataFrame:
    """Licence of every page: ``page_id``, ``url``, ``license``, ``similarity``, ``inherited_from``.

    Reads ``page_id``, ``url`` and ``html``. Without an own notice and a declaring directory above, and for null
    addresses, the licence is null. Declarations that differ within a directory resolve to the closest match, then to
    the licence that sorts first.
    """
    directory, name = place(F.col("url"))
    texts = pages.select("page_id", passages(F.col("html")).alias("passages"))
    own = stored(notices(texts, "page_id"), "notices")
    placed = pages.select("page_id", "url", directory.alias("directory"), name.alias("name")).join(own, "page_id", "left")
    declared = placed.where(F.col("license").isNotNull() & ((F.col("name") == "") | F.col("name").rlike(_LICENCE_FILE)))
    declared = declared.groupBy(F.col("directory").alias("above")).agg(
        F.min(F.struct((-F.col("similarity")).alias("less"), "license")).alias("declared"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    nearest = placed.where("directory is not null").select("directory").distinct().select(
        "directory", F.explode(above).alias("above")).join(declared, "above").groupBy("directory").agg(
        F.max_by(F.struct("above", "declared.license"), F.length("above")).alias("nearest"))
    return placed.join(nearest, "directory", "left").select(
        "page_id", "url", F.coalesce("license", "nearest.license").alias("license"), "similarity",
        F.when(F.col("license").isNull(), F.col("nearest.above")).alias("inherited_from"))


def page_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all pages."""
    return licensed(read_table(spark, folder, "pages"))
