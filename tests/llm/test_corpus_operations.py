"""Deduplication, search, mixing and the pipeline on small rows, against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dqgate.llm import similar, words
from dqgate.llm.components import components
from dqgate.llm.copies import exact_copies, without_copies
from dqgate.llm.mixing import flow, mix, targets
from dqgate.llm.neighbours import nearest
from dqgate.llm.passages import without_repeats
from dqgate.llm.shared import shared_items
from dqgate.llm.similar import similar_documents
from dqgate.llm.sketch import may_repeat, occurrences, occurs, repeated_items
from tests.conftest import scale_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int, n: int = 120) -> list[tuple[int | None, str | None]]:
    """Texts with exact copies, edited copies, shared passages, repeated words, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage, texts = rng.sample(words, 40), []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.5:
            text = list(rng.choice(texts[-12:]))
            for _ in range(rng.randrange(6)):
                if text:
                    text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = [rng.choice(words) for _ in range(rng.choice([2, 4, 5, 30, 120]))]
        if rng.random() < 0.3:
            text[len(text) // 2 : len(text) // 2] = passage
        texts.append(text)
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(t).upper() if i % 9 == 0 else " ".join(t)) for i, t in enumerate(texts)]
    return [*rows, (n, None), (n + 1, ""), (n + 2, " \n "), (n + 3, "same " * 60), (n + 4, "same " * 60)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text).cast("string")])
def test_exact_copies_match_brute_force(spark, digest):
    rows = corpus(1)
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault("".join(WORD.findall(text or "")), []).append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    options = {"digest": digest} if digest else {"files_per_batch": 1}
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(frame(spark, rows), **options).collect()}
    assert found == expected


def test_one_of_fully_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a b", 1), (1, "a b", 2), (None, "ab", 3), (None, None, 4)], "doc_id long, text string, at int")
    kept = without_copies(rows)
    assert kept.columns == rows.columns and sorted(r["text"] or "" for r in kept.collect()) == ["", "a b"]
    assert without_copies(rows.limit(0)).count() == 0


@pytest.mark.parametrize("common, tile", [(2, 7), (4, 1500), (1000, 1500)])
def test_similar_documents_match_brute_force(spark, monkeypatch, common, tile):
    monkeypatch.setattr(similar, "COMMON", common)
    monkeypatch.setattr(similar, "TILE_SETS", tile)
    monkeypatch.setattr(similar, "SAMPLES", similar.SAMPLES[:1])  # leaves more to the exact search
    rows = corpus(2, 160)
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(frame(spark, rows)).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in sets}
    assert similar_documents(frame(spark, rows).limit(0)).count() == 0


def test_sets_are_written_only_for_texts_that_others_resemble(spark, monkeypatch):
    written, store = [], similar.stored

    def watched(df, name):
        table = store(df, name)
        if "shingles" in table.columns:
            written.append(table.where("shingles is not null").count())
        return table

    monkeypatch.setattr(similar, "stored", watched)
    texts = [" ".join(f"t{i}w{k}" for k in range(40)) for i in range(30)]
    rows = [(100 * copy + i, text) for copy in range(12) for i, text in enumerate(texts)]
    rows += [(5000, texts[3] + " more"), (5001, texts[3].upper())]
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(frame(spark, rows)).collect()}
    assert found == {i: i % 100 if i < 5000 else 3 for i, _ in rows}
    assert sum(written) == 2  # the text with an edited copy, and that copy


def test_shared_items_are_counted_across_tasks(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [int(x) for x in set(rng.integers(0, 4000, rng.integers(0, 90)))]) for i in range(300)]
    times = Counter(x for _, held in rows for x in held)

    def items(batch):
        held = [np.array(x, dtype=np.uint64) for x in batch.column(1).to_pylist()]
        yield batch.column(0).to_numpy().reshape(-1, 1), words.mix(np.concatenate(held)), np.cumsum([0, *map(len, held)])

    df = spark.createDataFrame(rows, "id long, held array<long>").repartition(5)
    found = {r["id"]: r["shared"] for r in shared_items(df, items, ["id"], 1 << 40).collect()}
    assert found == {i: sum(times[x] > 1 for x in held) for i, held in rows}


def test_sketches_are_gathered_by_few_jobs(spark):
    """Their number doesn't grow with the number of partitions."""
    rows = spark.range(200).selectExpr("id % 150 AS id").repartition(3)
    context, before = spark.sparkContext, {k: spark.conf.get(k) for k in (
        "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    ids = np.arange(200, dtype=np.uint64)

    def items(batch):
        yield words.mix(batch.column(0).to_numpy().view(np.uint64))

    try:
        for key, value in zip(before, ("40", "false")):
            spark.conf.set(key, value)
        context.setJobGroup("sketches", "sketches")
        bits, counters = repeated_items(rows, items, 4), occurrences(rows, items)
        jobs = context.statusTracker().getJobIdsForGroup("sketches")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    assert may_repeat(bits, words.mix(ids), 4).tolist() == [i < 50 for i in range(200)]
    assert occurs(counters, words.mix(ids)).tolist() == [2] * 50 + [1] * 100 + [0] * 50
    assert 0 < len(jobs) < 10


def test_removed_passages_match_brute_force(spark):
    rows, first, expected = corpus(3), set(), {}
    for i, text in rows:
        words = WORD.findall(text or "")
        covered = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in first:
                covered[k : k + 20] = [True] * 20
            first.add(window)
        expected[i] = (len(words), sum(covered), " ".join(w for w, c in zip(words, covered) if not c))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in without_repeats(frame(spark, rows)).collect()}
    assert found == expected


def test_passages_of_odd_rows(spark):
    long, short = " ".join(f"w{i}" for i in range(25)), "too short to hold a window"
    rows = [(None, long), (None, long), (5, long), (5, long), (5, short), (6, short), (7, "x " + long), (8, None), (9, "")]
    found = without_repeats(frame(spark, rows).withColumn("starts", F.lit("extra")))
    counts = sorted((r["doc_id"] or 99, r["n_words"], r["n_removed"]) for r in found.collect())
    assert counts == [(5, 6, 0), (5, 25, 0), (5, 25, 0), (6, 6, 0), (7, 26, 25), (8, 0, 0), (9, 0, 0), (99, 25, 25), (99, 25, 25)]
    assert without_repeats(frame(spark, rows).limit(0)).count() == 0


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    points[100:200] = points[100]  # many equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] + [1.0] * 15), (2003, [None] + [1.0] * 15), (2004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in nearest(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query in range(0, 1500, 20):
        score = (points * points[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != query][:10]
        hits += len(set(best) & set(found[query]))
    assert len(found) == 75 and hits / 750 >= 0.9


def test_targets_and_flow():
    assert targets([10, 100, 100], [5, 2, 1], 150) == [20, pytest.approx(2 * 130 / 3), pytest.approx(130 / 3)]
    assert targets([], [], 0) == [] and targets([0, 4], [1, 1], 6) == [0, 6]
    # The overlapping group serves the source that its own documents can't fill without a second copy.
    taken = flow({("a",): 10, ("b",): 10, ("a", "b"): 10}, {"a": 20, "b": 10})
    assert taken == {("a",): 10, ("b",): 10, ("a", "b"): 10}


def test_mix_reaches_quotas_and_repeats(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(0, 50), rng.choice([["a"], ["b"], ["a", "b"], [None]])) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    quota = {"a": 30_000, "b": 20_000, None: 5_000}
    runs = [{r["doc_id"]: r["copies"] for r in mix(t, quota).collect()} for t in (table, table.repartition(7))]
    assert runs[0] == runs[1] and set(runs[0].values()) <= {0, 1, 2} and len(runs[0]) == 3000
    assert abs(sum(size * runs[0][i] for i, size, _ in rows) - 55_000) <= 3


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["label"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_pipeline_stages_keep_columns(spark):
    folder = scale_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and packed.where("length > 1024").count() == 0


def test_pipeline_drops_what_counts_as_toxic(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "trained_on", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "toxicity", lambda _, text: text.cast("double"))
    rows = spark.createDataFrame([(1, "0.29"), (2, "0.3"), (3, "0.45"), (4, "0.9")], "doc_id long, text string")  # made-up scores
    assert [r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, rows, "").collect()] == [1]


def test_stages_keep_rows_and_columns_unharmed(spark, monkeypatch):
    """Repeated ids, empty texts, and columns named like those that the stages might use."""
    monkeypatch.setattr(corpus_pipeline, "trained_on", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "toxicity", lambda _, text: F.lit(0.0))
    near = " ".join(f"w{i}" for i in range(100))
    texts = [(1, near), (2, near + " more"), (2, "a text of its own with no copy anywhere"), (3, ""), (None, "none")]
    names = ["_toxicity", "_file", "_row", "_copies", "_id", "_copy", "id", "at", "copies", "text_hash", "document", "size", "key"]
    docs = spark.createDataFrame([(i, text, None, *range(len(names))) for i, text in texts], ", ".join(
        ["doc_id long", "text string", "source string", *(f"{n} int" for n in names)]))
    expected = {"toxicity": 5, "exact copies": 5, "similar documents": 4}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        rows = after.collect()
        assert after.columns == docs.columns and all(tuple(r)[3:] == tuple(range(len(names))) for r in rows)
        assert len(rows) == expected.get(name, len(rows)) and max(map(rows.count, rows)) <= 2
        assert name != "similar documents" or near + " more" not in [r["text"] for r in rows]
