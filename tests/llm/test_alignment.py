"""Token alignment against whole-text encoding and a plain count of all links."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from dqgate.llm import alignment
from dqgate.llm.alignment import align, shared_ends

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_merge_in_pieces():
    draw = np.random.default_rng(1)
    for _ in range(300):
        a, b = (np.unique(draw.integers(1, 60, draw.integers(0, 40))) for _ in range(2))
        for piece in (1, 2, 3, 7, 100):
            i, j = shared_ends(a, b, piece)
            assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain_alignment(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Encodes whole texts, cuts groups byte by byte and lists every link."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(b): b for b in visible}
    code |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(visible)))}
    groups = {}
    for key, text in texts.items():
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(code[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else
                   second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups[key] = []
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            continue
        ends = [set(np.cumsum(list(map(len, part))).tolist()) for part in (bytes_a, bytes_b)]
        parts = []
        for ids, part in ((a, bytes_a), (b, bytes_b)):
            at, own = 0, [[]]
            for token, raw in zip(ids, part):
                at += len(raw)
                own[-1].append(token)
                if at in ends[0] & ends[1]:
                    own.append([])
            parts.append(own[:-1])
        groups[key] = list(zip(*parts))
    links = {key: [(a, b) for x, y in own for a in x for b in y] for key, own in groups.items()}
    count = Counter(pair for own in links.values() for pair in set(own))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return {key: (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links[key]),
                  sum(count[p] == best[p[0]] for p in links[key]), sum(count[p] for p in links[key]),
                  hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own).encode()).hexdigest()
                  if own else "") for key, own in groups.items()}


ODD = [  # made up for the test
    None, "", " ", "  ", "a", "a  b ", " lead", "tab\tx \n\n y  z\n", "é中文🙂\x00x", "<s>hi</s><0x41> <|endoftext|>", "a▁b", "a" * 3000,
    " " * 700 + "x" + "\n" * 50 + " y", "it's don't  'll ' s", "\x1c a\x1f  b  c　 d", "ﬁ Ａ é ½ ²", "日本語のテキスト。" * 50, "\r\n \r\n;\r x",
    "a▁ b", "same text again", "same text again", "﻿ x �", "fiancé  naïve​ z",
]


@pytest.mark.parametrize("block_words", [3, 300_000])
def test_odd_texts(spark, monkeypatch, block_words):
    monkeypatch.setattr(alignment, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(alignment, "SLICE", block_words)
    texts = dict(enumerate(ODD))
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").selectExpr("*", "1 block", "2 words")
    assert {r[0]: tuple(r)[1:] for r in align(rows.repartition(3), *FILES).collect()} == plain_alignment(texts)


def test_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = {r[0]: r[1] for r in documents.select("doc_id", "text").collect()}
    assert {r[0]: tuple(r)[1:] for r in align(documents, *FILES).collect()} == plain_alignment(texts)


def test_no_documents(spark):
    assert align(spark.createDataFrame([], "doc_id bigint, text string"), *FILES).count() == 0
