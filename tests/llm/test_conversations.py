"""Repairs of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from dqgate.llm import conversations
from dqgate.llm.conversations import BLANK, DUPLICATE, FINE, TRUNCATED, Edit, Repair, comes_first, repaired


def cheapest(turns: list[tuple[str, str, int]]) -> tuple[int, str, str]:
    """The same answer by trying every edit from the end backwards, with whole strings."""
    @cache
    def rest(at: int, said: str, inserts: int):
        found = [(0, "", ())] if at == len(turns) and re.fullmatch("(s?(ua)+)?", said) else []

        def edit(price, letter, to, line, now, after=0):
            if re.fullmatch("s?(ua)*u?", now):
                cost, letters, lines = rest(to, now, after)
                found.append((cost + price, letter + letters, ((line,) if line is not None else ()) + lines))

        if inserts < 3:
            for role in ("user", "assistant"):
                edit(2, "I", at, f"{role}:", said + role[0], inserts + 1)
        if at < len(turns):
            role, text, fault = turns[at]
            edit(3, "D", at + 1, None, said)
            if fault not in (BLANK, DUPLICATE):
                left = int(fault == TRUNCATED)
                if role:
                    edit(left, "K", at + 1, f"{role}:{text}", said + role[0])
                for other in ("user", "assistant"):
                    edit(2 + left, "R", at + 1, f"{other}:{text}", said + other[0])
        return min(found, default=(1 << 30, "", ()))

    cost, letters, lines = rest(0, "", 0)
    return cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_cheapest_edits(monkeypatch):
    draw = random.Random(3)
    for round_ in range(3000):
        monkeypatch.setattr(conversations, "SETTLE_EVERY", 1 + round_ % 5)
        turns = [(draw.choice(["user", "user", "assistant", "assistant", "system", "tool", " ", ""]), f"t{i}",
                  draw.choice([FINE] * 5 + [BLANK, DUPLICATE, TRUNCATED])) for i in range(draw.randrange(10))]
        repair = Repair()
        for turn in turns:
            repair.add(*turn)
        assert repair.finish() == cheapest(turns), turns


def test_paths_compare_like_strings(monkeypatch):
    draw = random.Random(5)
    for prime in (conversations._PRIME, 7):  # with few hash values nearly all comparisons meet collisions
        monkeypatch.setattr(conversations, "_PRIME", prime)
        root = Edit("", None)
        paths = [("", root)]
        for _ in range(400):
            text, node = draw.choice(paths)
            letter = draw.choice("DIKR")
            if text + letter not in dict(paths):
                paths.append((text + letter, Edit(letter, node)))
        for _ in range(3000):
            (a, x), (b, y) = draw.sample(paths, 2)
            assert comes_first(x, y) == (a < b)


def test_long_conversation_leaves_memory():
    repair, most = Repair(), 0
    for i in range(50_000):
        repair.add("user" if i % 7 else "assistant", "x.", FINE)
        most = max(most, len(repair.turns))
    cost, letters, _ = repair.finish()
    assert most <= 3 * conversations.SETTLE_EVERY and cost > 0 and len(letters.replace("I", "")) == 50_000


def test_faults_and_missing_values(spark):
    turns = [  # made up for the test
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"), (1, 4, "assistant", "Hello"),
        (1, 5, "user", " \t"), (2, None, "user", None), (2, None, None, "x."), (3, 9, "user", "Why?"), (3, 10, "assistant", "So. \n"),
        (None, 1, "assistant", "a."), (None, 1, "user", "b."),
    ]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").selectExpr(
        "*", "false dropped", "1 fault", "2 again").union(spark.sql("select 4L, 1L, 'user', 'gone', true, 1, 2")).repartition(4)
    found = {r[0]: tuple(r)[1:] for r in repaired(rows).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1] == (2, 1, 1, 1, 1, 7, "KKKDD", digest("system:Be kind.\nuser:Hi!\nassistant:Hello"))
    assert found[2] == (0, 1, 0, 0, 1, 6, "DD", digest(""))
    assert found[3] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Why?\nassistant:So. \n"))
    assert found[4] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert found[None] == (0, 0, 0, 0, 0, 4, "IKKI", digest("user:\nassistant:a.\nuser:b.\nassistant:"))
    assert repaired(rows.limit(0)).count() == 0
