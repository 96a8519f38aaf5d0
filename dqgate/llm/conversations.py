"""Repairing the structure of conversations with the cheapest edits.

A conversation should be empty, or an optional system turn followed by pairs of a user and an assistant turn. Each turn
is kept, given another role or deleted, and empty turns may be inserted. The edits form a path through the turns; of
equally cheap paths the one whose letters come first is taken.

Paths are linked nodes that share their beginnings. A node knows its ancestors at distances that are powers of two
and a rolling hash of its letters, so two paths are compared by a binary search for the end of their common beginning.
What all paths in question agree on is settled and leaves memory, so a conversation of any length streams through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The six ASCII blanks.
BLANKS = " \t\n\x0b\x0c\r"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Prices of the edits: keep, another role, delete, insert; and of leaving a truncated turn in place.
KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 2, 3, 2, 1
#: What the turns so far end in: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Turns from which on an attempt is made to settle what all paths share.
SETTLE_EVERY = 2048

_PRIME, _BASE = (1 << 61) - 1, 911382323
REPAIRED = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
            "audit string, repaired_sha256 string")


class Edit:
    """One edit and, through its ancestors, all edits before it."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, letter: str, before: Edit | None):
        self.letter = letter
        if before is None:
            self.depth, self.hash, self.up = 0, 0, ()
            return
        self.depth = before.depth + 1
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
        up, step = [before], 0
        while step < len(up[-1].up):
            up.append(up[-1].up[step])
            step += 1
        self.up = up

    def at(self, depth: int) -> Edit:
        """The ancestor at a depth, or the node itself."""
        node = self
        while (far := node.depth - depth) > 0:
            node = node.up[far.bit_length() - 1]
        return node


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether a's letters come before b's; a path comes before those that go on from it."""
    x, y = a.at(b.depth), b.at(a.depth)
    if x.hash == y.hash and _first_difference(x, y) is None:
        return a.depth < b.depth
    # Below the deepest ancestors with equal hashes the letters differ.
    for step in range(len(x.up) - 1, -1, -1):
        if step < len(x.up) and x.up[step].hash != y.up[step].hash:
            x, y = x.up[step], y.up[step]
    x, y = (x.up and _first_difference(x.up[0], y.up[0])) or (x, y)
    return x.letter < y.letter


def _first_difference(x: Edit, y: Edit) -> tuple[Edit, Edit] | None:
    """Checks letters behind equal hashes: the first two that differ. Paths join where they share a node."""
    found = None
    while x is not y and x.depth:
        if x.letter != y.letter:
            found = x, y
        x, y = x.up[0], y.up[0]
    return found


class Repair:
    """Cheapest edits of one conversation whose turns come in order."""

    def __init__(self):
        self.root = Edit("", None)
        self.best: list[tuple[int, Edit] | None] = [(0, self.root), None, None, None]
        self.settled: list[str] = []
        self.turns: list[tuple[str, str]] = []  # those after what is settled
        self.most = SETTLE_EVERY
        self.state, self.digest, self.lines = NOTHING, hashlib.sha256(), 0
        self._insert()

    def _offer(self, best: list, state: int, cost: int, letter: str, before: Edit) -> None:
        held = best[state]
        if held is None or cost < held[0]:
            best[state] = cost, Edit(letter, before)
        elif cost == held[0] and comes_first(node := Edit(letter, before), held[1]):
            best[state] = cost, node

    def _insert(self) -> None:
        """Also reaches states by empty turns, and gives up states that can't win any more."""
        best = self.best
        for state in (NOTHING, SYSTEM, ASSISTANT):
            if held := best[state]:
                self._offer(best, USER, held[0] + INSERT, "I", held[1])
        if held := best[USER]:
            self._offer(best, ASSISTANT, held[0] + INSERT, "I", held[1])
        # After an assistant turn all can follow that follows a system turn, and, with one deletion, what follows nothing.
        least = best[ASSISTANT][0]
        if best[SYSTEM] and best[SYSTEM][0] > least:
            best[SYSTEM] = None
        if best[NOTHING] and best[NOTHING][0] > least + DELETE:
            best[NOTHING] = None

    def add(self, role: str, text: str, fault: int) -> None:
        self.turns.append((role, text))
        before, self.best = self.best, [None] * 4
        extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
        for state, held in enumerate(before):
            if held is None:
                continue
            cost, node = held
            self._offer(self.best, state, cost + DELETE, "D", node)
            if fault in (BLANK, DUPLICATE):
                continue
            if (to := _after(state, role[:1])) is not None:
                self._offer(self.best, to, cost + KEEP + extra, "K", node)
            self._offer(self.best, ASSISTANT if state == USER else USER, cost + REROLE + extra, "R", node)
        self._insert()
        if len(self.turns) >= self.most:
            self._settle()
            self.most = 2 * len(self.turns) + SETTLE_EVERY

    def _settle(self) -> None:
        """Closes the edits that all paths share and starts the rest from there."""
        held = [b for b in self.best if b]
        depth = min(node.depth for _, node in held)
        shared = [node.at(depth) for _, node in held]
        while any(node is not shared[0] for node in shared):
            shared = [node.up[0] for node in shared]
        self._close(shared[0])
        new = {shared[0]: self.root}
        for at, entry in enumerate(self.best):
            if entry:
                path, node = [], entry[1]
                while node not in new:
                    path.append(node)
                    node = node.up[0]
                for old in reversed(path):
                    new[old] = Edit(old.letter, new[node])
                    node = old
                self.best[at] = entry[0], new[entry[1]]

    def _close(self, last: Edit) -> None:
        letters, node = [], last
        while node.depth:
            letters.append(node.letter)
            node = node.up[0]
        turns = iter(self.turns)
        for letter in reversed(letters):
            role, text = ("", "") if letter == "I" else next(turns)
            if letter == "D":
                continue
            if letter == "K":
                self.state = _after(self.state, role[:1])
            else:
                self.state = ASSISTANT if self.state == USER else USER
                role = "assistant" if self.state == ASSISTANT else "user"
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
        self.turns = list(turns)
        self.settled.append("".join(reversed(letters)))

    def finish(self) -> tuple[int, str, str]:
        """Cost, letters of the edits, and SHA-256 of the repaired turns as lines of role:text."""
        ends = [b for b in (self.best[NOTHING], self.best[ASSISTANT]) if b]
        cost, node = ends[0]
        for other, end in ends[1:]:
            if other < cost or (other == cost and comes_first(end, node)):
                cost, node = other, end
        self._close(node)
        return cost, "".join(self.settled), self.digest.hexdigest()


def _after(state: int, initial: str) -> int | None:
    """The state after a kept turn with that role initial, if it may stand there."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    if initial == "u":
        return None if state == USER else USER
    return ASSISTANT if initial == "a" and state == USER else None


class _Conversation:
    """Counts and repair of a conversation, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.counts = conv_id, Repair(), [0, 0, 0, 0]
        self.least = self.last = None
        self.turns = self.illegal = 0
        self.initial: str | None = None

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.least, self.last = turn if self.least is None else self.least, turn
            self.turns += 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        self.counts[fault] += 1
        self.repair.add(role, text, fault)

    def row(self) -> tuple:
        gaps = 0 if self.least is None else self.last - self.least + 1 - self.turns
        return self.conv_id, gaps, *self.counts[1:], self.illegal, *self.repair.finish()


def repaired(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that give it a sound structure.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as one space, and conversations with a
    null id as one. Turns are taken by number, null first, equal ones by role and text. A turn's first fault counts:
    blank, duplicate (an earlier turn has its role and text), or truncated (the last character that is no blank isn't
    one of ``.!?``). Blank and duplicate turns are always deleted. ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles can't follow each other. ``audit`` has a letter for each edit: K(eep), R(ole changed),
    D(elete), I(nsert). A row whose boolean ``dropped`` is set, if there is such a column, is no turn, but its
    conversation gets a row even without turns.

    The digest needs a conversation's turns in order, so each goes through one task; turns that are settled leave memory.
    """
    dropped = F.coalesce("dropped", F.lit(False)) if "dropped" in turns.columns else F.lit(False)
    rows = turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"), dropped.alias("dropped")).repartition("conv_id")
    order = F.col("turn").asc_nulls_first()
    same = Window.partitionBy("conv_id", "dropped", "role", "text").orderBy(order)  # needs no further shuffle
    bare = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(bare == "", BLANK).when(F.col("again"), DUPLICATE).when(
        ~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    rows = rows.withColumn("again", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv_id", order, "role", "text", "again").withColumn("fault", fault)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv_id, turn, role, text, gone, fault_ in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = _Conversation(conv_id)
                if not gone:
                    now.add(turn, role, text, fault_)
            if done:
                yield packed(done)
                done = []
        if now is not None:
            yield packed([now.row()])

    def packed(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        names = [part.split()[0] for part in REPAIRED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    return rows.select("conv_id", "turn", "role", "text", "dropped", "fault").mapInArrow(repair, REPAIRED)
