"""Hand-written user-profile messages with known outcomes under the shipped suite.

These records are made up for the tests: one clean record and variations of it,
each with the flags, score and status the shipped row rules must give.
"""

from __future__ import annotations

import json

BASE = {"id": "u1", "name": "Sam Doe", "age": 30, "role": "User", "salary": 5000.0, "email": "sam@example.com",
        "transaction_date": "2024-01-01"}

# (case, change to BASE or a raw payload, flags as T/F/N, score, status)
CASES = [
    ("clean", {}, "TTTTT", 1.0, "VALID"),
    ("lower bounds", {"id": "u2", "age": 0, "salary": 0, "role": "Admin"}, "TTTTT", 1.0, "VALID"),
    ("upper bounds", {"id": "u3", "age": 120, "salary": 1000000}, "TTTTT", 1.0, "VALID"),
    ("unchecked null", {"id": "u4", "name": None}, "TTTTT", 1.0, "VALID"),
    ("checked null", {"id": "u5", "age": None}, "TNTTT", None, "INVALID"),
    ("null id", {"id": None}, "FTTTT", 0.8, "INVALID"),
    ("one out of range", {"id": "u7", "age": 110, "salary": -100}, "TTTFT", 0.8, "INVALID"),
    ("two out of range", {"id": "u8", "age": 121, "salary": -100}, "TFTFT", 0.6, "INVALID"),
    ("bad format", {"id": "u9", "email": "invalid_email_7", "transaction_date": "2024-13-45"}, "TTTTF", 0.8,
     "INVALID"),
    ("wrong type", {"id": "u10", "age": "twenty-five", "salary": "high"}, "TNTNT", None, "INVALID"),
    ("wrong case", {"id": "u11", "role": "admin"}, "TTFTT", 0.8, "INVALID"),
    ("duplicate id", {"id": "u1"}, "TTTTT", 1.0, "VALID"),
    ("malformed", "{oops", "FNNNN", None, "INVALID"),
]

FAILURES_PER_RULE = [2, 4, 2, 4, 2]


def payload(change) -> str:
    if isinstance(change, str):
        return change
    return json.dumps({**BASE, **change})


def message_rows() -> list[tuple]:
    """(topic, kafka_partition, kafka_offset, value) rows, one per case, value as UTF-8 bytes."""
    return [("profile-test", 0, i, bytearray(payload(c[1]).encode("utf-8"))) for i, c in enumerate(CASES)]


MESSAGE_DDL = "topic string, kafka_partition int, kafka_offset bigint, value binary"


def flag_text(row, n: int = 5) -> str:
    out = []
    for i in range(n):
        v = row[f"rule_{i}"]
        out.append("N" if v is None else ("T" if v else "F"))
    return "".join(out)
