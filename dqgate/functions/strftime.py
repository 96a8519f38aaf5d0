"""Translate a C ``strftime`` format into a Spark datetime pattern.

The rule ``expect_column_values_to_match_strftime_format`` takes Python-style
formats; Spark parses with Java-style patterns. Literal text is quoted, and a
directive with no Spark parsing equivalent (such as the weekday names ``%a`` and
``%A``, which Spark only formats) is rejected rather than passed through.
"""

from __future__ import annotations

import re

# strftime directive -> Spark datetime pattern letters.
DIRECTIVES = {
    "Y": "yyyy",
    "y": "yy",
    "m": "MM",
    "d": "dd",
    "H": "HH",
    "I": "hh",
    "p": "a",
    "M": "mm",
    "S": "ss",
    "f": "SSSSSS",
    "j": "DDD",
    "b": "MMM",
    "B": "MMMM",
    "z": "xx",
}


#: Digits that a directive stands for; the others stand for any text.
_DIGITS = {"Y": 4, "y": 2, "m": 2, "d": 2, "H": 2, "I": 2, "M": 2, "S": 2, "f": 6, "j": 3}


def to_shape(fmt: str) -> str:
    """Regular expression of texts with as many ASCII digits as each directive of ``fmt`` stands for."""
    parts = re.split(r"%(.)", fmt, flags=re.DOTALL)
    shape = [re.escape(p) if i % 2 == 0 else "%" if p == "%" else f"[0-9]{{{_DIGITS[p]}}}" if p in _DIGITS else ".+"
             for i, p in enumerate(parts)]
    return rf"\A{''.join(shape)}\z"


class StrftimeError(ValueError):
    """The format holds a directive that has no Spark equivalent."""


def to_spark_pattern(fmt: str) -> str:
    """Spark pattern equivalent to ``fmt``; raises StrftimeError on unknown directives."""
    if not isinstance(fmt, str) or not fmt:
        raise StrftimeError("strftime_format must be a non-empty string")
    out: list[str] = []
    literal: list[str] = []

    def flush() -> None:
        if literal:
            text = "".join(literal).replace("'", "''")
            out.append(f"'{text}'")
            literal.clear()

    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch != "%":
            literal.append(ch)
            i += 1
            continue
        if i + 1 >= len(fmt):
            raise StrftimeError(f"dangling '%' at the end of {fmt!r}")
        code = fmt[i + 1]
        i += 2
        if code == "%":
            literal.append("%")
            continue
        if code not in DIRECTIVES:
            raise StrftimeError(f"strftime directive %{code} is not supported")
        flush()
        out.append(DIRECTIVES[code])
    flush()
    return "".join(out)
