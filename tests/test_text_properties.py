"""Text expressions against plain Python statements of the same rules, on
random strings. Each example is a batch of strings run through one Spark job."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlight.functions.text import (flatten_lines, parts_from_right, split_first_comma,
                                        strip_space, text_to_long)

# Characters that exercise the rules: digits, signs, separators, white space
# (including a no-break space and line breaks) and a few letters.
ALPHABET = "0123456789-+,. \t\n\r\u00a0abXY"
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)),
                 min_size=1, max_size=40)
_SPACE = re.compile(r"^\s+|\s+$")


def _strip(s):
    return None if s is None else _SPACE.sub("", s)


def _to_long(s):
    if s is None:
        return None
    t = _strip(s)
    if t == "":
        return 0
    if re.fullmatch(r"-?[0-9]+", t):
        v = int(t)
        return v if -(2 ** 63) <= v < 2 ** 63 else None
    return None


def _first_comma(s):
    if s is None:
        return (None, None)
    if "," not in s:
        return (s, None)
    head, tail = s.split(",", 1)
    return (head, tail)


def _from_right(s, count=3, max_parts=4):
    if s is None:
        return (None,) * count
    parts = s.replace(",", ".").split(".")
    n = len(parts)
    out = []
    for k in range(count - 1, -1, -1):
        idx = n - k
        part = parts[idx - 1] if n <= max_parts and idx >= 1 else None
        out.append(None if part == "" else part)
    return tuple(out)


def _flatten(s):
    t = _strip(s)
    return None if t is None else t.replace("\n", ". ")


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")


@settings(max_examples=12, deadline=None)
@given(TEXTS)
def test_strip_long_and_flatten(spark, texts):
    rows = (_frame(spark, texts)
            .select("i", strip_space("s"), text_to_long("s"), flatten_lines("s"))
            .orderBy("i").collect())
    for (_, stripped, number, flat), s in zip(rows, texts):
        assert (stripped, number, flat) == (_strip(s), _to_long(s), _flatten(s)), repr(s)


@settings(max_examples=12, deadline=None)
@given(TEXTS)
def test_address_splits(spark, texts):
    first, rest = split_first_comma("s")
    rows = (_frame(spark, texts).select("i", first, rest, *parts_from_right("s"))
            .orderBy("i").collect())
    for row, s in zip(rows, texts):
        assert tuple(row[1:3]) == _first_comma(s), repr(s)
        assert tuple(row[3:]) == _from_right(s), repr(s)
