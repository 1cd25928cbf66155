"""Column functions against brute-force Python versions of the same rules,
on batches of generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from judgeframe.functions import (
    WHITESPACE,
    extract_similar,
    extract_title,
    lenient_int,
    mismatch_offsets,
    outputs_match,
    split_tags,
)

ODD = st.text(
    alphabet=st.sampled_from(list("ab# \n\r\t,[]+-0123456789é数") + [" ", "　", "\u0085", "﻿", "\x1c"]),
    max_size=24,
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def trim(s: str) -> str:
    return s.strip(WHITESPACE)


def offsets(got: str, expected: str) -> list[int]:
    g, e = trim(got).encode(), trim(expected).encode()
    return [i for i in range(min(len(g), len(e))) if g[i] != e[i]][:5]


def title_of(title: str, description: str) -> tuple[str, str]:
    d = trim(description)
    if d.startswith("# "):
        if "\n" in d:
            head, rest = d.split("\n", 1)
            return head[2:], rest
        return d[2:], ""
    return title, d


def lenient(raw: str) -> int:
    if not re.fullmatch(r"[+-]?[0-9]+", raw, flags=re.ASCII):
        return 0
    return max(-(2**63), min(2**63 - 1, int(raw)))


def similar(raw: str) -> list[str]:
    return re.findall(r"\[([^\]]+)\]", raw)


@SETTINGS
@given(st.lists(st.tuples(ODD, ODD), min_size=1, max_size=40))
def test_matching_and_offsets(spark, pairs):
    df = spark.createDataFrame(pairs, "o string, e string")
    rows = df.select(outputs_match("o", "e").alias("m"), mismatch_offsets("o", "e").alias("mm")).collect()
    for (o, e), r in zip(pairs, rows):
        assert r.m == (trim(o) == trim(e))
        assert [m.offset for m in r.mm] == offsets(o, e)


@SETTINGS
@given(st.lists(st.tuples(ODD, ODD), min_size=1, max_size=40))
def test_titles(spark, pairs):
    df = spark.createDataFrame(pairs, "t string, d string")
    t, d = extract_title("t", "d")
    rows = df.select(t.alias("t"), d.alias("d")).collect()
    assert [(r.t, r.d) for r in rows] == [title_of(a, b) for a, b in pairs]


@SETTINGS
@given(st.lists(st.one_of(ODD, st.integers(min_value=-(2**70), max_value=2**70).map(str)), min_size=1, max_size=40))
def test_lenient_parsing(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    rows = df.select(lenient_int("raw").alias("v"), split_tags("raw").alias("t"), extract_similar("raw").alias("s")).collect()
    assert [r.v for r in rows] == [lenient(x) for x in raws]
    assert [r.t for r in rows] == [x.split(",") for x in raws]
    assert [r.s for r in rows] == [similar(x) for x in raws]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 300), st.lists(st.integers(0, 320), max_size=8), st.integers(0, 40)),
                min_size=1, max_size=20))
def test_offsets_in_long_texts(spark, specs):
    # Long texts that differ at chosen byte positions and in length.
    pairs = []
    for length, flips, extra in specs:
        base = ("ab" * 200)[:length]
        other = list(base + "é" * extra)
        for f in flips:
            if f < len(other):
                other[f] = "Z"
        pairs.append((base, "".join(other)))
    df = spark.createDataFrame(pairs, "o string, e string")
    rows = df.select(mismatch_offsets("o", "e").alias("mm")).collect()
    for (o, e), r in zip(pairs, rows):
        g, x = trim(o).encode(), trim(e).encode()
        want = [(i, g[i], x[i]) for i in range(min(len(g), len(x))) if g[i] != x[i]][:5]
        assert [(m.offset, m.got, m.expected) for m in r.mm] == want
