"""Column functions on hand-built rows, odd values included."""

from __future__ import annotations


from judgeframe.functions import (
    build_error_kind,
    build_error_message,
    encode_difficulty,
    extract_similar,
    extract_title,
    label_difficulty,
    label_result,
    lenient_bool,
    lenient_int,
    mismatch_offsets,
    outputs_match,
    parse_int32,
    problem_summary,
    split_tags,
    stamp_epoch,
    submission_json,
    summary_difficulty,
)


def test_outputs_match_and_offsets(spark):
    # (output, expected, pass, mismatch offsets)
    cases = [
        ("Hello world!\n", "Hello world!", True, []),
        (" a　", "a", True, []),
        ("\n", "", True, []),
        ("﻿a", "a", False, [0]),
        ("\x1ca", "a", False, [0]),
        ("a\r\nb", "a\nb", False, [1, 2]),
        ("abc", "abcd", False, []),
        ("", "a", False, []),
        ("abcdefg", "ABCDEFG", False, [0, 1, 2, 3, 4]),
        ("é1", "è2", False, [1, 2]),
        ("  x ", "\u0085x", True, []),
    ]
    df = spark.createDataFrame([(o, e) for o, e, _, _ in cases], "o string, e string")
    rows = df.select(outputs_match("o", "e").alias("m"), mismatch_offsets("o", "e").alias("mm")).collect()
    for (o, e, passed, offsets), row in zip(cases, rows):
        assert row.m == passed, (o, e)
        assert [m.offset for m in row.mm] == offsets, (o, e)


def test_mismatch_bytes_are_values(spark):
    df = spark.createDataFrame([("é1", "è2")], "o string, e string")
    mm = df.select(mismatch_offsets("o", "e").alias("mm")).first().mm
    # é is C3 A9 and è is C3 A8; '1' is 0x31 and '2' is 0x32.
    assert [(m.offset, m.got, m.expected) for m in mm] == [(1, 0xA9, 0xA8), (2, 0x31, 0x32)]


def test_extract_title(spark):
    # (description, title, new description), stored title 'old'
    cases = [
        ("  # New\n\nBody \n", "New", "\nBody"),
        ("# New\r\nBody", "New\r", "Body"),
        ("## New\nBody", "old", "## New\nBody"),
        ("# New", "New", ""),
        ("x", "old", "x"),
        ("　# T\nB ", "T", "B"),
        ("#New\nB", "old", "#New\nB"),
        ("# \nB", "", "B"),
    ]
    df = spark.createDataFrame([("old", d) for d, _, _ in cases], "title string, description string")
    t, d = extract_title("title", "description")
    rows = df.select(t.alias("t"), d.alias("d")).collect()
    assert [(r.t, r.d) for r in rows] == [(t, d) for _, t, d in cases]


def test_lenient_int(spark):
    cases = {
        "007": 7, "+7": 7, "-3": -3, "46.7": 0, "4.1M": 0, " 12": 0, "12 ": 0, "12,345": 0, "": 0,
        "n/a": 0, "9223372036854775808": 9223372036854775807, "-9223372036854775809": -9223372036854775808,
        "00000000000000000000000000042": 42, "12\n": 0, "+": 0, "-": 0,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.v for r in df.select("raw", lenient_int("raw").alias("v")).collect()}
    assert got == cases


def test_parse_int32(spark):
    cases = {"1": 1, "01": 1, "+5": 5, "-2": -2, "2147483647": 2147483647, "2147483648": None, "x": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.v for r in df.select("raw", parse_int32("raw").alias("v")).collect()}
    assert got == cases


def test_lenient_bool(spark):
    trues = ["1", "t", "T", "TRUE", "true", "True"]
    falses = ["yes", "tRuE", " 1", "", "0", "false", "y"]
    df = spark.createDataFrame([(x,) for x in trues + falses] + [(None,)], "raw string")
    got = [r.v for r in df.select(lenient_bool("raw").alias("v")).collect()]
    assert got == [True] * len(trues) + [False] * (len(falses) + 1)


def test_split_tags_and_similar(spark):
    df = spark.createDataFrame(
        [("a, b,", "[A, /a/, Easy], [B]"), ("", "[]"), ("x", "no groups"), (",,", "[a[b] [c]]")],
        "tags string, sim string",
    )
    rows = df.select(split_tags("tags").alias("t"), extract_similar("sim").alias("s")).collect()
    assert [r.t for r in rows] == [["a", " b", ""], [""], ["x"], ["", "", ""]]
    assert [r.s for r in rows] == [["A, /a/, Easy", "B"], [], [], ["a[b", "c"]]


def test_difficulty_codes_and_labels(spark):
    df = spark.createDataFrame([("Easy",), ("Medium",), ("Hard",), ("easy",), ("Hard ",), ("",)], "raw string")
    assert [r.d for r in df.select(encode_difficulty("raw").alias("d")).collect()] == [1, 2, 3, None, None, None]
    nums = spark.createDataFrame([(i,) for i in (0, 1, 2, 3, 4, -1)], "d bigint")
    rows = nums.select(label_difficulty("d").alias("l"), summary_difficulty("d").alias("s")).collect()
    assert [r.l for r in rows] == ["Not tagged", "Easy", "Medium", "Hard", "Not tagged", "Not tagged"]
    assert [r.s for r in rows] == ["Easy", "Easy", "Medium", "Hard", "Easy", "Easy"]


def test_build_errors_and_labels(spark):
    df = spark.createDataFrame(
        [("Error compiling go program:\nsyntax error",), ("Error compiling x",), ("Error creating c program file:\ndisk",),
         ("error compiling go program:\nx",)],
        "error string",
    )
    rows = df.select(build_error_kind("error").alias("k"), build_error_message("error").alias("m")).collect()
    assert [(r.k, r.m) for r in rows] == [("compile", "syntax error"), ("compile", ""), ("system", None), ("system", None)]
    res = spark.createDataFrame([(True,), (False,), (None,)], "p boolean")
    assert [r.l for r in res.select(label_result("p").alias("l")).collect()] == ["Pass", "Fail", "Fail"]


def test_submission_json_round_trips(spark):
    import json

    code = 'fn main() {\n  println!("hi\\t");\n}'
    df = spark.createDataFrame([("rust", code)], "language string, code string")
    j = df.select(submission_json("language", "code").alias("j")).first().j
    assert json.loads(j) == {"Language": "rust", "Code": code}


def test_stamp_epoch_rounds_down(spark):
    df = spark.sql("SELECT TIMESTAMP'2024-01-01 00:00:01.999' AS t, TIMESTAMP'1969-12-31 23:59:59.5' AS u")
    r = df.select(stamp_epoch("t").alias("a"), stamp_epoch("u").alias("b")).first()
    assert (r.a, r.b) == (1704067201, -1)


def test_problem_summary(spark):
    long_desc = "x" * 69 + "é" + "tail"  # the 70-byte cut splits é
    rows = [
        (7, "Pair Sum", "First part\n\nsecond part", 2, "https://example.org/p/7"),
        (8, "T", "\n\nstarts with a blank line", 9, "u"),
        (9, "Long", long_desc, 3, "u"),
    ]
    df = spark.createDataFrame(rows, "id bigint, title string, description string, difficulty bigint, url string")
    out = [r.s for r in df.select(
        problem_summary("id", "title", "description", summary_difficulty("difficulty"), "url").alias("s")
    ).collect()]
    assert out[0] == "Problem 7\nTitle: Pair Sum\nDescription: First part\nDifficulty: Medium\nURL: https://example.org/p/7"
    assert out[1] == "Problem 8\nTitle: T\nDescription: \n\nstarts with a blank line\nDifficulty: Easy\nURL: u"
    assert out[2] == "Problem 9\nTitle: Long\nDescription: " + "x" * 69 + "�\nDifficulty: Hard\nURL: u"
