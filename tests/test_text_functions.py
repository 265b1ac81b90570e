"""Splitting, decoding and trimming rules of the text helpers."""

from __future__ import annotations

import pytest

from clickflow.functions.text import decode_utf8, log_split, strip_controls


@pytest.mark.parametrize("text, tokens", [
    ("", [""]),
    (" ", []),
    ("a b ", ["a", "b"]),
    (" a", ["", "a"]),
    ("a   b", ["a", "", "", "b"]),
    ("a\tb  ", ["a\tb"]),
    ("   ", []),
    ("x", ["x"]),
])
def test_space_split_keeps_leading_and_inner_empties(spark, text, tokens):
    got = spark.createDataFrame([(text,)], "v string").select(log_split("v", " ").alias("t")).first().t
    assert got == tokens


def test_split_on_regex_metacharacters_is_literal(spark):
    # Made-up lines with separators that are regex metacharacters.
    df = spark.createDataFrame([("a.b..c.",), ("a|b",), ("a::b::",)], "v string")
    got = [r.t for r in df.select(log_split("v", ".").alias("t")).collect()]
    assert got == [["a", "b", "", "c"], ["a|b"], ["a::b::"]]
    got = [r.t for r in df.select(log_split("v", "::").alias("t")).collect()]
    assert got == [["a.b..c."], ["a|b"], ["a", "b"]]


def test_split_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(log_split("v").alias("t")).first().t is None


def test_tab_split_drops_only_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a\t\tb\t\t",), ("\t\t",), ("a\tb\r",)], "v string")
    got = [r.t for r in df.select(log_split("v", "\t").alias("t")).collect()]
    assert got == [["a", "", "b"], [], ["a", "b\r"]]


def test_decode_replaces_invalid_sequences(spark):
    raw = [b"ok", b"ab\xff\xfecd\xe2\x82", b"", None, "café".encode()]
    df = spark.createDataFrame([(bytearray(b) if b is not None else None,) for b in raw], "b binary")
    got = [r.t for r in df.select(decode_utf8("b").alias("t")).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in raw]


def test_strip_controls_removes_u0000_to_u0020_at_both_ends(spark):
    values = ["\x00\x0b\t a b \r\n", "\t", "", "a\x00b", " 　x　 "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(strip_controls("v").alias("t")).collect()]
    control = "".join(chr(i) for i in range(33))
    assert got == [v.strip(control) for v in values]
