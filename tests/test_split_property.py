"""The split rule holds for arbitrary strings, compared with plain Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.functions.clicks import referer_host_segment
from clickflow.functions.text import log_split


def expected_tokens(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    stripped = text
    while stripped.endswith(sep):
        stripped = stripped[: -len(sep)]
    return [] if stripped == "" else stripped.split(sep)


def expected_host(referer: str) -> str:
    parts = expected_tokens(referer.replace("//", "/"), "/")
    return parts[1] if len(parts) > 2 else ""


TEXTS = st.lists(st.text(alphabet="ab /\t,.\r", max_size=12), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(texts=TEXTS, sep=st.sampled_from([" ", "\t", ",", ".", "ab"]))
def test_split_matches_plain_python(spark, texts, sep):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.t for r in df.select(log_split("v", sep).alias("t")).collect()]
    assert got == [expected_tokens(t, sep) for t in texts]


@settings(max_examples=8, deadline=None)
@given(texts=st.lists(st.text(alphabet="ab:/.@", max_size=14), min_size=1, max_size=60))
def test_referer_host_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "r string")
    got = [r.h for r in df.select(referer_host_segment("r").alias("h")).collect()]
    assert got == [expected_host(t) for t in texts]
