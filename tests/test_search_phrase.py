"""Search phrases taken from referers, against Python's own URL decoding."""

from __future__ import annotations

import os
from collections import Counter
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from clickflow.functions.clicks import search_phrase
from clickflow.plans.clicks import clicks_from_log
from clickflow.plans.visitors import search_phrase_job
from tables_root import data_root

CONTROLS = "".join(map(chr, range(33)))


def plain_phrase(referer: str) -> str | None:
    query = referer.partition("?")[2].partition("#")[0]
    for part in query.split("&"):
        for name in ("query=", "wd=", "q=", "word="):
            if part.startswith(name):
                return unquote_plus(part[len(name):], errors="replace").strip(CONTROLS)
    return None


def test_phrases_decode_like_plain_python(spark):
    # Made up for the test: broken escapes, cut UTF-8 sequences, fragments and repeated parameters.
    referers = ["http://s.example/?q=a+b%20c", "http://s.example/?x=1&wd=%E5%AD%A6%E4%B9%A0", "http://s.example/",
                "http://s.example/?q=100%&q=2", "http://s.example/?word=%E5%AD+%FF%zz%4", "http://s.example/#?q=x#y",
                "http://s.example/?query=%00+in+ner+%09", "http://s.example/?Q=x", "http://s.example/?q=&wd=later",
                "http://s.example/?q=a?b=c", "http://s.example/?q=%F0%9F%98%80é%E2%82", "http://s.example/?q=$1%25%-1"]
    rows = spark.createDataFrame([(r,) for r in referers], "referer string")
    got = {r.referer: r.phrase for r in rows.select("referer", search_phrase(F.col("referer")).alias("phrase")).collect()}
    assert got == {r: plain_phrase(r) for r in referers}


def test_clicks_per_phrase(spark):
    for scale in ("odd", "sf0.001"):
        tables = os.path.join(data_root(), scale)
        clicks = clicks_from_log(spark, tables, ["course_id", "referer"]).collect()
        expected = Counter((plain_phrase(c.referer), c.course_id) for c in clicks if plain_phrase(c.referer))
        got = {(r.phrase, r.course_id): r.click_count for r in search_phrase_job(spark, tables).collect()}
        assert got == expected
