"""The staged pipeline on a small made-up corpus, and the cases its stages must get right."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from clickflow.llm import pseudonyms, simhash


def prose(seed: int, lines: int = 4) -> str:
    """Made-up lines of 12 different words each."""
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(12))
                     for _ in range(lines))


def test_one_document_of_each_group_stays(spark):
    one, other = prose(1), prose(2)
    # Made-up copies: a repeated row, rows without an id, and columns named like the operator's own.
    rows = [(5, one), (5, one), (7, one), (8, other), (None, one), (None, prose(3)), (None, prose(3)), (9, prose(4))]
    docs = spark.createDataFrame([(i, text, 1, "x", 2) for i, text in rows],
                                 "doc_id long, text string, dropped_id long, row string, component_id long")
    left = simhash.one_per_group(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted(
        [(5, one), (8, other), (0, prose(3)), (9, prose(4))])


def test_a_phone_number_stays_linked_in_any_notation(spark):
    # Made-up numbers and dates.
    for notations in (["+49 30 1234567", "+49301234567", "+49-30-1234567", "+49.30.1234567", "+49 (30) 123 4567"],
                      ["+1 (456) 555-2186", "+14565552186", "+1 456 555 2186"],
                      ["+351 21 234 5678", "+351212345678"]):
        docs = spark.createDataFrame(list(enumerate(notations)), "doc_id long, text string")
        new = [r.text for r in pseudonyms.with_pseudonyms(docs, "key").orderBy("doc_id").collect()]
        digits = {re.sub(r"\D", "", text) for text in new}
        assert len(digits) == 1 and digits != {re.sub(r"\D", "", notations[0])}
        assert [re.sub(r"\d", "9", text) for text in new] == [re.sub(r"\d", "9", text) for text in notations]
    dates = spark.createDataFrame([(1, "31/05/1987"), (2, "05/31/1987"), (3, "31/31/1987")], "doc_id long, text string")
    first, second, wrong = (r.text for r in pseudonyms.with_pseudonyms(dates, "key").orderBy("doc_id").collect())
    assert first != "31/05/1987" and second != "05/31/1987" and wrong == "31/31/1987"
    assert first.split("/")[:2] == second.split("/")[1::-1] and first[-4:] == second[-4:]


def test_the_pipeline_on_a_small_corpus(spark, tmp_path):
    shared = prose(50, 1)
    texts = {i: prose(i) for i in range(6)}
    texts |= {6: texts[0], 7: texts[1] + "\n" + shared, 8: texts[2] + "\n" + shared + "\ncall +49 30 1234567 today",
              9: "too short", 10: None, 11: "spam spam " * 40}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr(
        "*", "'en' AS lang", "'made-up' AS source", "length(text) AS n_chars")
    tables = str(tmp_path)
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), name.replace(" ", "-"))
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(kept["quality rules"]) == set(range(9))
    # Lines stay where they come first, so later copies have none left.
    assert kept["line dedup"] == {i: texts[i] for i in range(6)} | {
        6: "", 7: shared, 8: "call +49 30 1234567 today"}
    assert set(kept["near dedup"]) == set(range(9))
    new = kept["pseudonyms"]
    assert {i: new[i] for i in range(8)} == {i: kept["near dedup"][i] for i in range(8)}
    assert re.fullmatch(r"call \+49 3\d \d{7} today", new[8]) and "1234567" not in new[8]
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == set(range(9)) and {r.sequence_id for r in packed} == {0}
    places = sorted((r.offset, r.length) for r in packed)
    assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
