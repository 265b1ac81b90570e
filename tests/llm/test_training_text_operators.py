"""Periodic runs, boosted quality scores and fill-in-the-middle texts, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm import boosted_quality, fill_in_middle, packing, periodic_runs

PROSE = "the river runs past seven quiet mills and under two old bridges before it meets the cold grey sea at dusk "
# Made-up documents: NULL, empty, blank, repeated, very long and non-ASCII texts, and one that holds a marker.
TEXTS = [None, "", " \n\t ", "one", PROSE, PROSE, PROSE * 40, "x" * 300_000, "Straße ΟΔΟΣ 12½ 漢字 😀 " * 9, "a <S> b",
         "la " * 13 + "end", "x\x1cy\xa0z " * 20]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a repeated row and columns named like the operators' own."""
    rows = [(i, t, "mine", 5) for i, t in enumerate(TEXTS)] + [(3, "one", "mine", 5), (None, PROSE, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n_words int")


def runs_by_definition(words):
    """Every stretch in which words one lag apart agree, at the smallest lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - lag + 1):
            if i < len(words) - lag and words[i] == words[i + lag]:
                start = i if start is None else start
            elif start is not None:
                if i + lag - start >= max(12, 2 * lag):
                    found.setdefault((start, i + lag), lag)
                start = None
    return sorted(((a, b - a, lag) for (a, b), lag in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_by_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        texts = []
        for _ in range(rng.randrange(1, 6)):
            letters = rng.choice(["a", "ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
            words = rng.choices(letters, k=rng.randrange(60))
            for _ in range(rng.randrange(3)):
                words += (words[:rng.randrange(1, 20)] * rng.randrange(6))[:rng.randrange(80)] + rng.choices(letters, k=2)
            texts.append(words)
        found = periodic_runs.search([" ".join(words).encode() for words in texts])
        for words, (n, runs, kept) in zip(texts, found, strict=True):
            repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert n == len(words) and runs == runs_by_definition(words)
            assert kept.decode().split() == [w for i, w in enumerate(words) if i not in repeated]


def test_texts_that_shed_words_one_by_one():
    # Each number but the last occurs twice, until the last one is gone.
    words = " ".join(f"{i + 1} {i}" for i in range(30_000)).encode()
    assert [runs for _, runs, _ in periodic_runs.search([words, b"a " * 30_000])] == [[], [(0, 30_000, 1)]]


def test_run_digests(docs):
    rows = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(rows) == len(TEXTS) + 1
    for i in (0, 1, 2):
        assert rows[i][1:] == (0, None, None, None, None, sha(""), sha(""))
    assert rows[4][1:] == (0, None, None, None, None, sha(""), sha(PROSE.strip()))
    assert rows[6][1:] == (1, 0, 840, 21, 40_000, sha("0,840,21\n"), sha(PROSE.strip()))
    assert rows[10][1:] == (1, 0, 13, 1, 13_000, sha("0,13,1\n"), sha("la end"))
    assert rows[11]["collapsed_sha256"] == sha("x\x1cy\xa0z")


def test_frames_are_cut_at_any_unit():
    text = "".join(random.Random(2).choices(["ab", "C", " ", "é", "1", "😀", "\n"], k=400))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    for frame_chars in (1, 7, 100, 10_000):
        framed = fill_in_middle.FramedText.of(text, frame_chars)
        assert framed.units[-1] == len(units) and framed.chars[-1] == len(text)
        for first, second in ((0, 0), (0, len(units)), (3, 3), (5, 6), (17, 200), (len(units), len(units))):
            for form in ("psm", "spm"):
                prefix, middle, frames = fill_in_middle.middle_last(framed, form, first, second)
                a, b, c = ("".join(units[i:j]) for i, j in ((0, first), (first, second), (second, None)))
                new = b"".join(map(fill_in_middle.opened, frames)).decode()
                assert new == (f"<P>{a}<S>{c}<M>{b}" if form == "psm" else f"<S>{c}<P>{a}<M>{b}")
                assert (prefix, middle) == (len(a), len(b))
                assert fill_in_middle.digest(fill_in_middle.original_order(frames, form)) == hashlib.sha256(text.encode()).hexdigest()


def test_fill_in_middle_by_definition(docs):
    rows = {r.doc_id: r for r in fill_in_middle.fill_in_middle(docs).collect()}
    assert {r.form for r in rows.values()} > {"plain", "psm"} and len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        text, row = text or "", rows[i]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        key = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(key[8 * j:8 * j + 8], 16) for j in range(4)]
        first, second = sorted(x % (len(units) + 1) for x in h[:2])
        a, b, c = ("".join(units[x:y]) for x, y in ((0, first), (first, second), (second, None)))
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        new = {"plain": text, "psm": f"<P>{a}<S>{c}<M>{b}", "spm": f"<S>{c}<P>{a}<M>{b}"}[form]
        assert (row.n, row.form) == (len(units), form)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if plain else (len(a), len(b)))
        assert b"".join(map(fill_in_middle.opened, row.output)).decode() == new
        assert (row.output_sha256, row.restored_sha256) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (new, text))


def test_flat_trees_learn_a_rule_of_two_statistics():
    rng = np.random.default_rng(3)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    trees = boosted_quality.fitted_trees(rows[:3000], labels[:3000])
    assert ((trees.margins(rows[3000:]) > 0) == labels[3000:]).mean() > 0.97
    # Each row finds the leaf it reaches step by step.
    for row, margin in zip(rows[:20], trees.margins(rows[:20]), strict=True):
        total = trees.start
        for feature, cut, leaf in zip(trees.feature, trees.cut, trees.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(row[feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        assert total == pytest.approx(margin)


def test_quality_on_held_out_documents(spark):
    # Made-up texts: every third one is junk of signs.
    rng = random.Random(4)
    words = PROSE.split()
    rows = [(i, " ".join(w + "$#" * (i % 3 == 0) for w in rng.choices(words, k=rng.randrange(5, 60)))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(600)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in boosted_quality.quality_scores(docs, labels).collect()}
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in range(600))
    held = [i for i in range(600) if got[i].held_out]
    assert np.mean([got[i].predicted == int(i % 3 > 0) for i in held]) > 0.95
    assert got[1000].score == got[1001].score and 0 <= got[1000].score <= 1


def test_empty_and_unlabelled_tables(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    none = docs.limit(0)
    assert [r.count() for r in (periodic_runs.run_digests(none), fill_in_middle.fill_in_middle(none),
                                boosted_quality.quality_scores(none, labels))] == [0, 0, 0]
    assert {r.score for r in boosted_quality.quality_scores(docs, labels).collect()} == {0.5}


def test_packed_ids_are_the_librarys(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    # Made-up strings of letters, signs and spaces that tokenizers treat in special ways, and a long text.
    signs = [*"abXZ09 '.,;<|>_\n\t", "é", "é", "Σ", "ς", "İ", "ß", "½", "漢", "😀", "\xa0", "\x85", "　", "\x1c", "'s", "'LL",
             "<|endoftext|>", "​", "Ⅷ", "ǅ", "\0"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(3000)] + [None, PROSE * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found: dict = {}
    for row in packing.token_pieces(docs, path, end_id=2, capacity=4096).collect():
        found.setdefault(row.doc_id, []).append(tuple(row)[1:])
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = [ids[a:a + 4096] for a in range(0, len(ids), 4096)]
        assert sorted(found[i]) == [(4096 * n, len(piece), zlib.crc32(np.array(piece, dtype="<u4").tobytes()), len(ids))
                                    for n, piece in enumerate(pieces)]


def test_letter_cases_of_a_string_are_encoded_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, library = packing.WordEncoder(path), Tokenizer.from_file(path)
    # Made-up texts: letter cases, sigmas, combining marks, signs, unusual spaces and numbers, and a string too long to keep.
    texts = ["Tree tree TREE tree.", "ΟΔΟΣ οδος. Σ", "e\u0301 \u0301e E\u0301'S it's", "a_b ½ x² \U0001d7d8 \U0001f600!?",
             "a\u2000b\u00a0c\x1fd\x85e\u200bf", "İI ǅ", "Word" * 40, "<|endoftext|> x", ""]
    for _ in range(2):
        got = [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode(texts)]
        assert got == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert {string for string in encoder.known if "tree" in string.lower()} == {"tree", "tree."}
    assert max(map(len, encoder.known)) <= packing.REMEMBERED_CHARS
