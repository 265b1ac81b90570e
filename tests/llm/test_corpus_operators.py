"""Corpus operators against plain recomputations, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm import (bit_planes, byte_bpe, exact_copies, fuzzy_lines, key_marks, packing, pseudonyms, quality,
                           repeated_passages, simhash, storage, token_counts, toxicity)
from clickflow.llm.components import connected_components
from clickflow.llm.repeated_passages import MIXERS, mixed
from clickflow.llm.suffix_groups import suffix_array
from clickflow.session import work_root

LONG = "the river runs past seven quiet mills and under two old bridges before it meets the cold grey sea at dusk "
# Made-up documents: NULL, empty, blank, repeated, very long and non-ASCII texts, special strings, control characters.
TEXTS = [None, "", " \n\t ", "one", LONG, LONG, LONG + "again", LONG * 40, "x" * 9000, "Straße ΟΔΟΣ don't 12½ 漢字 😀",
         "a<|endoftext|>b <| c", "a\x1cb\x1d c\xa0d　e\x85f", "Dup line here\nDup line here\n\n" * 30]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a repeated row and columns named like the operators' own."""
    rows = [(i, t, "en", 5, "mine") for i, t in enumerate(TEXTS)] + [(3, "one", "en", 5, "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, row string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (5, 0, 1), (999, 1, 1)], "doc_id long, quality int, toxic int")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_token_counts_match_the_library(docs):
    path = vocabulary("word_bpe_49k.json")
    got = by_id(token_counts.token_counts(docs, path), "n_bytes", "n_tokens", "over_limit")
    library = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 2048)


def test_byte_bpe_matches_the_library_and_decodes(docs):
    path = vocabulary("byte_bpe_50k.tiktoken")
    got = by_id(byte_bpe.round_trip_digests(docs, path), "n_tokens", "ids_sha256", "decoded_sha256")
    codec = byte_bpe.load_codec(path)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks.rank, special_tokens={})
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        packed = np.array(ids, dtype="<u4").tobytes()
        assert got[i] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_prefix_encoder_appends_and_edits_exactly():
    ranks = byte_bpe.load_codec(vocabulary("byte_bpe_50k.tiktoken")).ranks
    encoder = byte_bpe.PrefixEncoder(ranks, b"unbeliev")
    encoder.append(b"ably")
    encoder.replace(2, 4, b"th")
    assert encoder.ids() == byte_bpe.PrefixEncoder(ranks, b"unthlievably").ids()


def test_repeated_window_words_by_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(60))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality.repeated_window_words(words) == len(covered)


def test_quality_keeps_good_texts_and_needs_evidence(spark, docs, labels):
    got = by_id(quality.quality_verdicts(docs, labels), "n_words", "base_failed", "kept")
    assert got[0] == got[1] == got[2] == (0, True, False)
    assert got[4] == (21, False, True) and got[7][1:] == (True, False)
    assert quality.shown_below(0, 2000, 0.005, 0.01) and not quality.shown_below(0, 100, 0.005, 0.01)
    # Made-up labelled texts: 4,000 good ones without symbols certify a cut-off that rejects a text full of them.
    many = spark.range(4001).selectExpr("id AS doc_id", "'en' AS lang", f"if(id = 4000, '{'a# ' * 9}b c d e f g h i j k l m', "
                                        f"'{LONG}') AS text")
    known = spark.range(4000).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    kept = quality.good_documents(many, known)
    assert kept.columns == many.columns and kept.count() == 4000


def test_few_hundred_labels_certify_a_cutoff(spark):
    # Made-up texts in two languages: 250 good ones are enough, 100 are not.
    junk = "a# " * 3 + "b# c# d# e# f# g# h# i# j# k# l# m# n# o# p# q# r# s# t#"
    docs = spark.range(352).selectExpr("id AS doc_id", "if(id < 250 OR id = 350, 'de', 'fr') AS lang",
                                       f"if(id >= 350, '{junk}', '{LONG}') AS text")
    labels = spark.range(350).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    assert set(quality.certified_cutoffs(docs, labels)) == {"de"}
    dropped = quality.quality_verdicts(docs, labels).where("NOT kept").collect()
    assert [(r.doc_id, r.base_failed) for r in dropped] == [(350, False)]


def test_exact_copies_keep_the_largest_id(docs):
    for bucket_bytes in (1, 1 << 20):
        got = by_id(exact_copies.exact_copies(docs, bucket_bytes), "keep_id", "group_size", "kept", "text_sha256")
        assert len(got) == len(TEXTS)
        assert got[4][:3] == (5, 2, False) and got[5][:3] == (5, 2, True)
        assert got[0][:3] == (1, 2, False) and got[3][:2] == (3, 2)
        assert got[9][3] == hashlib.sha256(TEXTS[9].encode()).hexdigest()


def test_texts_that_share_a_key_are_chained():
    rows = exact_copies.chained((0, 1), [["a", 5, 2], ["b", 7, 1]])
    assert [r[2] for r in rows] == [0, 1] and rows[0][3] != rows[1][3]


def test_spanning_links_by_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(40):
        n = int(rng.integers(1, 200))
        groups = np.sort(rng.integers(0, 4, n))
        values = rng.integers(0, 2**63, 3, dtype=np.uint64)[rng.integers(0, 3, n)]
        for _ in range(4):
            values = values ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
        a, b = bit_planes.spanning_links(groups, values, 4)
        near = (np.bitwise_count(values[:, None] ^ values) <= 4) & (groups[:, None] == groups)
        assert roots(n, zip(*np.nonzero(near))) == roots(n, zip(a, b))


def roots(n, pairs):
    root = list(range(n))
    for x, y in pairs:
        rx, ry = root[x], root[y]
        root = [min(rx, ry) if r in (rx, ry) else r for r in root]
    return root


def test_fingerprints_and_components(docs):
    got = by_id(simhash.near_duplicates(docs), "fingerprint", "component_id")
    words = LONG.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert got[4] == got[5] == (f"{bits:016x}", 4)
    assert got[0] == got[1] == got[2] == ("0" * 16, 0)
    assert simhash.one_per_group(docs).where("doc_id IN (0, 1, 2, 4, 5)").count() == 2


def test_components_of_a_long_path(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 900L, 900L"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_repeated_lines_leave_one_occurrence(spark, docs):
    other = LONG.replace("seven", "eight").upper()
    rows = [(1, f"{LONG}\nshort\na line of its own words only"), (2, f"{LONG}\nshort"), (3, LONG), (None, LONG), (4, None)]
    got = by_id(fuzzy_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert got == {1: (rows[0][1],), 2: ("short",), 3: ("",), None: (LONG,), 4: (None,)}
    assert fuzzy_lines.alike(LONG.upper().split(), other.split())
    assert fuzzy_lines.without_repeated_lines(docs).columns == docs.columns


def test_lines_with_changed_words_are_repeats(spark):
    rng = random.Random(6)
    # Made-up words; each second text is the one before with up to a fifth of its words changed.
    texts = []
    for i in range(200):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(5 + i % 20)]
        changed = {p: "new" for p in rng.sample(range(len(words)), len(words) // 5)}
        texts += [" ".join(words), " ".join(changed.get(p, w) for p, w in enumerate(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(fuzzy_lines.without_repeated_lines(docs), "text")
    assert got == {i: ("" if i % 2 else t,) for i, t in enumerate(texts)}


def test_lines_of_one_template_meet_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "PART", 20)
    # Made-up lines that differ in one number.
    docs = spark.range(600).selectExpr("id AS doc_id", f"concat('{LONG}', id) AS text")
    prints = spark.range(600).selectExpr("id AS line", "0L AS outline", "0L AS outline_more", "array(7, 8, CAST(id + 100 AS INT)) AS blocks")
    shared = fuzzy_lines.shared_keys(prints).withColumn("part", fuzzy_lines.dealt("parts"))
    parts = shared.groupBy("key", "part").count().collect()
    assert sum(r["count"] for r in parts) == 600 and max(r["count"] for r in parts) <= 40
    assert [r.doc_id for r in fuzzy_lines.without_repeated_lines(docs).where("text != ''").collect()] == [0]


def test_lines_of_a_crowded_key_need_no_second_one(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "PART", 20)
    # Made-up fingerprints that agree on the first of three blocks only.
    prints = spark.range(100).selectExpr("id AS line", "0L AS outline", "0L AS outline_more",
                                         "array(7, CAST(id + 100 AS INT), CAST(id + 300 AS INT)) AS blocks")
    shared = fuzzy_lines.shared_keys(prints).collect()
    assert sorted(r.line for r in shared) == list(range(100))
    assert {(r.key, r.parts) for r in shared} == {(shared[0].key, 5)}


def test_lines_in_different_parts_are_linked_as_by_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "PART", 10)
    rng = random.Random(8)
    # Made-up chains of lines, each with one more word changed than the one before.
    texts = []
    for chain in range(12):
        words = [f"w{chain}x{i}" for i in range(8)]
        for _ in range(rng.randrange(1, 15)):
            words[rng.randrange(8)] = rng.choice("abcdefgh")
            texts.append(" ".join(words))
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "of long, text string")
    crowded = lines.selectExpr("7L AS key", f"{-(-len(texts) // 10)}L AS parts", "of AS line")
    links = fuzzy_lines.links_within(crowded.select(
        "key", fuzzy_lines.dealt("parts").alias("part"), "line", F.col("line").alias("known")), lines)
    links = links.union(fuzzy_lines.links_between_parts(crowded, lines, links))
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if fuzzy_lines.alike(texts[i].split(), texts[j].split()):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert [got.get(i, i) for i in range(len(texts))] == group


def test_lines_that_share_a_rare_word_are_linked_as_by_comparing_all(monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "FEW", 5)
    rng = random.Random(9)
    # Made-up lines: changed copies of ten, some words put in or taken out, all with common words among them.
    bases = [[rng.choice(["the", "of", "and", f"w{base}x{i}"]) for i in range(20)] for base in range(10)]
    texts = []
    for _ in range(150):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = rng.choice([[], ["the"], [rng.choice("abcdefgh")]])
        texts.append(" ".join(words))
    texts = sorted(set(texts))
    rows = pa.record_batch([pa.array([7] * len(texts)), pa.array(range(len(texts))), pa.array(range(len(texts))), pa.array(texts)],
                           ["group", "line", "known", "text"])

    def components(links):
        group = list(range(len(texts)))
        for i, j in links:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
        return group

    found = [link for batch in fuzzy_lines.compared(iter([rows]))
             for link in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
    assert components(found) == components(
        (i, j) for i, j in itertools.combinations(range(len(texts)), 2)
        if fuzzy_lines.edit_distance(texts[i].split(), texts[j].split()) <= 0.2 * max(len(t.split()) for t in (texts[i], texts[j])) + 1e-9)


def test_keys_of_thousands_of_lines_are_compared_whole(spark):
    # Made-up fingerprints that agree on one block.
    prints = spark.range(3000).selectExpr("id AS line", "0L AS outline", "0L AS outline_more", "array(7, CAST(id + 100 AS INT)) AS blocks")
    shared = fuzzy_lines.shared_keys(prints)
    assert shared.select("line").distinct().count() == 3000 and {r.parts for r in shared.select("parts").distinct().collect()} == {1}


def test_short_and_unspaced_lines_are_repeats_of_equal_ones(spark):
    lines = ["All rights reserved worldwide", "版权所有保留一切权利未经许可不得转载", "- yes"]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i in range(3)], "doc_id long, text string")
    assert by_id(fuzzy_lines.without_repeated_lines(docs), "text") == {0: ("\n".join(lines),), 1: ("- yes",), 2: ("- yes",)}


def test_fingerprints_by_counting_votes():
    rng = np.random.default_rng(5)
    sizes = np.array([5, 9, 70_000, 40, 2, 300])
    words = rng.integers(0, 1 << 63, sizes.sum()).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    lengths = rng.integers(2, 14, len(words))
    found = fuzzy_lines.line_blocks(words, lengths, starts, sizes)
    for line, (start, size) in enumerate(zip(starts, sizes, strict=True)):
        run = words[start:start + size]
        pairs = mixed(run[:-1] * MIXERS[1] + run[1:])
        size_of = lengths[start:start + size]
        rare = size_of[:-1] + size_of[1:] >= fuzzy_lines.RARE_BYTES
        for block in range(fuzzy_lines.BLOCKS):
            drawn = mixed(pairs + np.uint64(block))
            numbers = (drawn >> np.uint64(32)) // np.where(rare, 2 ** fuzzy_lines.RARER, 1).astype(np.uint64)
            weights = ((numbers + 1.0) / 2 ** 32) ** -3
            bits = [2 * weights[drawn >> np.uint64(bit) & np.uint64(1) == 1].sum() > weights.sum() for bit in range(32)]
            assert found[line, block] == sum(1 << i for i, bit in enumerate(bits) if bit)


def test_edit_distance_by_table():
    rng = random.Random(3)
    for _ in range(300):
        one, other = ([rng.choice("ab") for _ in range(rng.randrange(12))] for _ in range(2))
        row = list(range(len(other) + 1))
        for i, x in enumerate(one, 1):
            corner, row[0] = row[0], i
            for j, y in enumerate(other, 1):
                corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
        assert fuzzy_lines.edit_distance(one, other) == row[-1]
        assert fuzzy_lines.most_apart(np.array(one, dtype="U1"), np.array(other, dtype="U1")) >= row[-1]


def test_suffix_arrays_by_sorting():
    rng = random.Random(4)
    for _ in range(500):
        text = [rng.randrange(3) for _ in range(rng.randrange(50))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [1000, 5])
def test_repeated_passages_by_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rng = random.Random(5)
    # Made-up letters; shared parts are a little shorter, as long as and longer than the limit.
    shared = ["".join(rng.choices("abcdé", k=k)) for k in (390, 400, 401, 700)]
    texts = ["".join(rng.choices("abcdé", k=rng.randrange(90))) + rng.choice(shared)[rng.randrange(9):] + rng.choice("xyz")
             for _ in range(60)] + [None, "", "z" * 1000]
    rows = list(enumerate(texts))
    found: dict[bytes, int] = {}
    raw = [(t or "").encode() for t in texts]
    for text in raw:
        for i in range(len(text) - 399):
            found[text[i:i + 400]] = found.get(text[i:i + 400], 0) + 1
    got = by_id(repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")), "n_removed", "kept")
    for number, text in enumerate(raw):
        gone = {i + j for i in range(len(text) - 399) if found[text[i:i + 400]] > 1 for j in range(400)}
        assert got[number] == (len(gone), bytes(b for i, b in enumerate(text) if i not in gone))


def test_pseudonyms_keep_form_and_links(spark):
    # Made-up personal data.
    text = ("Call +1 (456) 555-2186, card 4111 1111 1111 1111 or 4111111111111111 from 10.20.30.40, born 1987-05-31, "
            "31.05.1987; not 4111111111111112, 300.1.1.1, 2001-02-30 or version 2.0; an.na@mail.example.com")
    rows = spark.createDataFrame([(1, text, 1), (2, text, 2), (3, None, 3), (4, "", 4)], "doc_id long, text string, found int")
    got = by_id(pseudonyms.with_pseudonyms(rows, "key"), "text")
    new = got[1][0]
    assert got[2] == (new,) and got[3] == (None,) and got[4] == ("",)
    shape = re.sub(r"\d", "9", new.split(";")[0])
    assert len(shape) >= len(text.split(";")[0]) - 8
    assert not any(old in new for old in ("555-2186", "4111 1111 1111 1111", "4111111111111111", "10.20.30.40", "1987-05-31", "an.na@"))
    assert all(kept in new for kept in ("4111111111111112", "300.1.1.1", "2001-02-30", "version 2.0", "@mail.example.com"))
    cards = re.search(r"card ([\d ]{19}) or (\d{16})", new)
    assert cards[1].replace(" ", "") == cards[2]
    digits = [int(d) for d in cards[2]]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_secrets_are_found_in_either_case(spark):
    # Made-up secrets.
    texts = ['TOKEN = "9233A8EC01FF42B7"', 'token = "9233a8ec01ff42b7"', "Api_Key: 00ffEE11dd22"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    upper, lower, mixed = (t for t, in by_id(pseudonyms.with_pseudonyms(rows, "key"), "text").values())
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{16}"', upper) and upper != texts[0] and upper.lower() == lower
    assert re.fullmatch("Api_Key: [0-9A-F]{12}", mixed) and mixed.lower() != texts[2].lower()


def test_digit_permutation_is_one_to_one(spark):
    digits = spark.range(1000).selectExpr("lpad(CAST(id AS string), 3, '0') AS d")
    assert digits.select(pseudonyms.permuted_digits(digits.d, "key", "test").alias("p")).distinct().count() == 1000


def test_clauses_know_negation_and_reported_speech():
    reader = toxicity.ClauseReader(["gru*"])
    counts = lambda text: dict(zip(toxicity.OUTCOMES, reader.outcomes(text)))
    # Made-up clauses.
    assert counts("You are an idiot.")["aimed"] == 1 and counts("What a grumbol!")["insult"] == 1
    assert counts("You are not an idiot.")["denied"] == 1 and counts("She said you are an idiot.")["quoted"] == 1
    assert counts("I will hurt you.")["threatened"] == 1 and sum(counts("You are kind. Idiotic? No.").values()) == 0


def test_toxicity_on_held_out_documents(spark):
    # Made-up texts; every third one holds an invented insult.
    rows = [(i, LONG + (" blarg you blargish" if i % 3 == 0 else "") + f" w{i}") for i in range(300)] + [(1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    got = by_id(toxicity.toxicity_scores(docs, labels), "held_out", "predicted")
    assert all(got[i] == (zlib.crc32(str(i).encode()) % 5 == 0, int(i % 3 == 0)) for i in range(300))
    assert got[1000][1] == 0


def test_packing_places_every_id_once(docs):
    path = vocabulary("word_bpe_49k.json")
    rows = packing.packed_documents(docs, path, capacity=256).collect()
    library = Tokenizer.from_file(path)
    lengths = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    assert sum(r["length"] for r in rows) == sum(lengths.values()) + lengths[3]
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0) and row["doc_tokens"] == lengths[row["doc_id"]]
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 256 and sorted(filled) == list(range(len(filled)))


def test_empty_tables(spark, docs, labels):
    none, unlabelled = docs.limit(0), labels.limit(0)
    words = vocabulary("word_bpe_49k.json")
    results = [token_counts.token_counts(none, words), quality.quality_verdicts(none, unlabelled),
               exact_copies.exact_copies(none), simhash.near_duplicates(none), fuzzy_lines.without_repeated_lines(none),
               repeated_passages.without_repeats(none), pseudonyms.with_pseudonyms(none, "key"),
               byte_bpe.round_trip_digests(none, vocabulary("byte_bpe_50k.tiktoken")),
               toxicity.toxicity_scores(none, unlabelled), packing.packed_documents(none, words)]
    assert [r.count() for r in results] == [0] * len(results)
    assert toxicity.toxicity_scores(docs, unlabelled).count() == len(TEXTS) + 1


def test_texts_are_measured_once_however_they_are_filtered(docs):
    measured = docs.select("doc_id", quality.measures(F.col("text")).alias("m")).select("doc_id", "m.*").where("n_words > 3")
    assert measured._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_tables_stored_on_the_way_are_deleted(spark):
    read = {}

    def build():
        read["table"] = storage.stored(spark.range(5), "on-the-way")
        return read["table"].where("id > 2")

    kept = storage.stored(spark.range(3), "kept")
    assert storage.stored_alone(spark, build, "result").count() == 2 and kept.count() == 3
    assert not os.path.exists(read["table"].inputFiles()[0].removeprefix("file:"))
    assert os.path.exists(kept.inputFiles()[0].removeprefix("file:"))


def test_marks_know_every_key_and_few_others(spark):
    hashes = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    marks = key_marks.key_marks(hashes.where("id % 20 = 0").select("hash"))
    found = {r.id for r in hashes.where(key_marks.may_be_key(marks, F.col("hash"))).collect()}
    assert found >= set(range(0, 20_000, 20)) and len(found) < 5000
    assert not key_marks.marked(key_marks.key_marks(hashes.where("id < 0").select("hash")), np.arange(99)).any()


def test_repeated_lines_leave_one_small_table_behind(spark, docs):
    work = work_root(spark).removeprefix("file:")
    before = set(os.listdir(work))
    assert fuzzy_lines.with_line_counts(docs).where("n_removed_lines > 0").count()
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(work)) - before] == ["removed-lines"]
