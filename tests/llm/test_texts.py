"""Operators on single texts, on small rows made up for the tests."""

from __future__ import annotations

import base64
import os
import random
from pydoc_data.topics import topics

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from blotter.llm import bpe, compression, language, toxicity, urls

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
# Null, empty, white space only, no break, control characters, many scripts, repeats.
ODD_TEXTS = [None, "", " \t\n", "x" * 30000, "#" * 5000 + "\x00\x85\u2028", "Füße ½ 日本語 👩‍👩‍👧 it's 12345", "a b\n" * 3000, "same", "same"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "taken") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string")


def test_every_operator_takes_odd_and_empty_tables(spark, odd):
    model = language.SegmentationModel([("en", 5, 3), ("de", 7, 2)], RANKS)
    toxic = toxicity.ToxicityModel(np.empty(0, np.int64), np.empty(0), -2.0)
    for df in (odd, odd.limit(0)):
        df = compression.with_quality(df)  # replaces the column of that name
        df = language.with_language(df, model)
        df = toxicity.with_toxicity(df, toxic)
        df = bpe.with_decoded_bytes(bpe.with_token_ids(df, RANKS), RANKS)
        df = bpe.with_round_trip(df, RANKS)
        df = urls.with_url_verdict(df, [("block", "x.org/")], url="text")
        rows = df.orderBy("doc_id").collect()
    assert rows == []


def test_quality_counts(spark):
    text = "one two\n" * 2 + "# a|b\n\n" + " ".join(f"w{i}" for i in range(30))
    row = compression.with_quality(spark.createDataFrame([(text,)], "text string")).first()["quality"]
    assert (row["n_words"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (36, 2, 1, 0)
    assert row["word_chars"] == sum(map(len, text.split())) and row["kept"]


def test_repeated_words_match_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        words = [b"%d" % rng.randrange(3) for _ in range(rng.randrange(60))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert compression.repeated_words(words) == len(inside)


def test_bands_reject_repetitive_and_encoded_text(spark):
    rng = random.Random(2)
    syllables = "an ba co du el fi ga hu is jo ke lu mo na or pe qui ra so tu".split()
    prose = " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(900))
    slogan = " ".join(f"buy now {i % 7} times cheap" for i in range(300))
    encoded = " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(200))
    df = spark.createDataFrame([(prose,), (slogan,), (encoded,)], "text string")
    assert [r[0] for r in compression.with_quality(df).select("quality.kept").collect()] == [True, False, False]


def test_bands_keep_ordinary_prose_in_letters_of_one_and_two_bytes(spark):
    cyrillic = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувшжыз")
    prose = [t for t in topics.values() if len(t) > 1000]
    # Made up for the test: the same manual spelled in Cyrillic letters.
    for texts in (prose, [t.lower().translate(cyrillic) for t in prose]):
        df = compression.with_quality(spark.createDataFrame([(t,) for t in texts], "text string"))
        judged = df.filter("NOT quality.base_failed").select("quality.kept").collect()
        assert len(judged) > 30 and sum(r["kept"] for r in judged) >= 0.95 * len(judged)


def test_token_ids_equal_those_of_a_tokenizer_library(spark, odd):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
    rows = bpe.with_round_trip(bpe.with_decoded_bytes(bpe.with_token_ids(odd, RANKS), RANKS), RANKS).collect()
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == library.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
        assert (row["tokens"]["ids"], row["tokens"]["decoded"]) == (row["token_ids"], row["decoded"])


def test_merging_many_pieces_equals_merging_one():
    rng = random.Random(3)
    pieces = [bytes(rng.choice(b"theranditon \xc3\xa9") for _ in range(rng.randint(2, 16))) for _ in range(500)]
    table = bpe.PairTable(RANKS)
    for piece, ids in zip(pieces, bpe.merge_many(pieces, table, 16)):
        if piece not in RANKS:
            assert np.frombuffer(ids, np.int32).tolist() == bpe.merge_bytes(piece, RANKS)


def test_forward_sums_all_segmentations():
    ranks = {bytes([b]): b for b in range(256)} | {b" a": 256, b"ab": 257, b"bc": 258, b"abc": 259}
    model = language.SegmentationModel([("x", 257, 5), ("x", 97, 2), ("y", 259, 4)], ranks)

    def chance(data: bytes, column: int) -> float:
        cuts = range(1, len(data) + 1)
        return 1.0 if not data else sum(
            model.chance[ranks[data[:c]], column] * chance(data[c:], column) for c in cuts if data[:c] in ranks
        )

    for word in ("abc", "a", "cab"):
        expected = [np.log(chance(b" " + word.encode(), i)) for i in range(2)]
        assert np.allclose(model.words([word])[0], expected)
    assert np.isfinite(model.words(["abc" * 500])).all()


def test_languages_are_told_apart_on_held_out_text(spark):
    rng = random.Random(4)
    parts = {"aa": "the ing and tion ed er".split(), "bb": "sch ung der ich ein keit".split()}
    rows = [
        (lang, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), i % 2)
        for lang in parts for i in range(60)
    ]
    df = spark.createDataFrame([*rows, (None, "x", 0), ("aa", None, 0)], "lang string, text string, fold int")
    counts = language.count_pieces(df.filter("fold = 0"), RANKS).collect()
    found = language.with_language(df.dropna(), language.SegmentationModel(counts, RANKS))
    assert found.filter("fold = 1 AND lang != language.lang").count() == 0
    unknown = language.with_language(spark.createDataFrame([("12 !",), (None,)], "text string"), language.SegmentationModel([], RANKS))
    assert {tuple(r["language"]) for r in unknown.collect()} == {("und", 0.0)}


def test_toxic_words_are_found_in_held_out_text(spark):
    rng = random.Random(5)
    neutral = ["".join(rng.choices("an ba co du el fi ga hu".split(), k=3)) for _ in range(300)]
    bad = ["zorkish", "blarghed", "quuxer"]  # made-up insults
    rows = []
    for i in range(400):
        words = rng.choices(neutral, k=40)
        if i % 4 == 0:
            words[5:7] = rng.choices(bad, k=2)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(df.filter("doc_id % 5 != 0"), key="doc_id")
    held_out = toxicity.with_toxicity(df.filter("doc_id % 5 = 0 AND doc_id < 900"), model)
    assert held_out.filter("(toxicity >= 0.5) != (toxic = 1)").count() == 0
    nothing = toxicity.train_toxicity(df.limit(0), key="doc_id")
    assert toxicity.with_toxicity(df, nothing).filter("toxicity >= 0.5").count() == 0


def test_many_different_toxic_words_are_all_learned(spark):
    rng = random.Random(8)
    neutral = ["".join(rng.choices("an ba co du el fi ga hu".split(), k=3)) for _ in range(300)]
    # Made-up insults, too many for a short list of n-grams; each stands in five texts.
    bad = ["".join(rng.choices("jkmpqrtvwxyz", k=7)) for _ in range(300)]
    rows = [(i, " ".join([*rng.choices(neutral, k=20), bad[i % 300]]), 1) for i in range(1500)]
    rows += [(i, " ".join(rng.choices(neutral, k=21)), 0) for i in range(1500, 6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(df.filter("doc_id >= 300"), key="doc_id")
    held_out = toxicity.with_toxicity(df.filter("doc_id < 300"), model)
    assert held_out.filter("toxicity < 0.5").count() == 0


def test_labels_meet_their_texts_in_a_bounded_sample(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(3000)], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, i % 2) for i in range(2000)] + [(0, 1), (0, None), (2, None), (None, 1)],
        "doc_id long, toxic int",
    )
    found = {r["doc_id"]: r["toxic"] for r in toxicity.labelled_texts(texts, labels, "doc_id").collect()}
    assert found == {i: i % 2 for i in range(2000)} | {0: 1}
    few = toxicity.labelled_texts(texts, labels, "doc_id", rows=500)
    assert 400 < few.count() < 600
    assert few.exceptAll(toxicity.labelled_texts(texts, labels, "doc_id", rows=500)).count() == 0


def test_longest_rule_wins(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "same.com/a"), ("block", "same.com/a")]
    cases = {
        "http://www.Example.ORG/en/17?x": ("www.example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2#x": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://same.com/ab/c": ("same.com", "/ab/c", "same.com/a", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r["url"]: tuple(r["url_verdict"]) for r in urls.with_url_verdict(df, rules).collect()} == cases


def test_rank_tables_must_cover_all_bytes(spark, odd):
    with pytest.raises(ValueError, match="single bytes"):
        bpe.with_token_ids(odd, {b"a": 0})
    assert bpe.with_token_ids(odd, RANKS, into="quality").filter(F.size("quality") == 0).count() == 2
