"""Whole results and pipeline stages over small tables of documents made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from pydoc_data.topics import topics
from zlib import crc32

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import bpe, queries

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = {
    "en": "the house stands by river and people walk there with their children every evening after work".split(),
    "de": "das haus steht am fluss und leute gehen dort mit ihren kindern jeden abend nach der arbeit".split(),
}
FOUL = ("grobvex", "snarlish", "vilequat")  # made-up insults
ODD_TEXTS = [None, "", " \n", "12 34 !", "é" * 3000]


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return crc32(str(doc_id).encode()) % folds == fold


@pytest.fixture(scope="module")
def made():
    """(documents, true language, toxic or not); what held-out rows say of themselves is wrong."""
    rng = random.Random(11)
    rows, langs, toxic = [], {}, {}
    for i in range(600):
        langs[i], toxic[i] = rng.choice(["en", "de"]), int(rng.random() < 0.3)
        words = rng.choices(VOCABULARY[langs[i]], k=rng.randint(25, 60))
        for _ in range(3 * toxic[i]):
            words.insert(rng.randrange(len(words)), rng.choice(FOUL))
        stated = "wrong" if held_out(i, 3, 1) else langs[i]
        rows.append((i, " ".join(words), stated, rng.choice(["web", "news", "tiny", None]), 0))
    rows += [(1000 + i, text, None, "odd", None) for i, text in enumerate(ODD_TEXTS)]
    return rows, langs, toxic


@pytest.fixture(scope="module")
def folder(spark, made, tmp_path_factory):
    rows, _, toxic = made
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 1 - t if held_out(i, 5, 0) else t) for i, t in toxic.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_held_out_documents_teach_no_language(spark, made, folder):
    found = queries.document_languages(spark, folder)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(made[0])
    assert all(r["held_out"] == held_out(i, 3, 1) and 0 <= r["score"] <= 1 for i, r in rows.items())
    assert {i: rows[i]["lang_pred"] for i in made[1]} == made[1]
    assert [rows[1000 + i]["lang_pred"] for i in range(4)] == ["und"] * 4


def test_held_out_documents_teach_no_toxicity(spark, made, folder):
    found = queries.document_toxicity(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(made[0])
    assert all(r["held_out"] == held_out(i, 5, 0) and r["predicted"] == (r["score"] >= 0.5) for i, r in rows.items())
    assert {i: rows[i]["predicted"] for i in made[2]} == made[2]


def test_mix_follows_the_weights(spark, made, folder):
    found = queries.source_mix(spark, folder)
    assert found.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    source = {row[0]: row[3] for row in made[0]}
    text = {row[0]: row[1] for row in made[0]}
    for r in found.collect():
        name = source[r["doc_id"]]
        assert r["size"] == len((text[r["doc_id"]] or "").split()) and r["taken"] <= 3 * r["size"]
        sizes[name] += r["size"]
        taken[name] += r["taken"]
        targets[name] = r["target"]
    weights = {"news": 1, "odd": 2, "tiny": 3, "web": 1, None: 2}
    # Only the source of odd texts is too small for its share.
    left = sum(sizes.values()) - 3 * sizes["odd"]
    expected = {name: left * weight / 7 for name, weight in weights.items()} | {"odd": 3 * sizes["odd"]}
    assert all(abs(targets[name] - expected[name]) < 1e-6 * left for name in weights)
    assert all(abs(taken[name] - targets[name]) <= 60 for name in weights)


def test_token_digests_equal_those_of_a_tokenizer_library(spark, made, folder):
    ranks = bpe.read_ranks(queries.tokenizer_file(queries.RANK_FILE))
    library = tiktoken.Encoding("made", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.token_digests(spark, folder).collect()}
    for doc_id, text, *_ in made[0]:
        ids = library.encode_ordinary(text or "")
        digests = [sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), text or "")]
        assert found[doc_id] == (len(ids), *digests)


def test_addresses_match_every_rule_by_hand(spark, tmp_path):
    rng = random.Random(4)
    hosts = ["example.org", "a.example.org", "badexample.org", "x.com", "com", "Example.NET", "org"]
    paths = ["", "/", "/es", "/es/a", "/en/1", "/en/17/b", "/en/2", "/fr/x?/de/", "/de/#x", "/de/x"]
    pages = [(i, f"http://{rng.choice(hosts)}{rng.choice(paths)}") for i in range(200)] + [(900, None), (901, "org/es/")]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.url_verdicts(spark, str(tmp_path))
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    url = dict(pages)
    for page_id, host, path, rule, verdict in found.collect():
        rest = (url[page_id] or "").partition("://")[2].split("#")[0].split("?")[0]
        assert (host, path) == (rest.split("/")[0].lower(), rest[len(rest.split("/")[0]) :])
        fitting = [
            (len(text), text, side)
            for side, text in queries.URL_RULES
            if f".{host}".endswith("." + text.split("/")[0]) and path.startswith(text[text.index("/") :])
        ]
        assert (rule, verdict) == (max(fitting)[1:] if fitting else (None, "allow"))


@pytest.fixture(scope="module")
def prose(spark, made):
    """Real prose, made-up clean, toxic and odd texts, with columns named like those of the stages."""
    texts = [t for _, t in sorted(topics.items()) if 1000 < len(t) < 8000][:20]
    plain, foul = ([row[1] for row in made[0] if made[2].get(row[0]) == toxic][:5] for toxic in (0, 1))
    rows = list(enumerate([*texts, *texts[:2], *plain, *foul, *ODD_TEXTS])) + [(None, texts[3])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {name: F.lit(name) for name in ("lang", "source", "quality", "toxicity", "text_key", "size", "mix", "tokens")}
    )
    return df, texts, plain, foul


def test_stages_keep_clean_documents_and_their_columns(spark, prose, folder):
    df, texts, plain, foul = prose
    kept = corpus_pipeline.drop_poor_quality(spark, df, folder)
    assert kept.columns == df.columns
    assert not {r["text"] for r in kept.collect()} & set(ODD_TEXTS)
    assert {r["text"] for r in kept.collect()} >= set(texts)

    clean = corpus_pipeline.drop_toxic(spark, df, folder)
    assert clean.columns == df.columns
    found = [r["text"] for r in clean.collect()]
    assert not set(found) & set(foul) and set(found) >= set(plain)

    single = corpus_pipeline.drop_near_duplicates(spark, df, folder)
    assert single.columns == df.columns
    found = [r["text"] for r in single.collect()]
    assert sorted(t for t in found if t in texts) == sorted(texts)

    mix = corpus_pipeline.mix_sources(spark, df, folder)
    assert mix.columns == df.columns
    coded = corpus_pipeline.encode_texts(spark, df, folder)
    assert coded.count() == df.count() and coded.filter("NOT decodes").count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, prose, folder, stage):
    assert stage(spark, prose[0].limit(0), folder).count() == 0
