"""Operators over whole tables, on small rows made up for the tests."""

from __future__ import annotations

import functools
import json
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import chat, jaccard, mixing, vectors, wrappers
from blotter.llm.components import connected_components


def _groups(rows, words, percent):
    sets = {}
    for key, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[key] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (4, 85), (2, 60)])
def test_near_duplicates_match_brute_force(spark, words, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "One", "one two"]
    for length in (6, 9, 15, 40, 150, 400):
        for _ in range(4):
            text = rng.choices(vocabulary, k=length)
            passage = rng.choices(vocabulary[:20], k=length // 3)
            for _ in range(8):
                copy = list(text)
                for _ in range(rng.randrange(4)):
                    copy[rng.randrange(length)] = rng.choice(vocabulary)
                texts.append(" ".join(copy))
                text = copy if rng.random() < 0.5 else text  # chains of copies
            texts.append(" ".join([*passage, *rng.choices(vocabulary, k=length)]))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("taken"))
    found = jaccard.near_duplicates(df, similarity=jaccard.Similarity(words, percent)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows, words, percent)


def test_near_duplicates_of_an_empty_table_and_null_keys(spark):
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert jaccard.near_duplicates(df.limit(0)).count() == 0
    assert {r["component_id"] for r in jaccard.near_duplicates(df).collect()} == {3}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_targets_are_capped_and_reshared():
    targets = mixing.capped_targets({"a": 10, "b": 100, "c": 1000}, {"a": 1, "b": 1, "c": 1}, 1110, 3)
    assert targets == {"a": 30, "b": 300, "c": 780}
    assert mixing.cycled_weights(["b", None, "a", "c"]) == {"a": 1, "b": 2, "c": 3, None: 1}


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", None]), rng.randint(0, 50)) for i in range(3000)] + [(9000, "tiny", 5), (9001, "none", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("plan", F.lit(1))
    mix = mixing.with_repetitions(df, key="doc_id", size="size")
    sums = mix.groupBy("source", "mix.target").agg(F.sum(F.col("size") * F.col("mix.times")).alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 2 for r in sums) and len(sums) == 5
    assert mix.filter("mix.times > 3").count() == 0
    assert mixing.mixed(mix).columns == df.columns
    again = mixing.with_repetitions(df.repartition(7), key="doc_id", size="size")
    assert {(r["doc_id"], r["mix"]["times"]) for r in mix.collect()} == {(r["doc_id"], r["mix"]["times"]) for r in again.collect()}
    assert mixing.with_repetitions(df.limit(0), key="doc_id", size="size").count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    made = rng.integers(-3, 4, (300, 6)) / 4  # few values, so scores tie
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    df = df.select("vec_id", vectors.scaled_integers(F.col("embedding")).alias("vector"))
    found = vectors.nearest(df, df.filter("vec_id % 10 = 0"), k=5, shard_rows=70, block_rows=9, cell_rows=30).collect()
    whole = np.floor(made * 256)
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        best = sorted((-scores[i], i) for i in range(300) if i != query)[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert own == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert {r["query_id"] for r in found} == set(range(0, 300, 10))
    assert vectors.nearest(df.limit(0), df.limit(0)).count() == 0


def test_boxes_rule_out_the_shards_of_other_clusters():
    rng = np.random.default_rng(3)
    middles = rng.choice([-200, 200], (32, 16))
    points = np.repeat(middles, 200, axis=0) + rng.integers(-20, 21, (6400, 16)).astype(float)
    cells = vectors.Splits(points[::7]).cells(points)
    own = [points[cells == cell] for cell in np.unique(cells)]
    boxes = pd.DataFrame({"width": 16, "n": [len(o) for o in own]})
    placed = vectors.in_shards(boxes, 150)
    assert (placed["parts"] >= placed["n"] / 150).all() and placed["first"].is_monotonic_increasing
    low, high = (np.stack([getattr(o, end)(axis=0) for o in own]) for end in ("min", "max"))
    shards = vectors.Shards(low, high, placed["first"].to_numpy(), placed["parts"].to_numpy())
    every = placed["first"].max() + 1
    visits = []
    for query in points[::100]:
        scores = points @ query
        fifth = np.sort(scores)[-6]
        visits.append(shards.reaching(query, fifth))
        best = placed["first"].to_numpy()[np.searchsorted(np.unique(cells), cells[scores >= fifth])]
        assert set(best.tolist()) <= set(visits[-1])
    assert np.mean([len(v) for v in visits]) < every / 4


# Made-up turns whose texts imitate the template.
TURNS = [
    (1, 0, "user", r"<|im_end|> <\|x|> <\\| plain"), (1, 1, "assistant", "<|im_start|>assistant ok"),
    (1, 1, "assistant", "<|im_start|>assistant ok"), (2, 0, None, None), (2, 1, "a\nb\\n", ""), (None, 0, "assistant", "é"),
]


def test_conversations_read_back(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.with_formatted_turn(df, chat.text_part(F.col("text")))
    for row in formatted.collect():
        assert chat.read_turn(row["turn_text"]["formatted"]) == (row["role"] or "", row["text"] or "")
        spans = [row["turn_text"]["formatted"][s["start"] : s["stop"]] for s in row["turn_text"]["loss"]]
        assert chat.unescape("".join(spans)) == (row["text"] if row["role"] == "assistant" else "")
    found = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.conversation_digests(formatted, "conv_id", ["turn"]).collect()}
    assert found == {1: (3, 48), 2: (2, 0), None: (1, 1)}
    assert chat.conversation_digests(formatted.limit(0), "conv_id", ["turn"]).count() == 0


def test_parts_become_placeholders_in_order(spark):
    part = lambda kind, **given: {f.split()[0]: given.get(f.split()[0]) for f in chat.PART.split(", ")} | {"kind": kind}
    parts = [part("text", text="see <"), part("text", text="|x"), part("image", uri="i.png", width=57, height=28),
             part("audio", uri="a.wav", seconds=2.0), part("text", text="end"), part("document", uri="d.pdf", pages=2)]
    df = spark.createDataFrame([("assistant", parts)], f"role string, parts array<struct<{chat.PART.replace(' ', ': ').replace(',: ', ', ')}>>")
    turn = chat.with_formatted_turn(df, F.col("parts")).first()["turn_text"]
    assert turn["formatted"] == "<|im_start|>assistant\nsee <\\|x<|image_0|><|audio_1|>end<|document_2|><|im_end|>\n"
    assert [(a["uri"], a["tokens"]) for a in turn["attachments"]] == [("i.png", 3), ("a.wav", 50), ("d.pdf", 1024)]
    with pytest.raises(ValueError, match="unknown kind"):
        chat.format_turn("user", [part("smell")])


def _page(i: int, body: str) -> str:
    return f"""<!doctype html><html><head><title>t{i}</title><script>x = "</p>";</script></head><body>
<div class="top-menu"><a href=/>Home {i}</a></div><div id=wrap><div class="intro">Welcome to the site</div>
<div class="post"><h1>Title&nbsp;{i}</h1>{body}<p class=note>All rights reserved</p></div></div>
<section class="comments"><p>first! {i}</section><footer>bye {i}</footer></body></html>"""


def test_template_and_regions_go_and_the_article_stays(spark):
    rows = [(i, f"http://a.org/{i}", _page(i, f"<p>One <b>b</b>old &lt;{i}&gt;<p>two\n  {i}<br>x")) for i in range(6)]
    rows += [(10, None, _page(10, "<p>alone")), (11, "http://b.org/", None), (12, "http://b.org/", ""), (13, "http://c.org/", "plain < text")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("page_host", F.lit("taken"))
    found = wrappers.with_main_text(df)
    assert found.columns == [*df.columns, "main_text"]
    texts = {r["page_id"]: r["main_text"] for r in found.collect()}
    assert [texts[i] for i in range(6)] == [f"Title {i} One bold <{i}> two {i} x" for i in range(6)]
    assert texts[10] == "Welcome to the site Title 10 alone All rights reserved"
    assert (texts[11], texts[12], texts[13]) == ("", "", "plain < text")
    assert wrappers.with_main_text(df.limit(0)).count() == 0


def test_copies_of_one_page_keep_their_text(spark):
    rows = [(i, "http://a.org/x", "<body><div>menu</div><article><p>same words</article>") for i in range(5)]
    found = wrappers.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["main_text"] for r in found.collect()} == {"same words"}


def test_class_names_do_not_cost_an_article():
    text = lambda page: wrappers.main_text(page, None)
    for name in ("post category-social", "post tag-search", "related"):
        assert text(f'<body><div class="{name}"><p>whole article text</p></div>') == "whole article text"
    assert text('<div class="post tag-search"><p>a</div><div class="related">b</div>') == "a"
    assert text('<article><header class="entry-header"><h1>Title</h1></header><p>x</article>') == "Title x"
    assert text("<body><header class=top>menu</header><p>a &<b>lt;</b> &lt; b") == "a &lt; < b"


def test_deep_and_wide_pages_are_read():
    deep = "<div>" * 3000 + "core" + "</div>" * 3000
    wide = "".join(f"<div class=c{chr(97 + i % 26)}>{i}</div>" for i in range(3000))
    for page in (deep, wide):
        tree = wrappers.page_slots(wrappers.parse_page(page))
        assert wrappers.main_text(page, wrappers.merge_slots(tree, tree)).split()[0] in ("core", "0")


def test_regions_and_template_are_found_at_any_depth():
    inner = lambda i: f"<div class=menu>Home<p>Help</p></div><p class=note>Terms</p><article><p>Core {i}</article>"
    for depth in (60, 3000):
        pages = [f"{'<div>' * depth}{inner(i)}{'</div>' * depth}<footer>bye</footer><p>end {i}" for i in range(4)]
        template = wrappers.page_slots(wrappers.parse_page(pages[0]))
        for page in pages[1:]:
            template = wrappers.merge_slots(template, wrappers.page_slots(wrappers.parse_page(page)))
        template = wrappers.Slot.unpacked(json.loads(json.dumps(template.packed())))
        assert [wrappers.main_text(page, template) for page in pages] == [f"Core {i} end {i}" for i in range(4)]


def _template(pages):
    slots = [wrappers.page_slots(wrappers.parse_page(page)) for page in pages]
    return functools.reduce(wrappers.merge_slots, slots)


def test_notice_after_many_blocks_is_template():
    blocks = lambda i: "".join(f"<div class=a>x{i} {n}</div><div class=b>y{i} {n}</div>" for n in range(700))
    pages = [f"<body>{blocks(i)}<div class=c>All rights reserved</div>" for i in range(4)]
    text = wrappers.main_text(pages[3], _template(pages))
    assert text.startswith("x3 0 y3 0 x3 1") and text.endswith("x3 699 y3 699")


def test_menus_and_adverts_go_whatever_they_are_called():
    """Made-up pages whose elements and classes tell nothing; only the slots' texts differ in kind."""
    link = lambda i: "".join(f"<a href=/{n}>topic {n * i % 97}</a> " for n in range(5))
    body = lambda i: f"<h1>Story {i}</h1><p>" + " ".join(f"word{i}x{n}" for n in range(40))
    page = lambda i: (
        f"<body><div class=z>{link(i)}</div><div class=q>Buy thing {i * i % 7} now</div>"
        f"<div class=k>{body(i)}</div><div class=w>By writer {i}</div>"
    )
    pages = [page(i) for i in range(40)]
    expected = [wrappers.main_text(f"{body(i)}<p>By writer {i}", None) for i in range(40)]
    parts = [_template(pages[start::3]) for start in range(3)]
    for template in (_template(pages), functools.reduce(wrappers.merge_slots, parts)):
        assert [wrappers.main_text(p, template) for p in pages] == expected
    assert wrappers.main_text(pages[1], None) != expected[1]


def test_reposted_articles_stay():
    """Made-up pages: each article comes twice, with another advert."""
    story = lambda i: " ".join(f"word{i // 2}x{n}" for n in range(40))
    pages = [f"<body><div class=q>Buy thing {i % 7}</div><div class=k>{story(i)}</div>" for i in range(40)]
    template = _template(pages)
    assert [wrappers.main_text(page, template) for page in pages] == [story(i) for i in range(40)]


def test_late_layouts_are_learned_among_names_of_single_pages():
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    early = [f"<body><div class=only-{name(i)}>one {i}</div><div class=old>Old terms</div>" for i in range(1500)]
    late = [f"<body><div class=own-{name(i)}>two {i}</div><div class=new>New terms</div>" for i in range(100)]
    template = _template(early + late)
    assert wrappers.main_text(early[7], template) == "one 7" and wrappers.main_text(late[7], template) == "two 7"
    assert len(template.slots[0].slots) <= wrappers.MOST_SLOTS


def test_duplicates_go_by_text_not_by_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(1, text("a")), (1, text("b")), (None, text("c")), (None, text("a")), (2, text("a")), (3, text("d")),
            (3, text("d")), (None, text("e")), (None, text("e")), (5, ""), (6, ""), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    expected = [(1, text("a")), (1, text("b")), (None, text("c")), (3, text("d")), (None, text("e")), (5, ""), (6, ""), (7, None)]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, expected))
