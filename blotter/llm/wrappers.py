"""Main text of web pages by wrapper induction.

Pages of one host are filled into the same template.  Aligning their element trees by
simple tree matching shows which slots hold the same text on almost every page (the
template) and which vary (the content).  The aligned tree of many pages is again such a
tree, so tasks align their own pages first and the trees of a host are merged later.

Varying slots outside the article elements are judged by what they hold on all pages of
the host.  One whose text is mostly links is a menu, and one that shows the same few texts
on different pages holds adverts or notices, whatever its element or class is called.

A page's text is what stands in its other slots, without the regions that hold no
article by their element or class: menus, headers, footers, sidebars, adverts, notices,
forms and comments.  Where no slot varies, as on a host with one page, only those
regions go.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import unused_name, written
from blotter.llm.urls import url_host

# Elements inside a line of text; all others break it.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
# Blocks of running text; others are containers.
TEXT_BLOCKS = frozenset(
    "address blockquote br center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p "
    "pre summary table tbody td tfoot th thead tr ul".split()
)
# Elements that end when the next of their kind, or of a kind after it, begins.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
ENDS_PARAGRAPH = (TEXT_BLOCKS - {"br", "td", "th", "tr", "tbody", "thead", "tfoot"}) | frozenset(
    "article aside div fieldset footer form header main nav section".split()
)
SCOPES = frozenset("html body div article section main aside table ul ol dl blockquote td th".split())
# Elements and class words of regions that are not part of an article.
OUTSIDE = frozenset(
    "head nav footer aside form button select dialog menu script style noscript template iframe "
    "textarea title object svg canvas audio video".split()
)
OUTSIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|menu|nav\w*|breadcrumbs?|"
    r"header|masthead|footer|cookies?|consent|gdpr|notice|notification|alert|popup|modal|overlay|"
    r"newsletter|subscribe|subscription|signup|login|search|social|share|sharing|related|recommended|"
    r"comments?|commentlist|replies|disqus|respond|widget|toolbar|pagination|pager|skip)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Classes that tell what a post is about, not what the element is for.
SUBJECT = re.compile(r"(?:^|(?<=\s))(?:category|tag|type|format)-\S*", re.IGNORECASE)
OUTSIDE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar "
    "toolbar".split()
)
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)

# Beyond so many slots in one place, a template forgets those that few pages fill.
MOST_SLOTS = 1000
FEW_PAGES = 0.05
TEMPLATE_SHARE = 0.8
TEMPLATE_PAGES = 3
# A slot with this share of its text in links is a menu.
MENU_SHARE = 0.6
# How many of a slot's texts are watched for coming again, on how many pages at least.
WATCHED_TEXTS = 32
WATCHED_PAGES = 8
REPEATED_SHARE = 0.33
ARTICLE = ("article", "main")


@dataclass
class Element:
    """An element of a page; ``key`` is its tag with its class words.

    ``outside`` elements hold no article; ``named`` ones are so only by their class.
    """

    tag: str
    key: str = ""
    outside: bool = False
    named: bool = False
    children: list[Element | str] = field(default_factory=list)


def digest(text: str) -> int:
    """48-bit name of a text, the same in every task."""
    return int.from_bytes(blake2b(text.encode(), digest_size=6).digest())


def _element(tag: str, attributes: str, in_article: bool) -> Element:
    element = Element(tag, tag)
    element.outside = tag in OUTSIDE or (tag == "header" and not in_article)
    if attributes and not attributes.isspace():
        found = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)}
        names = f"{found.get('class', '')} {found.get('id', '')}".strip()
        if tag not in ("html", "body", *ARTICLE):
            element.outside |= (
                found.get("role", "").lower() in OUTSIDE_ROLES
                or "hidden" in found
                or found.get("aria-hidden", "").lower() == "true"
            )
            # The header of an article holds its title, whatever its class.
            if not element.outside and tag != "header" and OUTSIDE_WORDS.search(SUBJECT.sub("", names)):
                element.outside = element.named = True
        if names:
            element.key = f"{tag}.{re.sub(r'[0-9]+', '0', names)}"
    return element


def parse_page(page: str) -> Element:
    """Element tree of a page; broken markup is read as far as it goes."""
    root = Element("#page", "#page")
    stack = [root]
    opened: Counter[str] = Counter()
    at = 0

    def close(depth: int) -> None:
        opened.subtract(element.tag for element in stack[depth:])
        del stack[depth:]

    while match := TAG.search(page, at):
        if match.start() > at:
            stack[-1].children.append(page[at : match.start()])
        at = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if stack[depth].tag in SCOPES and (tag in INLINE or tag == "p"):
                    break
            continue
        ends = {"p"} if tag in ENDS_PARAGRAPH else CLOSES.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1) if any(opened[e] for e in ends) else ():
            if stack[depth].tag in ends:
                close(depth)
                break
            if stack[depth].tag in SCOPES:
                break
        element = _element(tag, attributes, opened["article"] + opened["main"] > 0)
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in EMPTY and not attributes.endswith("/"):
            stack.append(element)
            opened[tag] += 1
    stack[-1].children.append(page[at:])
    return root


def element_text(nodes: list[Element | str]) -> str:
    """Text of nodes in page order: references decoded, white space and block ends one space."""
    pieces: list[str] = []
    rest = nodes[::-1]
    while rest:
        node = rest.pop()
        if isinstance(node, str):
            pieces.append(html.unescape(node))
        elif not node.outside:
            around = [] if node.tag in INLINE else [" "]
            pieces += around
            rest += around + node.children[::-1]
    return " ".join("".join(pieces).split())


def linked_letters(nodes: list[Element | str]) -> int:
    """Letters of the text that stands in links."""
    total = 0
    rest = [node for node in nodes if isinstance(node, Element)]
    while rest:
        element = rest.pop()
        if element.tag == "a":
            total += len(element_text(element.children))
        elif not element.outside:
            rest += [child for child in element.children if isinstance(child, Element)]
    return total


@dataclass
class Slot:
    """A place in a template: how many pages fill it, and the text that most of them share.

    ``votes`` counts pages with the text ``common`` less pages with another one, so that
    votes of parts of the pages can be added.  ``missed`` counts the pages of the slot around
    it that came before its first one.  ``letters`` and ``linked`` are the length of its text
    on all pages and of the links in it.  ``texts`` maps the smallest digests of its texts to
    the page that has the text, or to 0 if different pages have it.  Only page trees have ``nodes``, the places
    of the slot's content among the children of ``parent``.  ``shape`` stands for the keys
    of the slot and all below it, ``size`` for their number and ``held`` for their letters.
    """

    key: str
    pages: int = 1
    common: int = 0
    votes: int = 0
    missed: int = 0
    letters: int = 0
    linked: int = 0
    texts: dict[int, int] = field(default_factory=dict)
    slots: list[Slot] = field(default_factory=list)
    parent: Element | None = None
    nodes: list[int] = field(default_factory=list)
    shape: int = 0
    size: int = 1
    held: int = 0

    def measure(self) -> None:
        """Set shape, size and held letters from those of the slots inside."""
        self.shape = hash((self.key, *[s.shape for s in self.slots]))
        self.size = 1 + sum(s.size for s in self.slots)
        self.held = self.letters + sum(s.held for s in self.slots)

    def constant(self) -> bool:
        """True when almost all of enough pages share one text here."""
        return self.pages >= TEMPLATE_PAGES and self.votes >= TEMPLATE_SHARE * self.pages

    def furniture(self, whole: Slot) -> bool:
        """True for a menu, and where many texts come again on different pages.

        A slot with half of all text in the ``whole`` template is never one.
        """
        if self.pages < TEMPLATE_PAGES or not self.letters or 2 * self.letters >= whole.held:
            return False
        again = sum(page == 0 for page in self.texts.values())
        repeats = self.pages >= WATCHED_PAGES and again >= REPEATED_SHARE * len(self.texts)
        return repeats or self.linked >= MENU_SHARE * self.letters

    def packed(self) -> list[list]:
        """One row for each slot, from the outside in, with the number of slots in it."""
        rows, rest = [], [self]
        while rest:
            slot = rest.pop()
            counts = [slot.pages, slot.common, slot.votes, slot.missed, slot.letters, slot.linked]
            rows.append([slot.key, *counts, list(slot.texts.items()), len(slot.slots)])
            rest += slot.slots[::-1]
        return rows

    @staticmethod
    def unpacked(rows: list[list]) -> Slot:
        made: list[Slot] = []
        for *values, texts, inside in reversed(rows):
            slot = Slot(*values, dict(texts), [made.pop() for _ in range(inside)])
            slot.measure()
            made.append(slot)
        return made[0]


def _leaf(key: str, parent: Element, nodes: list[int]) -> Slot | None:
    held = [parent.children[i] for i in nodes]
    text = element_text(held)
    if not text:
        return None
    counts = {"votes": 1, "letters": len(text), "linked": linked_letters(held)}
    return Slot(key, common=digest(text), **counts, parent=parent, nodes=nodes)


def page_slots(page: Element) -> Slot:
    """Slot tree of a page: containers, blocks with a class, and runs of plain text blocks.

    Neighbours of one kind are one slot, so a template doesn't grow with the number of
    paragraphs.
    """
    whole = Slot(page.key)
    found = [(page, whole)]
    for element, slot in found:
        groups: list[tuple[str, list[int]]] = []
        for place, node in enumerate(element.children):
            if isinstance(node, str):
                key = "#text"
            elif node.outside:
                continue
            elif node.tag in INLINE or (node.tag in TEXT_BLOCKS and node.key == node.tag):
                key = "#text"
            else:
                key = node.key
            if groups and groups[-1][0] == key:
                groups[-1][1].append(place)
            else:
                groups.append((key, [place]))
        for key, nodes in groups:
            single = element.children[nodes[0]]
            if len(nodes) == 1 and isinstance(single, Element) and single.tag not in TEXT_BLOCKS | INLINE:
                slot.slots.append(Slot(single.key))
                found.append((single, slot.slots[-1]))
            elif leaf := _leaf(key, element, nodes):
                leaf.measure()
                slot.slots.append(leaf)
    for _, slot in reversed(found):
        slot.measure()
    leaves = [leaf for _, slot in found for leaf in slot.slots if leaf.nodes]
    name = digest(" ".join(str(leaf.common) for leaf in leaves))
    for leaf in leaves:
        leaf.texts = {leaf.common: name}
    return whole


Scores = dict[tuple[int, int], int]


def equal_ends(left: list[Slot], right: list[Slot]) -> tuple[int, int]:
    """How many slots at the start, and then at the end, have equal shapes.

    No other pairing of them matches more.
    """
    least = min(len(left), len(right))
    front = next((i for i in range(least) if left[i].shape != right[i].shape), least)
    least -= front
    return front, next((i for i in range(least) if left[-1 - i].shape != right[-1 - i].shape), least)


def align(left: list[Slot], right: list[Slot], scores: Scores) -> tuple[int, list[tuple[int, int]]]:
    """The most slots that two lists share in order, all inside counted, and the pairs."""
    front, back = equal_ends(left, right)
    ends = [(i, i) for i in range(front)], [(len(left) - i, len(right) - i) for i in range(back, 0, -1)]
    total = sum(left[i].size for part in ends for i, _ in part)
    places: dict[str, dict[int, list[int]]] = {}
    for slot in left[front : len(left) - back]:
        places[slot.key] = {}
    columns = [j for j in range(front, len(right) - back) if right[j].key in places]
    for place, j in enumerate(columns):
        places[right[j].key].setdefault(right[j].shape, []).append(place)
    rows = [i for i in range(front, len(left) - back) if places[left[i].key]]
    best = np.zeros(len(columns) + 1, np.int64)
    # One bit a cell: the best without this row, or without this column, is as good.
    without_row, without_column = [], []
    for i in rows:
        own = np.zeros(len(columns), np.int64)
        for shape, at in places[left[i].key].items():
            own[at] = left[i].size if shape == left[i].shape else scores[left[i].shape, shape]
        now = np.maximum.accumulate(np.append(0, np.maximum(best[1:], best[:-1] + own)))
        without_row.append(np.packbits(now[1:] == best[1:]))
        without_column.append(np.packbits(now[1:] == now[:-1]))
        best = now
    pairs = []
    i, j = len(rows) - 1, len(columns) - 1
    while i >= 0 and j >= 0:
        bit = 128 >> (j & 7)
        if without_row[i][j >> 3] & bit:
            i -= 1
        elif without_column[i][j >> 3] & bit:
            j -= 1
        else:
            pairs.append((rows[i], columns[j]))
            i, j = i - 1, j - 1
    return total + int(best[-1]), [*ends[0], *pairs[::-1], *ends[1]]


def match_slots(left: Slot, right: Slot) -> Scores:
    """Simple tree matching: the most slots that two trees share in order.

    There is a score for each pair of shapes that ``align`` asks for below these two.
    """
    scores: Scores = {}
    rest = [(left, right)]
    while rest:
        a, b = rest[-1]
        if (a.shape, b.shape) in scores:
            rest.pop()
            continue
        front, back = equal_ends(a.slots, b.slots)
        inside: dict[str, dict[int, Slot]] = {}
        for slot in b.slots[front : len(b.slots) - back]:
            inside.setdefault(slot.key, {})[slot.shape] = slot
        own = {slot.shape: slot for slot in a.slots[front : len(a.slots) - back]}
        missing = [
            (x, y)
            for x in own.values()
            for y in inside.get(x.key, {}).values()
            if x.shape != y.shape and (x.shape, y.shape) not in scores
        ]
        if missing:
            rest += missing
        else:
            scores[a.shape, b.shape] = 1 + align(a.slots, b.slots, scores)[0]
            rest.pop()
    return scores


def well_filled(slots: list[Slot], pages: int) -> list[Slot]:
    """The slots without those that the smallest share of pages fill, if there are too many.

    The share counts from a slot's first page on, so late layouts have the same chance as
    early ones.  Slots that more than ``FEW_PAGES`` of the pages fill always stay.
    """
    if len(slots) <= MOST_SLOTS:
        return slots
    shares = [slot.pages / (pages - slot.missed) for slot in slots]
    least = min(FEW_PAGES, sorted(shares)[-MOST_SLOTS * 3 // 4])
    return [slot for slot, share in zip(slots, shares) if share >= least]


def merge_texts(left: dict[int, int], right: dict[int, int]) -> dict[int, int]:
    """The smallest digests of both, whatever the order in which pages are merged."""
    both = left | right
    for text in left.keys() & right.keys():
        both[text] = left[text] if left[text] == right[text] else 0
    return {text: both[text] for text in sorted(both)[:WATCHED_TEXTS]}


def merge_slots(left: Slot, right: Slot) -> Slot:
    """One tree for the pages of both; slots that only one has are kept in their place."""
    scores = match_slots(left, right)
    whole = Slot(left.key)
    found = [(left, right, whole)]
    for one, other, merged in found:
        merged.pages = one.pages + other.pages
        merged.letters, merged.linked = one.letters + other.letters, one.linked + other.linked
        merged.texts = merge_texts(one.texts, other.texts)
        if one.common == other.common:
            merged.common, merged.votes = one.common, one.votes + other.votes
        else:
            strong, weak = (one, other) if one.votes >= other.votes else (other, one)
            merged.common, merged.votes = strong.common, strong.votes - weak.votes
        i = j = 0
        for a, b in [*align(one.slots, other.slots, scores)[1], (len(one.slots), len(other.slots))]:
            merged.slots += one.slots[i:a]
            merged.slots += [replace(slot, missed=slot.missed + one.pages) for slot in other.slots[j:b]]
            if a < len(one.slots):
                merged.slots.append(Slot(one.slots[a].key, missed=one.slots[a].missed))
                found.append((one.slots[a], other.slots[b], merged.slots[-1]))
            i, j = a + 1, b + 1
    for *_, merged in reversed(found):
        merged.slots = well_filled(merged.slots, merged.pages)
        merged.measure()
    return whole


def drop_template(page: Slot, template: Slot) -> None:
    """Empty the page's slots that hold the template's own text, menus or repeated texts.

    Inside an article only the template's own text goes.  An article that is constant as a
    whole stays: its page has copies on the host.
    """
    scores = match_slots(page, template)
    found = [(page, template, False)]
    for own, shared, inside in found:
        pairs = [(own.slots[i], shared.slots[j]) for i, j in align(own.slots, shared.slots, scores)[1]]
        article = own.key.split(".")[0] in ARTICLE
        inside |= article
        dropped = [
            a
            for a, b in pairs
            if a.nodes and ((b.constant() and a.common == b.common) or (not inside and b.furniture(template)))
        ]
        if not article or len(dropped) < len(own.slots):
            for slot in dropped:
                for place in slot.nodes:
                    slot.parent.children[place] = ""
        found += [(a, b, inside) for a, b in pairs]


def admit_named(root: Element) -> None:
    """Count regions that are outside by their class alone as part of the article."""
    rest = [root]
    while rest:
        element = rest.pop()
        element.outside &= not element.named
        rest += [child for child in element.children if isinstance(child, Element)]


def main_text(page: str | None, template: Slot | None) -> str:
    """Article text of a page; null or no markup text gives an empty string.

    Where class names would leave no text at all, they don't count.
    """
    root = parse_page(page or "")
    whole = element_text(root.children)
    if not whole:
        admit_named(root)
        whole = element_text(root.children)
    if template is None or not whole:
        return whole
    drop_template(page_slots(root), template)
    return element_text(root.children) or whole


def induce_templates(pages: DataFrame, host: str = "host", markup: str = "html") -> DataFrame:
    """(host, template): the aligned tree of all pages of each host, as JSON.

    Tasks first align their own pages, then the trees of a host are merged in two steps,
    so a host with a third of all pages sends one small tree per task.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, Slot] = {}

        def found() -> pd.DataFrame:
            rows = [(h, json.dumps(slot.packed())) for h, slot in known.items()]
            known.clear()
            return pd.DataFrame(rows, columns=["host", "template"])

        for batch in batches:
            for name, page in zip(batch["host"], batch["html"]):
                tree = page_slots(parse_page(page))
                known[name] = merge_slots(known[name], tree) if name in known else tree
                if len(known) >= 2000:
                    yield found()
        yield found()

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        trees = [Slot.unpacked(json.loads(t)) for t in sorted(parts["template"])]
        whole = trees[0]
        for tree in trees[1:]:
            whole = merge_slots(whole, tree)
        return pd.DataFrame({"host": parts["host"].iloc[:1], "template": [json.dumps(whole.packed())]})

    rows = pages.select(F.col(host).alias("host"), F.col(markup).alias("html")).dropna()
    schema = "host string, template string"
    parts = rows.mapInPandas(align, schema)
    few = parts.groupBy("host", F.pmod(F.xxhash64("template"), F.lit(64))).applyInPandas(merge, schema)
    return few.groupBy("host").applyInPandas(merge, schema)


def with_main_text(
    df: DataFrame, url: str = "url", markup: str = "html", into: str = "main_text"
) -> DataFrame:
    """Append string ``into``: the article text of every page.

    A null or empty page gives an empty text.  Pages without a host share no template.
    The templates, one small tree per host, are written and joined by host; Spark
    broadcasts them if they are few.
    """
    host, template = unused_name(df, "page_host"), unused_name(df, "page_template")
    own = F.when(url_host(F.col(url)) != "", url_host(F.col(url)))
    pages = df.withColumn(host, own)
    templates = written(induce_templates(pages, host, markup), "page-templates")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str, Slot] = {}
        for markups, trees in batches:
            texts = []
            for page, packed in zip(markups, trees):
                if packed is not None and packed not in known:
                    if len(known) >= 2000:
                        known.clear()
                    known[packed] = Slot.unpacked(json.loads(packed))
                texts.append(main_text(page, known.get(packed)))
            yield pd.Series(texts, dtype=object)

    joined = pages.join(
        templates.select(F.col("host").alias(host), F.col("template").alias(template)), host, "left"
    )
    columns = [column for column in df.columns if column != into]
    return joined.withColumn(into, extract(F.col(markup), F.col(template))).select(*columns, into)
