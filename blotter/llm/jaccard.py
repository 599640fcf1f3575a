"""Groups of near-equal texts: an exact Jaccard join of word n-gram sets, by set size.

Two texts link when their sets of word n-grams are similar enough.  Similar sets must
share some of their rarest n-grams, so only those are indexed:

* A small set lists all pairs of its few rarest n-grams.  Two small sets that are similar
  share such a pair, and unrelated ones hardly ever do.
* A large set would have too many pairs.  It lists single n-grams, and the lists of sets
  under each one are scanned.

The size that divides small from large is the one with the lowest cost over the sizes of
all sets.  Rarity comes from a count of all n-grams in a table of fixed size; it only
orders them, so an inexact count costs time, not links.

Equal sets are one set from the start.  In every list the sets are first compared with the
one that has the fewest rarer n-grams, the likely original of its copies.  Only pairs that
are still in different groups then remain to be compared, so a thousand copies of a text
never meet one another.  All comparisons use the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.storage import written

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
COUNT_BITS = 18
ID_BITS = 20
REMEMBERED = 200_000
ENTRIES_HELD = 200_000
MEMBERS_HELD = 2_000_000
# Cost of comparing a set with those under one n-gram, against listing one key.
SCAN_COST = 3.0


@dataclass(frozen=True)
class Similarity:
    """Word n-grams of ``words`` words; sets link at ``percent`` of their union or more."""

    words: int = 5
    percent: int = 80

    def least_overlap(self, size: int) -> int:
        """Members that a set of ``size`` shares with every set it links to."""
        return -(-self.percent * size // 100)

    def rarest(self, size: int, shared: int) -> int:
        """How many of a set's rarest members hold ``shared`` of those it has in common."""
        return size - self.least_overlap(size) + shared

    def can_differ(self, size: int) -> bool:
        """False when a set of ``size`` links to equal sets only."""
        return 100 * size // self.percent > size or self.least_overlap(size) < size


class Hashes(dict):
    """Hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Turns texts into sorted arrays of n-gram hashes; 64 bits stand for an n-gram."""

    def __init__(self, words: int):
        self.size = words
        self.hashes = Hashes()

    def shingles(self, text: str | None) -> np.ndarray:
        """Distinct n-grams; a text with fewer words has its whole sequence as one."""
        found = (text or "").encode().translate(LOWER).split()
        if not found:
            return np.empty(0, np.uint64)
        if len(self.hashes) > REMEMBERED:
            self.hashes.clear()
        codes = np.fromiter(map(self.hashes.__getitem__, found), np.uint64, len(found))
        size = min(self.size, len(codes))
        value = np.full(len(codes) - size + 1, size, np.uint64)
        for i in range(size):
            value = mixed(value, codes[i : i + len(value)])
        return np.unique(value)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    value = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    return (value ^ (value >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def set_digest(shingles: np.ndarray) -> int:
    """Signed 64-bit name of a set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def text_sets(texts: DataFrame, words: int) -> DataFrame:
    """(id, size, digest) of every text's set, and (bucket, size) with the n-grams counted."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingler.shingles(text)
                np.add.at(counts, (found & np.uint64(len(counts) - 1)).astype(np.int64), 1)
                rows.append((len(found), set_digest(found)))
            sizes, digests = zip(*rows) if rows else ((), ())
            yield pd.DataFrame({"id": batch["id"], "bucket": -1, "size": sizes, "digest": digests})
        buckets = np.flatnonzero(counts)
        yield pd.DataFrame({"id": None, "bucket": buckets, "size": counts[buckets], "digest": 0})

    # Keys travel as text, which keeps every digit beside a null.
    rows = texts.select(F.col("id").cast("string").alias("id"), "text")
    found = rows.mapInPandas(read, "id string, bucket int, size long, digest long")
    return found.withColumn("id", F.col("id").cast("long"))


def small_limit(sizes: dict[int, int], similarity: Similarity) -> int:
    """Largest size of a small set: the one at which listing and scanning cost least.

    Large sets also scan the small ones that are close enough in size to link.
    """
    ordered = sorted(s for s in sizes if similarity.can_differ(s))
    pairs = {s: sizes[s] * comb(similarity.rarest(s, 2), 2) for s in ordered}
    singles = {s: sizes[s] * similarity.rarest(s, 1) * SCAN_COST for s in ordered}
    scanned = list(np.cumsum([0, *[singles[s] for s in reversed(ordered)]]))[::-1]
    best, limit, listed, near = scanned[0], 0, 0.0, 0
    for s in ordered:
        listed += pairs[s]
        while near < len(ordered) and 100 * ordered[near] < similarity.percent * (s + 1):
            near += 1
        if listed + scanned[near] < best:
            best, limit = listed + scanned[near], s
    return limit


def index_keys(
    texts: DataFrame, similarity: Similarity, counts: np.ndarray, limit: int
) -> DataFrame:
    """(key, place, size, digest): the index entries of every set, equal sets once per task.

    Of the members that two sets share, at most size - place can follow this key in
    either, which rules out most pairs without comparing them.
    """
    shared = texts.sparkSession.sparkContext.broadcast(counts)
    columns = ["key", "place", "size", "digest"]

    def entries(found: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        size = len(found)
        rarity = shared.value[(found & np.uint64(len(counts) - 1)).astype(np.int64)]
        ordered = found[np.lexsort((found, rarity))[: similarity.rarest(size, 2)]]
        result = []
        if size <= limit:
            first, second = np.triu_indices(len(ordered), 1)
            result.append((mixed(ordered[first], ordered[second]), second - 1))
        if 100 * size >= similarity.percent * (limit + 1):
            single = ordered[: similarity.rarest(size, 1)]
            result.append((single, np.arange(len(single))))
        return result

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(similarity.words)
        seen: set[int] = set()
        parts: list[tuple[np.ndarray, ...]] = []
        held = 0

        def frame() -> pd.DataFrame:
            made = pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))
            parts.clear()
            return made

        for batch in batches:
            for text in batch["text"]:
                found = shingler.shingles(text)
                digest = set_digest(found)
                if digest in seen or not similarity.can_differ(len(found)):
                    continue
                seen.add(digest)
                for keys, places in entries(found):
                    same = np.full(len(keys), len(found)), np.full(len(keys), digest)
                    parts.append((keys.view(np.int64), places, *same))
                    held += len(keys)
                if held >= ENTRIES_HELD:
                    yield frame()
                    held = 0
        if parts:
            yield frame()

    return texts.mapInPandas(index, "key long, place int, size int, digest long")


def similar_texts(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """The ``pairs`` (a, b) of text ids whose sets link."""
    ends = pairs.select("a").union(pairs.select("b"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << ID_BITS)).cast("int")
    wanted = np.zeros(1 << ID_BITS, bool)
    wanted[[r[0] for r in ends.select(F.col("a").alias("id")).select(place).distinct().collect()]] = True
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    # A table of fixed size keeps texts without a pair out of the joins.
    @F.pandas_udf("boolean")
    def may_match(places: pd.Series) -> pd.Series:
        return pd.Series(shared.value[places.to_numpy()])

    needed = texts.filter(may_match(place))

    @F.pandas_udf("boolean")
    def link(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shingler = Shingler(similarity.words)
        for left, right in batches:
            sets: dict[str, np.ndarray] = {}
            result = []
            held = 0
            for pair in zip(left, right):
                for text in pair:
                    if text not in sets:
                        sets[text] = shingler.shingles(text)
                        held += len(sets[text])
                one, other = map(sets.__getitem__, pair)
                both = len(np.intersect1d(one, other, assume_unique=True))
                union = len(one) + len(other) - both
                result.append(100 * both >= similarity.percent * union)
                if held >= MEMBERS_HELD:
                    sets.clear()
                    held = 0
            yield pd.Series(result)

    return (
        pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .filter(link("text_a", "text_b"))
        .select("a", "b")
    )


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", similarity: Similarity = Similarity()
) -> DataFrame:
    """(key, n_shingles, component_id): the set size and group of every text.

    Words are runs without ASCII white space, with A-Z lower-cased.  The group is the
    smallest key that links reach.  A null text or one without a word has an empty set
    and is its own group.  ``key`` must be a whole number; a row with a null key gets the
    group of its text.  Repeated rows stay repeated.
    """
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    read = written(text_sets(texts, similarity.words), "text-sets")
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counted = read.filter(F.col("bucket") >= 0).groupBy("bucket").agg(F.sum("size").alias("n")).toPandas()
    counts[counted["bucket"]] = counted["n"]
    sets = read.filter(F.col("bucket") < 0).select("id", "size", "digest")
    sizes = {r["size"]: r["count"] for r in sets.groupBy("size").count().collect()}
    classes = written(
        sets.filter(F.col("size") > 0).groupBy("digest", "size").agg(F.min("id").alias("first")), "sets"
    )

    # The smaller set of a pair needs room for as many shared members as an equally large one
    # would take.  Form letters that never link have no such entry under what they share.
    roomy = (100 + similarity.percent) * (F.col("size") - F.col("place")) >= 2 * similarity.percent * F.col("size")

    # Index entries that two different sets share.
    under_key = Window.partitionBy("key")
    differs = F.min("digest").over(under_key) != F.max("digest").over(under_key)
    listed = (
        index_keys(texts, similarity, counts, small_limit(sizes, similarity))
        .withColumn("useful", differs & F.max(roomy).over(under_key))
        .filter("useful")
        .drop("useful")
        .join(classes, ["digest", "size"])
        .select("key", "place", "size", "first")
        .distinct()
    )
    listed = written(listed, "index")

    def may_link(left: str, right: str) -> Column:
        total = similarity.percent * (F.col(f"{left}.size") + F.col(f"{right}.size"))
        room = lambda side: (100 + similarity.percent) * (F.col(f"{side}.size") - F.col(f"{side}.place"))
        return (room(left) >= total) & (room(right) >= total)

    ends = [F.least("l.first", "r.first").alias("a"), F.greatest("l.first", "r.first").alias("b")]
    originals = listed.groupBy("key").agg(F.min(F.struct("place", "first", "size")).alias("r"))
    original = originals.select("key", "r.*")
    first_pairs = written(
        listed.alias("l")
        .join(original.alias("r"), "key")
        .filter(may_link("l", "r") & (F.col("l.first") != F.col("r.first")))
        .select(*ends)
        .distinct(),
        "pairs",
    )
    links = written(similar_texts(first_pairs, texts, similarity), "links")
    groups = written(connected_components(links), "groups")

    # What is still apart meets in full.
    grouped = listed.join(groups.withColumnRenamed("node", "first"), "first", "left").withColumn(
        "group", F.coalesce("component", "first")
    )
    apart = Window.partitionBy("key")
    open_lists = written(
        grouped.withColumn("apart", F.min("group").over(apart) != F.max("group").over(apart))
        .filter("apart")
        .select("key", "place", "size", "first", "group"),
        "open-lists",
    )
    in_order = F.struct("l.size", "l.first") < F.struct("r.size", "r.first")
    other_pairs = (
        open_lists.filter(roomy)
        .alias("l")
        .join(
            open_lists.alias("r"),
            (F.col("l.key") == F.col("r.key"))
            & in_order
            & (F.col("l.group") != F.col("r.group"))
            & may_link("l", "r"),
        )
        .select(*ends)
        .distinct()
        .join(first_pairs, ["a", "b"], "left_anti")
    )
    more = written(similar_texts(written(other_pairs, "pairs"), texts, similarity), "links")
    groups = connected_components(links.union(more)) if more.take(1) else groups

    component = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", "size", F.coalesce("component", "first").alias("component")
    )
    return sets.join(component, ["digest", "size"], "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )
