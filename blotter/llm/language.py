"""Language identification by unigrams over all segmentations of a text.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability in a language is the sum over all ways to cut it into pieces, which
the forward algorithm adds up from left to right; a text's is the product over its
words.  No single segmentation has to be right, so a word the tokenizer would cut
oddly still scores well in its own language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.bpe import SPLIT_PATTERN
from blotter.llm.text import text_groups

UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")
LETTER = regex.compile(r"\p{L}")
SMOOTHING = 0.5
REMEMBERED = 150_000
# Bytes after which a probability is scaled, before it leaves the range of a double.
SAFE_BYTES = 32
GROUP_BYTES = 1 << 18


def words(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    return WORDS.findall(text.lower())


def count_pieces(
    labelled: DataFrame, ranks: dict[bytes, int], text: str = "text", lang: str = "lang"
) -> DataFrame:
    """(lang, piece, n): uses of every vocabulary piece in all texts of each language.

    Rows with a null text or language teach nothing.  Words are cut as the vocabulary's
    own tokenizer cuts them.  Each task adds up its rows before anything is shuffled.
    """

    def count_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding(
            "pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        uses: dict[str, Counter] = {}

        def totals() -> Iterator[pd.DataFrame]:
            for language, found in uses.items():
                ids = [encoding.encode_ordinary(" " + word) for word in found]
                times = np.repeat([*found.values()], [*map(len, ids)])
                n = np.bincount([*chain.from_iterable(ids)], times).astype(np.int64)
                pieces = np.flatnonzero(n)
                yield pd.DataFrame({"lang": language, "piece": pieces, "n": n[pieces]})
            uses.clear()

        for batch in batches:
            for language, value in zip(batch["lang"], batch["text"]):
                uses.setdefault(language, Counter()).update(words(value))
                if sum(map(len, uses.values())) > REMEMBERED:
                    yield from totals()
        yield from totals()

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    parts = rows.mapInPandas(count_task, "lang string, piece int, n long")
    return parts.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class SegmentationModel:
    """Piece probabilities per language, and the forward algorithm over them.

    The vocabulary is kept as a trie in arrays: an edge is a node and a byte in one
    number, so that many words walk the trie at once.
    """

    def __init__(self, counts: Iterable[tuple[str, int, int]], ranks: dict[bytes, int]):
        """``counts`` holds (language, piece, uses); every piece is smoothed."""
        by_language: dict[str, np.ndarray] = {}
        for language, piece, n in counts:
            by_language.setdefault(language, np.full(len(ranks), SMOOTHING))[piece] += n
        self.languages = sorted(by_language)
        self.widest = max(map(len, ranks))
        if self.languages:
            self.chance = np.stack(
                [by_language[x] / by_language[x].sum() for x in self.languages], axis=1
            )
        nodes = {b"": 0}
        edges = {}
        for piece in ranks:
            for cut in range(1, len(piece) + 1):
                if piece[:cut] not in nodes:
                    nodes[piece[:cut]] = len(nodes)
                    edges[nodes[piece[: cut - 1]] << 8 | piece[cut - 1]] = nodes[piece[:cut]]
        self.edges = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[e] for e in self.edges.tolist()], np.int64)
        self.piece = np.full(len(nodes), -1, np.int64)
        for piece, rank in ranks.items():
            self.piece[nodes[piece]] = rank

    def words(self, found: list[str]) -> np.ndarray:
        """Log probability of every word (rows) in each language, summed over segmentations."""
        scores = np.empty((len(found), len(self.languages)))
        by_width: dict[int, list[int]] = {}
        data = [b" " + word.encode() for word in found]
        for i, word in enumerate(data):
            by_width.setdefault(1 << (len(word) - 1).bit_length(), []).append(i)
        for width, rows in by_width.items():
            step = max(1, GROUP_BYTES // width)
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                scores[part] = self._forward([data[i] for i in part], width)
        return scores

    def _forward(self, data: list[bytes], width: int) -> np.ndarray:
        count = len(data)
        length = np.fromiter(map(len, data), np.int64, count)
        padded = b"".join(word.ljust(width, b"\0") for word in data)
        byte = np.frombuffer(padded, np.uint8).reshape(count, width).T.astype(np.int64)
        total = np.zeros((count, len(self.languages)))
        # sums[i] holds the probability of the first i bytes, over all their segmentations.
        sums = np.zeros((width + 1, count, len(self.languages)))
        sums[0] = 1
        for start in range(width):
            rows = np.flatnonzero(length > start)
            if start and start % SAFE_BYTES == 0:
                # Scale what lies ahead, and keep the scale as a logarithm.
                ahead = sums[start : start + self.widest, rows]
                scale = ahead.max(axis=0)
                total[rows] += np.log(scale)
                sums[start : start + self.widest, rows] = ahead / scale
            node = np.zeros(len(rows), np.int64)
            for end in range(start + 1, min(width, start + self.widest) + 1):
                edge = node << 8 | byte[end - 1, rows]
                at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
                on = np.flatnonzero((self.edges[at] == edge) & (length[rows] >= end))
                if not len(on):
                    break
                rows, node = rows[on], self.targets[at[on]]
                piece = self.piece[node]
                whole = np.flatnonzero(piece >= 0)
                ends = rows[whole]
                sums[end, ends] += sums[start, ends] * self.chance[piece[whole]]
        return total + np.log(sums[length, np.arange(count)])


class Identifier:
    """Scores texts and remembers the scores of up to ``REMEMBERED`` words."""

    def __init__(self, model: SegmentationModel):
        self.model = model
        self.place: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)))

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and its probability for each text."""
        if not self.model.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        split = [words(text) for text in texts]
        present = set().union(*split)
        new = present.difference(self.place)
        if len(self.place) + len(new) > REMEMBERED:
            self.place, self.scores, new = {}, self.scores[:0], present
        found = list(new)
        self.place.update(zip(found, count(len(self.place))))
        self.scores = np.concatenate([self.scores, self.model.words(found)])
        result = []
        for text, own in zip(texts, split):
            if not LETTER.search(text):
                result.append((UNKNOWN, 0.0))
                continue
            places = np.fromiter(map(self.place.__getitem__, own), np.int64, len(own))
            total = self.scores[places].sum(axis=0)
            best = int(total.argmax())
            result.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return result


def with_language(
    df: DataFrame, model: SegmentationModel, text: str = "text", into: str = "language"
) -> DataFrame:
    """Append struct ``into``: the likeliest language and its probability.

    A null text, one without a letter, or a model without languages gives ``und`` and
    0.  A tie goes to the first language by name.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(shared.value)
        for texts in batches:
            found = [row for group in text_groups(texts) for row in identifier.identify(group)]
            yield pd.DataFrame(found, columns=["lang", "score"])

    return df.withColumn(into, identify(F.col(text)))
