"""Toxic text by a linear classifier over character n-grams.

A text counts each n-gram once for every distinct word that holds it, scaled by the n-gram's
naive Bayes log-count ratio: how much likelier it is in toxic than in clean text.  The
ratios come from all rows learned from.  Logistic regression then sets one weight for all
n-grams and how far each one departs from it, so an n-gram that is too rare for the
regression still speaks with its ratio.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import fsum

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.language import words
from blotter.llm.text import text_groups

SIZES = (4, 5)
REMEMBERED = 150_000
COUNTED_WORDS = 100_000
LOOKED_UP = 20_000
SUMMED = 1 << 20
PRIOR_USES = 0.3


def word_grams(found: list[str], sizes: tuple[int, ...] = SIZES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of every word, and the number of the word of each.

    A space stands before and after each word, so its ends count as characters.
    """
    owner = np.repeat(np.arange(len(found)), [len(word) + 2 for word in found])
    joined = "".join(f" {word} " for word in found)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size in sizes:
        starts = len(codes) - size + 1
        if starts < 1:
            continue
        value = np.full(starts, size, np.uint64)
        for i in range(size):
            value = value * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + starts]
            value ^= value >> np.uint64(32)
        inside = owner[:starts] == owner[size - 1 :]
        hashes.append(value[inside].view(np.int64))
        owners.append(owner[:starts][inside])
    return np.concatenate(hashes), np.concatenate(owners)


def labelled_texts(
    texts: DataFrame, labels: DataFrame, key: str, toxic: str = "toxic", rows: int = 50_000
) -> DataFrame:
    """``texts`` with their label, for about ``rows`` labelled keys at most.

    With more labels than that, a hash of the key chooses among them.  So few labels fit
    into every task: texts meet them where they are read, and none is shuffled.  A key
    with several labels is toxic if one of them says so; null labels are left out.
    """
    known = labels.filter(F.col(toxic).isNotNull()).groupBy(key).agg(F.max(toxic).alias(toxic))
    share = rows / max(known.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(29), F.col(key).cast("string")), 11) / 2.0**53
    return texts.join(F.broadcast(known.filter(draw < share)), key)


def count_grams(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> DataFrame:
    """(gram, toxic, clean): uses of every n-gram over the distinct words of each labelled text."""

    def count_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: dict[str, list[int]] = {}

        def totals() -> pd.DataFrame:
            grams, owner = word_grams([*uses])
            names, place = np.unique(grams, return_inverse=True)
            n = np.array([*uses.values()], np.int64).reshape(-1, 2)[owner]
            sums = [np.bincount(place, n[:, i], len(names)).astype(np.int64) for i in (0, 1)]
            uses.clear()
            return pd.DataFrame({"gram": names, "clean": sums[0], "toxic": sums[1]})

        for batch in batches:
            for value, label in zip(batch["text"], batch["toxic"]):
                for word in set(words(value)):
                    uses.setdefault(word, [0, 0])[label] += 1
                if len(uses) > COUNTED_WORDS:
                    yield totals()
        yield totals()

    rows = labelled.select(
        F.col(text).alias("text"), (F.col(toxic) == 1).cast("int").alias("toxic")
    ).dropna()
    parts = rows.mapInPandas(count_task, "gram long, clean long, toxic long")
    return parts.groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def gram_ratios(counts: DataFrame, least_uses: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams with ``least_uses`` or more, in order, and their log-count ratios.

    Few uses count for less: each n-gram starts with ``PRIOR_USES`` that say nothing.
    """
    table = counts.filter(F.col("clean") + F.col("toxic") >= least_uses).toArrow()
    grams, clean, toxic = (table[name].to_numpy() for name in ("gram", "clean", "toxic"))
    share = (toxic.sum() + 1) / (clean.sum() + toxic.sum() + 2)
    ratios = np.log(toxic / share + PRIOR_USES) - np.log(clean / (1 - share) + PRIOR_USES)
    order = np.argsort(grams)
    return grams[order], ratios[order]


def gram_places(found: list[str], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``grams`` of the n-grams of all words, and the number of the word of each.

    Looks up ``LOOKED_UP`` words at a time, as most n-grams are not among ``grams``.
    """
    places, owners = [np.empty(0, np.int32)], [np.empty(0, np.int32)]
    for start in range(0, len(found) if len(grams) else 0, LOOKED_UP):
        hashes, owner = word_grams(found[start : start + LOOKED_UP])
        place = np.minimum(np.searchsorted(grams, hashes), len(grams) - 1)
        hit = grams[place] == hashes
        places.append(place[hit].astype(np.int32))
        owners.append((owner[hit] + start).astype(np.int32))
    return np.concatenate(places), np.concatenate(owners)


class WordScores:
    """Adds up the weights of texts, and remembers those of up to ``REMEMBERED`` words."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray):
        self.grams = grams
        self.weights = weights
        self.known: dict[str, float] = {}

    def totals(self, texts: list[str]) -> list[float]:
        """Sum over the distinct words of each text."""
        split = [set(words(text)) for text in texts]
        present = set().union(*split)
        if len(self.known) + len(present - self.known.keys()) > REMEMBERED:
            self.known = {}
        found = [*(present - self.known.keys())]
        place, owner = gram_places(found, self.grams)
        self.known.update(zip(found, np.bincount(owner, self.weights[place], len(found)).tolist()))
        return [fsum(map(self.known.__getitem__, own)) for own in split]


def sums(into: np.ndarray, values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Product of a sparse table and ``values``: entry i adds ``values[at[i]]`` to place ``into[i]``.

    Works through ``SUMMED`` entries at a time, so that it holds no copy of the table.
    """
    result = np.zeros(size)
    for start in range(0, len(into), SUMMED):
        part = slice(start, start + SUMMED)
        result += np.bincount(into[part], values[at[part]], size)
    return result


def fit_weights(
    texts: Iterable[list[str]], labels: np.ndarray, grams: np.ndarray, ratios: np.ndarray, ridge: float = 1.0
) -> tuple[np.ndarray, float]:
    """Weight of every n-gram, and the bias, by ridge logistic regression on texts' distinct words.

    Newton's method, with conjugate gradients for each step.  Texts are products of two
    sparse tables, words of texts and n-grams of words, so none lists its n-grams.
    """
    numbers: dict[str, int] = {}
    listed, lengths = array("i"), []
    for text in texts:
        listed.extend(numbers.setdefault(w, len(numbers)) for w in text)
        lengths.append(len(text))
    word = np.frombuffer(listed, np.int32)
    row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    n_words = len(numbers)
    place, owner = gram_places([*numbers], grams)
    del numbers
    seen = np.zeros(len(grams), bool)
    seen[place] = True
    used, place = np.flatnonzero(seen), (np.cumsum(seen, dtype=np.int32) - 1)[place]
    scale = ratios[used]
    # The last two are the weight that all n-grams share, and the bias.
    penalty = np.append(np.full(len(used), ridge), [1e-3, 1e-3])

    def scores(w: np.ndarray) -> np.ndarray:
        of_words = sums(owner, (w[:-2] + w[-2]) * scale, place, n_words)
        return w[-1] + sums(row, of_words, word, len(labels))

    def back(errors: np.ndarray) -> np.ndarray:
        of_words = sums(word, errors, row, n_words)
        of_grams = sums(place, of_words, owner, len(used)) * scale
        return np.append(of_grams, [of_grams.sum(), errors.sum()])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, -(2 * labels - 1) * scores(w)).sum() + (penalty * w * w).sum() / 2)

    weights = np.zeros(len(penalty))
    now = loss(weights)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(scores(weights), -500, 500)))
        slope = back(p - labels) + penalty * weights
        step, rest = np.zeros(len(penalty)), slope
        way, left = rest, rest @ rest
        least = left * 1e-3
        for _ in range(100):
            if left <= least:
                break
            curve = back(p * (1 - p) * scores(way)) + penalty * way
            size = left / (way @ curve)
            step, rest = step + size * way, rest - size * curve
            left, before = rest @ rest, left
            way = rest + left / before * way
        size = 1.0
        while (after := loss(weights - size * step)) > now and size > 1e-6:
            size /= 2
        weights = weights - size * step
        if now - after < 1e-4 * (1 + now):
            every = np.full(len(grams), weights[-2])
            every[used] += weights[:-2]
            return every * ratios, float(weights[-1])
        now = after
    raise RuntimeError("logistic regression did not converge in 100 steps")


@dataclass(frozen=True)
class ToxicityModel:
    """N-grams by hash, the weight of each, and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    labelled: DataFrame,
    key: str,
    text: str = "text",
    toxic: str = "toxic",
    least_uses: int = 3,
    fit_rows: int = 20_000,
) -> ToxicityModel:
    """Learn from rows whose ``toxic`` is 1 or 0; null texts and labels teach nothing.

    Every n-gram with ``least_uses`` gets a weight.  The log-count ratios use every labelled
    row.  The regression uses at most ``fit_rows`` rows, the first by a hash of key and text.
    Without rows of both classes the model knows no n-grams and always answers with the
    share of toxic rows.
    """
    grams, ratios = gram_ratios(count_grams(labelled, text, toxic), least_uses)

    @F.pandas_udf("string")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: " ".join(sorted(set(words(value)))))

    at = F.xxhash64(F.col(key).cast("string"), text)
    known = labelled.filter(F.col(text).isNotNull() & F.col(toxic).isNotNull()).select(
        at.alias("at"), F.col(text).alias("text"), (F.col(toxic) == 1).cast("int").alias("toxic")
    )
    # Only hashes are ranked on the driver, no texts.
    first = known.select("at").orderBy("at").limit(fit_rows + 1).toArrow()["at"].to_numpy()
    if len(first) > fit_rows:
        known = known.filter(F.col("at") < int(first.max()))
    chosen = known.orderBy("at", "toxic").select("toxic", distinct_words("text").alias("found")).toArrow()
    labels = chosen["toxic"].to_numpy().astype(float)
    if len(set(labels)) < 2:
        share = min(max(labels.mean(), 1e-6), 1 - 1e-6) if len(labels) else 1e-6
        return ToxicityModel(grams[:0], ratios[:0], float(np.log(share / (1 - share))))
    found = (value.as_py().split() for value in chosen["found"])
    del chosen
    return ToxicityModel(grams, *fit_weights(found, labels, grams, ratios))


def with_toxicity(
    df: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity"
) -> DataFrame:
    """Append double ``into``: the probability that a text is toxic; null reads as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        known = WordScores(model.grams, model.weights)
        for texts in batches:
            total = np.array([t for group in text_groups(texts) for t in known.totals(group)]) + model.bias
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    return df.withColumn(into, score(F.col(text)))
