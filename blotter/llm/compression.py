"""Document quality from repetition and compressibility.

Two kinds of rules.  The base rules count words, symbols, repeated lines and
repeated passages.  The compression rules compare zstandard ratios (bytes over
compressed bytes) with bands: a ratio above its band means repetitive text, one
below it incompressible text such as encoded data.  Because a compressor finds
more repetition in a longer text, each length has its own band, and long texts
are also judged by the mean ratio of their fixed-size chunks, which does not
depend on length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

# (smallest length in bytes, lowest ratio, highest ratio) of whole documents.  The highest
# ratios hold for letters of one byte.  Of passages from manuals and licences in Latin,
# Cyrillic, Chinese, Japanese and Korean script, 98 % stay below three quarters of them.
DOCUMENT_BANDS = (
    (0, 0.0, 2.6),
    (150, 1.0, 3.0),
    (215, 1.05, 3.1),
    (300, 1.1, 3.3),
    (430, 1.15, 3.5),
    (600, 1.2, 3.7),
    (860, 1.3, 3.8),
    (1200, 1.4, 4.0),
    (1700, 1.45, 4.2),
    (2400, 1.5, 4.5),
    (9700, 1.5, 5.0),
)
# (smallest number of full chunks, lowest, highest mean ratio) of chunks of 1024 bytes.
CHUNK_BANDS = (
    (1, 1.3, 3.7),
    (2, 1.4, 3.6),
    (8, 1.4, 3.4),
)


def band(bands: tuple[tuple[int, float, float], ...], length: int) -> tuple[float, float]:
    """Lowest and highest ratio for ``length``: those of the last band that it reaches."""
    low, high = 0.0, float("inf")
    for start, band_low, band_high in bands:
        if length >= start:
            low, high = band_low, band_high
    return low, high


@dataclass(frozen=True)
class CompressionLimits:
    """Bands of the compression rules, measured at zstandard ``level``."""

    document: tuple[tuple[int, float, float], ...] = DOCUMENT_BANDS
    chunk: tuple[tuple[int, float, float], ...] = CHUNK_BANDS
    chunk_bytes: int = 1024
    level: int = 3


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` (a power of two) words that occur twice or more.

    Windows are named exactly: equal pairs of words get one number, then equal
    pairs of pairs, until a number stands for a whole window.
    """
    n = len(words)
    numbers = dict(zip(dict.fromkeys(words), count()))
    if n <= window or len(numbers) == n:
        return 0
    names = np.fromiter(map(numbers.__getitem__, words), np.int64, n)
    width = 1
    while width < window:
        pairs = names[:-width] * np.int64(n + 1) + names[width:]
        _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(names):
            return 0
        width *= 2
    edges = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(counts[names] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def compression_ratios(
    data: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> tuple[float | None, float | None]:
    """Ratio of the whole text and mean ratio of its full chunks; None where there is none."""
    if not data:
        return None, None
    whole = len(data) / len(compressor.compress(data))
    starts = range(0, len(data) - chunk_bytes + 1, chunk_bytes)
    if len(starts) < 1:
        return whole, None
    packed = sum(len(compressor.compress(data[s : s + chunk_bytes])) for s in starts)
    return whole, len(starts) * chunk_bytes / packed


def with_quality(
    df: DataFrame,
    text: str = "text",
    into: str = "quality",
    limits: CompressionLimits = CompressionLimits(),
) -> DataFrame:
    """Append struct ``into``: the base counts, both ratios, ``base_failed`` and ``kept``.

    A null or empty text has no words, null ratios and fails the base rules.  Equal
    texts get equal results; no row is dropped.
    """
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "ratio double, chunk_ratio double, base_failed boolean, kept boolean"
    )

    def judge(value: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
        value = value or ""
        data = value.encode()
        words = data.split()
        repeats = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
        ratio, chunk_ratio = compression_ratios(data, compressor, limits.chunk_bytes)
        # Letters of several bytes compress better, though not by as much as they are longer.
        room = (1 + len(data) / max(len(value), 1)) / 2
        low, high = band(limits.document, len(data))
        fits = ratio is not None and low <= ratio <= high * room
        if chunk_ratio is not None:
            low, high = band(limits.chunk, len(data) // limits.chunk_bytes)
            fits = fits and low <= chunk_ratio <= high * room
        return (
            len(words),
            len(value) - sum(map(value.count, WHITE_SPACE)),
            sum(map(value.count, SYMBOLS)),
            repeated_lines(value),
            repeats,
            ratio,
            chunk_ratio,
            failed,
            fits and not failed,
        )

    @F.pandas_udf(schema)
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=limits.level)
        names = [field.split()[0] for field in schema.split(", ")]
        for texts in batches:
            yield pd.DataFrame([judge(t, compressor) for t in texts], columns=names)

    return df.withColumn(into, quality(F.col(text)))
