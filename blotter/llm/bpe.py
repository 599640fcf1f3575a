"""Byte-level byte-pair encoding and decoding with a given rank table.

A text is split by the table's pattern, and each match is merged on its own: the
adjacent pair of tokens with the lowest rank joins first, the leftmost on a tie.
A segment tree over the byte positions keeps the rank of the pair that starts at
each one, so the next merge stands at its root and a merge costs a few logarithmic
updates; a match of a million bytes without a break stays cheap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import text_groups

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
POSITION_BITS = 40
NO_PAIR = 1 << 80
ABSENT = 1 << 40
WIDEST = 64
REMEMBERED = 200_000
DECODED_ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of ``piece`` after all merges that ``ranks`` allows."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    after = list(range(1, n + 2))  # start of the next token; n ends the piece
    before = list(range(-1, n))
    rank = ranks.get

    def pair_at(start: int) -> int:
        middle = after[start]
        if middle >= n:
            return NO_PAIR
        found = rank(piece[start : after[middle]])
        return NO_PAIR if found is None else found << POSITION_BITS | start

    tree = [NO_PAIR] * (2 * leaves)
    tree[leaves : leaves + n] = map(pair_at, range(n))
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(start: int, value: int) -> None:
        node = leaves + start
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    mask = (1 << POSITION_BITS) - 1
    while tree[1] != NO_PAIR:
        start = tree[1] & mask
        gone = after[start]
        after[start] = after[gone]
        before[after[start]] = start
        update(gone, NO_PAIR)
        update(start, pair_at(start))
        if start:
            update(before[start], pair_at(before[start]))
    ids = []
    start = 0
    while start < n:
        ids.append(ranks[piece[start : after[start]]])
        start = after[start]
    return ids


class PairTable:
    """Ranks of token pairs as sorted arrays, for looking up many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``ABSENT`` where the two do not join or one is missing (-1)."""
        if not len(self.pairs):
            return np.full(len(left), ABSENT, np.int64)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (right >= 0), self.joined[at], ABSENT)


def merge_many(pieces: list[bytes], table: PairTable, width: int) -> list[bytes]:
    """Token ids (packed as int32) of every piece of up to ``width`` bytes, a power of two.

    The same segment trees as in :func:`merge_bytes`, one per piece in one array, so
    that each step merges the lowest pair of every piece.
    """
    count = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, count)
    data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
    # Rows are one longer than the pieces, so that -1 can end each one.
    row = width + 1
    token = np.full((count, row), -1, np.int64)
    token[:, :width] = table.single[data.reshape(count, width)]
    token[np.arange(row) >= lengths[:, None]] = -1
    after = np.tile(np.minimum(np.arange(1, row + 1), width), count)
    before = np.tile(np.arange(-1, width), count)
    tree = np.full((count, 2 * width), ABSENT * width, np.int64)
    first = table.rank(token[:, :-1].ravel(), token[:, 1:].ravel()).reshape(count, width)
    tree[:, width:] = first * width + np.arange(width)
    level = width
    while level > 1:
        below = tree[:, level : 2 * level]
        tree[:, level // 2 : level] = np.minimum(below[:, ::2], below[:, 1::2])
        level //= 2

    tokens, nodes = token.ravel(), tree.ravel()
    open_rows = np.arange(count)
    while True:
        top = nodes[open_rows * (2 * width) + 1]
        going = top < ABSENT * width
        open_rows, top = open_rows[going], top[going]
        if not len(open_rows):
            break
        base, root = open_rows * row, open_rows * (2 * width)
        start, joined = top % width, top // width
        gone = after[base + start]
        following = after[base + gone]
        previous = before[base + start]
        tokens[base + start], tokens[base + gone] = joined, -1
        after[base + start], before[base + following] = following, start
        ends = following >= width
        next_token = np.where(ends, -1, tokens[base + following])
        nodes[root + width + gone] = ABSENT * width
        nodes[root + width + start] = table.rank(joined, next_token) * width + start
        inner = previous >= 0
        left = previous[inner]
        nodes[root[inner] + width + left] = (
            table.rank(tokens[base[inner] + left], joined[inner]) * width + left
        )
        changed = [width + gone, width + start, width + np.maximum(previous, 0)]
        for _ in range(width.bit_length() - 1):
            changed = [node >> 1 for node in changed]
            for node in changed:
                child = root + 2 * node
                nodes[root + node] = np.minimum(nodes[child], nodes[child + 1])
    kept = token >= 0
    ids = token[kept].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts and remembers the ids (packed as int32) of recent matches.

    When ``REMEMBERED`` are known, they become the older ones, and only those that
    occur again are kept on.
    """

    def __init__(self, ranks: dict[bytes, int], table: PairTable, pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.table = table
        self.matches = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, matches: set[str]) -> dict[str, bytes]:
        """Ids of matches not seen before."""
        found, by_width = {}, {}
        for match in matches:
            piece = match.encode()
            if piece in self.ranks:
                found[match] = np.int32(self.ranks[piece]).tobytes()
            elif len(piece) > WIDEST:
                found[match] = np.array(merge_bytes(piece, self.ranks), np.int32).tobytes()
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append((match, piece))
        for width, group in by_width.items():
            names, pieces = zip(*group)
            found.update(zip(names, merge_many(list(pieces), self.table, width)))
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.matches(text) for text in texts]
        present = set().union(*split)
        new = present.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.older, self.known, new = self.known, {}, present
        again = {match: self.older[match] for match in new if match in self.older}
        self.known.update(again)
        self.known.update(self._learn(new.difference(again)))
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, found)), np.int32) for found in split]


def shared_tables(df: DataFrame, ranks: dict[bytes, int]) -> Broadcast:
    """Ranks and pair table for the tasks; without all 256 single bytes, an error."""
    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"the rank table lacks single bytes: {missing[:5]}")
    return df.sparkSession.sparkContext.broadcast((ranks, PairTable(ranks)))


def with_token_ids(
    df: DataFrame,
    ranks: dict[bytes, int],
    text: str = "text",
    into: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Append array ``into`` with the token ids of each whole text.

    A null or empty text gives an empty array.  ``ranks`` must hold all 256 single
    bytes, so every text can be encoded; special tokens are ordinary text.
    """
    shared = shared_tables(df, ranks)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(*shared.value, pattern)
        # Small groups go back one by one, so a task never holds the ids of a whole batch.
        for texts in batches:
            for group in text_groups(texts):
                yield pd.Series(encoder.encode(group), dtype=object)

    return df.withColumn(into, encode(F.col(text)))


def with_round_trip(
    df: DataFrame,
    ranks: dict[bytes, int],
    text: str = "text",
    into: str = "tokens",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Append struct ``into``: the token ``ids`` of each whole text, and what they decode to.

    Gives the results of :func:`with_token_ids` and :func:`with_decoded_bytes` in one
    pass, so a task keeps one Python worker instead of two and ids travel once.
    """
    shared = shared_tables(df, ranks)

    @F.pandas_udf("ids array<int>, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(*shared.value, pattern)
        tokens = {rank: token for token, rank in encoder.ranks.items()}
        for texts in batches:
            for group in text_groups(texts):
                ids = encoder.encode(group)
                yield pd.DataFrame({"ids": ids, "decoded": [decoded(row, tokens) for row in ids]})

    return df.withColumn(into, code(F.col(text)))


def decoded(ids: np.ndarray, tokens: dict[int, bytes]) -> bytes:
    """Bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def with_decoded_bytes(
    df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded"
) -> DataFrame:
    """Append binary ``into``: the bytes that the token ids stand for.

    Null or no ids give no bytes; an id outside ``ranks`` is an error.
    """
    shared = df.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = shared.value
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                rows = batch.iloc[start : start + DECODED_ROWS]
                yield pd.Series(
                    [b"" if row is None else decoded(row, tokens) for row in rows],
                    dtype=object,
                )

    return df.withColumn(into, decode(F.col(ids)))
