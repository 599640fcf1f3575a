"""Exact nearest vectors by inner product, with a k-d tree per shard.

Median splits of a sample divide space into cells.  Every vector belongs to one, and
neighbouring cells form shards of bounded size, each with a tight box around each cell.
A query first searches the shard that looks best.  Its k-th score there rules out all
shards whose boxes can't reach it; the query visits the others only.

A task searches a block of queries in one shard.  The shard's tree halves the vectors at
the median of their widest dimension, and every node keeps the tight box around its
vectors.  A query opens boxes in the order of the best score that each could hold, and
carries the k-th score found so far from box to box: once no open box can reach it, the
search ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import written

SHARD_ROWS = 4096
BLOCK_ROWS = 4096
LEAF_ROWS = 128
# The cells are fitted on about so many vectors, with so many of them in a cell.
SAMPLE_ROWS = 16_384
CELL_ROWS = 16


def scaled_integers(vector: Column, scale: int = 256) -> Column:
    """Components of ``vector`` as floor(scale * x); null where one is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    fits = F.forall(
        wide,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")),
    )
    return F.when(fits, F.transform(wide, lambda x: F.floor(x * scale).cast("double")))


@dataclass
class Node:
    """A box around the rows ``start`` to ``stop``, and the two halves of a split one."""

    low: np.ndarray
    high: np.ndarray
    start: int
    stop: int
    halves: tuple[Node, ...] = ()


class BoxTree:
    """K-d tree over integer vectors held as doubles."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = np.arange(len(ids))
        self.leaf_rows = leaf_rows
        self.root = self._build(vectors, order, 0, len(order))
        self.ids = ids[order]
        self.vectors = vectors[order]

    def _build(self, vectors: np.ndarray, order: np.ndarray, start: int, stop: int) -> Node:
        own = vectors[order[start:stop]]
        node = Node(own.min(axis=0), own.max(axis=0), start, stop)
        spread = node.high - node.low
        if stop - start > self.leaf_rows and spread.any():
            widest = int(spread.argmax())
            middle = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(own[:, widest], middle)]
            node.halves = (
                self._build(vectors, order, start, start + middle),
                self._build(vectors, order, start + middle, stop),
            )
        return node

    def search(
        self, query_id: int, query: np.ndarray, k: int, least: float = -np.inf
    ) -> list[tuple[float, int]]:
        """The ``k`` best (score, id) with a score of ``least`` or more, best first; ties to the smaller id."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        best: list[tuple[float, int]] = []
        kth = least
        boxes = [(-np.inf, 0, self.root)]
        made = 0
        while boxes and -boxes[0][0] >= kth:
            _, _, node = heapq.heappop(boxes)
            if node.halves:
                for half in node.halves:
                    made += 1
                    bound = float(up @ half.high + down @ half.low)
                    if bound >= kth:
                        heapq.heappush(boxes, (-bound, made, half))
                continue
            scores = self.vectors[node.start : node.stop] @ query
            for at in np.flatnonzero(scores >= kth).tolist():
                found = int(self.ids[node.start + at])
                if found != query_id:
                    best.append((float(scores[at]), found))
            best.sort(key=lambda pair: (-pair[0], pair[1]))
            del best[k:]
            if len(best) == k:
                kth = best[-1][0]
        return best


class Splits:
    """Cells of space: halves of a sample, split at the median of its widest dimension."""

    def __init__(self, sample: np.ndarray, cell_rows: int = CELL_ROWS):
        # Each split is (dimension, cut, place of the lower half, place of the upper half).
        self.nodes: list[tuple[int, float, int, int] | None] = [None]
        rest = [(0, sample)]
        while rest:
            at, own = rest.pop()
            spread = own.max(axis=0) - own.min(axis=0) if len(own) > cell_rows else np.zeros(1)
            if not spread.any():
                continue
            values = own[:, spread.argmax()]
            cut = np.partition(values, len(values) // 2)[len(values) // 2]
            if cut == values.min():
                cut = values[values > cut].min()
            low, high = len(self.nodes), len(self.nodes) + 1
            self.nodes[at] = int(spread.argmax()), float(cut), low, high
            self.nodes += [None, None]
            rest += [(low, own[values < cut]), (high, own[values >= cut])]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's cell; neighbouring cells have near numbers.

        A dimension that the vectors lack counts as the upper half.
        """
        found = np.zeros(len(vectors), np.int64)
        rest = [(0, np.arange(len(vectors)))]
        cell = 0
        while rest:
            at, rows = rest.pop()
            if self.nodes[at] is None:
                found[rows] = cell
                cell += 1
                continue
            dimension, cut, low, high = self.nodes[at]
            upper = vectors[rows, dimension] >= cut if dimension < vectors.shape[1] else np.ones(len(rows), bool)
            rest += [(high, rows[upper]), (low, rows[~upper])]
        return found


@dataclass
class Shards:
    """Boxes of the cells that hold vectors of one length, and where their vectors are.

    Cell i lies in the ``parts[i]`` shards from number ``first[i]`` on.
    """

    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    parts: np.ndarray

    def likeliest(self, query: np.ndarray) -> list[int]:
        """One shard of the cell whose middle scores best."""
        return [int(self.first[((self.low + self.high) @ query).argmax()])]

    def reaching(self, query: np.ndarray, least: float) -> list[int]:
        """All shards with a cell that could hold a score of ``least`` or more."""
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        cells = np.flatnonzero(bounds >= least)
        return sorted({int(self.first[c]) + part for c in cells for part in range(self.parts[c])})


def cell_boxes(placed: DataFrame) -> pd.DataFrame:
    """(width, cell, n, low, high): the tight box around every cell's vectors, in order."""
    schema = "width int, cell long, n long, low array<double>, high array<double>"

    def folded(rows: pd.DataFrame) -> pd.DataFrame:
        boxes = []
        for width, own in rows.sort_values("cell").groupby("width"):
            cells, starts = np.unique(own["cell"], return_index=True)
            low = np.minimum.reduceat(np.stack(own["low"].to_list()), starts)
            high = np.maximum.reduceat(np.stack(own["high"].to_list()), starts)
            boxes += zip([width] * len(cells), cells, np.add.reduceat(own["n"].to_numpy(), starts), low, high)
        return pd.DataFrame(boxes, columns=["width", "cell", "n", "low", "high"])

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            own = folded(batch.assign(n=1, low=batch["vector"], high=batch["vector"]))
            held = own if held is None else folded(pd.concat([held, own]))
        if held is not None:
            yield held

    parts = placed.select("width", "cell", "vector").mapInPandas(of_task, schema)
    boxes = parts.groupBy("width", F.floor(F.col("cell") / 8)).applyInPandas(folded, schema).toPandas()
    return boxes.sort_values(["width", "cell"], ignore_index=True)


def in_shards(boxes: pd.DataFrame, shard_rows: int) -> pd.DataFrame:
    """``boxes`` with ``first`` and ``parts``: neighbours share a shard, and a full cell has several."""
    first, parts = [], []
    number, held, last = -1, 0, None
    for width, n in zip(boxes["width"], boxes["n"]):
        if last != width or held + n > shard_rows:
            number, held = number + 1, 0
        first.append(number)
        parts.append(-(-n // shard_rows))
        number += parts[-1] - 1
        held, last = held + n, width
    return boxes.assign(first=np.array(first, np.int64), parts=np.array(parts, np.int64))


def searched(vectors: DataFrame, visits: DataFrame, k: int, block_rows: int) -> DataFrame:
    """(query_id, vec_id, score): the ``k`` best of each shard that a query visits.

    ``visits`` holds (id, vector, least, shards).  A shard is copied once for every block of
    queries that visit it.
    """
    asked = visits.withColumn("shard", F.explode("shards")).drop("shards")
    load = asked.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    shards = vectors.join(load, "shard").select("id", "vector", "shard", every)
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    blocks = asked.join(load, "shard").select("id", "vector", "least", "shard", block)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            tree = BoxTree(left["id"].to_numpy(), np.stack(left["vector"].to_list()))
            for query_id, query, least in zip(right["id"].tolist(), right["vector"], right["least"]):
                found += [(query_id, other, score) for score, other in tree.search(query_id, query, k, least)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["shard", "block"]
    return (
        shards.groupBy(*keys)
        .cogroup(blocks.groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "vector",
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of every query.

    ``vector`` holds whole numbers as doubles, as :func:`scaled_integers` makes them;
    sums must stay below 2**53 to be exact.  Null vectors take no part, and a vector meets
    only those of its own length.  A query never meets its own key; a key repeated among
    the queries counts once.  With fewer than ``k`` others, all are returned.
    """
    width = F.size("vector").alias("width")
    own = [F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")]
    rows = vectors.select(*own).dropna().select("id", "vector", width)
    asked = queries.select(*own).dropna().dropDuplicates(["id"]).select("id", "vector", width)

    # The cells only decide where vectors lie; every vector is searched wherever it is.
    share = min(1.0, SAMPLE_ROWS / max(rows.count(), 1))
    drawn = rows.sample(share, seed=1).limit(2 * SAMPLE_ROWS).toPandas()
    usual = drawn[drawn["width"] == drawn["width"].mode().max()]["vector"].to_list()
    splits = Splits(np.stack(usual) if usual else np.zeros((0, 1)), cell_rows)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("width"):
                yield same.assign(cell=splits.cells(np.stack(same["vector"].to_list())))

    placed = rows.mapInPandas(place, "id long, vector array<double>, width int, cell long")
    # Equal vectors, and rows of one key, spread over all parts of their cell.
    placed = written(placed.withColumn("draw", F.floor(F.rand(1) * (1 << 30))), "vectors")
    boxes = in_shards(cell_boxes(placed), shard_rows)
    known = {
        width: Shards(np.stack(b["low"].to_list()), np.stack(b["high"].to_list()), b["first"].to_numpy(), b["parts"].to_numpy())
        for width, b in boxes.groupby("width")
    }
    cells = vectors.sparkSession.createDataFrame(
        boxes[["width", "cell", "first", "parts"]].to_numpy(np.int64).tolist(), "width int, cell long, first long, parts long"
    )
    shard = (F.col("first") + F.col("draw") % F.col("parts")).alias("shard")
    sharded = placed.join(F.broadcast(cells), ["width", "cell"]).select("id", "vector", shard)

    @F.pandas_udf("array<long>")
    def likeliest(queries: pd.Series) -> pd.Series:
        return pd.Series([known[len(q)].likeliest(q) if len(q) in known else [] for q in queries], dtype=object)

    @F.pandas_udf("array<long>")
    def reaching(queries: pd.Series, least: pd.Series) -> pd.Series:
        pairs = zip(queries, least)
        return pd.Series([known[len(q)].reaching(q, s) if len(q) in known else [] for q, s in pairs], dtype=object)

    lowest = F.lit(float("-inf"))
    start = written(asked.select("id", "vector", lowest.alias("least"), likeliest("vector").alias("shards")), "queries")
    first = written(searched(sharded, start, k, block_rows), "nearest")
    kth = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(lowest).alias("least")
    )
    others = F.array_except(reaching("vector", "least"), "shards").alias("shards")
    known_least = start.drop("least").join(kth, "id", "left").withColumn("least", F.coalesce("least", lowest))
    visits = written(known_least.select("id", "vector", "least", others), "visits")
    found = first.union(searched(sharded, visits, k, block_rows))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
    )
