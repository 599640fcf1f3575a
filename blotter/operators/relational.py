"""General table operators: set operations, grouping, top-k and partition-level code.

These are the DataFrame forms of the classic collection operators (union,
intersection, group-by-key, cogroup, top, reduce, mapPartitions, coalesce and
repartition, checkpoint).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.session import shared_dir


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows present in both tables, once each; null equals null."""
    return left.intersect(right)


def group_values(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Gather every ``value`` per ``key`` (null key as one group) into a sorted array, with its length.

    ``collect_list`` aggregates partially inside each task before the shuffle.
    The output row of a key holds all its values, so a key's array grows with
    its number of rows.
    """
    agg = df.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(name))
    return agg.withColumn("n", F.size(name).cast("bigint"))


def cogroup_values(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_value: str,
    right_key: str,
    right_value: str,
    key_name: str = "key",
    left_name: str = "left_values",
    right_name: str = "right_values",
) -> DataFrame:
    """For every key on either side (null as one key), the sorted values of each side.

    Each side is gathered per key first; the two small per-key tables are then
    full-joined with null-safe equality.  An absent side gives an empty array.
    """
    lg = left.groupBy(F.col(left_key).alias("_lk")).agg(F.array_sort(F.collect_list(left_value)).alias(left_name))
    rg = right.groupBy(F.col(right_key).alias("_rk")).agg(
        F.array_sort(F.collect_list(right_value)).alias(right_name)
    )
    joined = lg.join(rg, lg["_lk"].eqNullSafe(rg["_rk"]), "full")
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return joined.select(
        F.coalesce("_lk", "_rk").alias(key_name),
        F.coalesce(left_name, empty).alias(left_name),
        F.coalesce(right_name, empty).alias(right_name),
    )


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """Sum ``value`` per ``key``, combining inside each task before the shuffle (reduce by key)."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def global_reduce(df: DataFrame, *aggs) -> DataFrame:
    """Fold the whole table to one row of aggregates (``F.sum``, ``F.max``, ...)."""
    return df.agg(*aggs)


def top_k(df: DataFrame, k: int, order: list, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged once
    (TakeOrderedAndProject); the rank is numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias(rank), *df.columns).orderBy(rank)


def top_k_per_group(df: DataFrame, group: str, k: int, order: list, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k without gaps.

    Spark pushes the rank limit into the window's input (a group limit), so
    each task keeps at most ``k`` rows per group before the window sort.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= k)


def dense_counts(
    counts: DataFrame, rows: DataFrame, columns: DataFrame, row_key: str, col_key: str, value: str = "n"
) -> DataFrame:
    """Complete a sparse (row, column, value) table to every row-column pair, zeros included.

    ``columns`` is a small dimension (one row per column key); its keys are
    gathered into one sorted array that is attached to every row key as a
    scalar subquery and exploded, so no join pairs whole tables.  The sparse
    counts are then joined on both keys.
    """
    col_keys = columns.select(F.array_sort(F.collect_set(col_key))).scalar()
    grid = rows.select(row_key).distinct().select(row_key, F.explode(col_keys).alias(col_key))
    full = grid.join(counts, [row_key, col_key], "left")
    return full.select(row_key, col_key, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))


def repartition_rows(df: DataFrame, n: int, shuffle: bool = True, *keys: str) -> DataFrame:
    """Change the number of partitions: a hash shuffle on ``keys`` (or round robin), or a merge without shuffle."""
    if not shuffle:
        return df.coalesce(n)
    return df.repartition(n, *keys) if keys else df.repartition(n)


def checkpoint_table(df: DataFrame, eager: bool = True) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder and cut its lineage.

    The folder comes from ``spark.checkpoint.dir`` (set on the cluster to a
    shared file system), so the checkpoint survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
