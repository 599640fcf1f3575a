"""Revision history of incident reports: latest versions, as-of state, upserts.

A report id recurs with later ``updated_at`` values as it is revised.  The
latest version per id is a ``max_by`` aggregate, which combines inside each
task before the shuffle, so an id with very many versions never gathers its
rows in one place.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import fs


def latest_per_key(df: DataFrame, key: str = "id", order: list[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order`` tuple.

    ``order`` is followed by every other column, so ties resolve the same way
    on every run and in every batching.  ``max_by`` aggregates partially
    inside each task, so a key with very many versions is reduced to one row
    per task before the shuffle.  (Measured on 6M rows, this beat both a
    ranking window and a narrow max joined back to the rows.)
    """
    order = order or ["updated_at"]
    rest = [c for c in df.columns if c not in order]
    rank = F.struct(*[F.col(c) for c in [*order, *rest]])
    row = F.struct(*[F.col(c) for c in df.columns])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(row, rank).alias("_row"))
    return best.select("_row.*")


def as_of(df: DataFrame, moment: dt.datetime, key: str = "id", time: str = "updated_at") -> DataFrame:
    """State of every report as known at ``moment``: its latest version with ``time <= moment``.

    ``moment`` is a wall-clock time like the table's timestamps; it is passed
    as text so no time zone (of the process or the session) can shift it.
    """
    cutoff = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    known = df.where(F.col(time) <= cutoff)
    return latest_per_key(known, key, [time])


def revision_summary(df: DataFrame, key: str = "id") -> DataFrame:
    """Per id: rows, distinct versions, first and last update, and whether the arrest flag changed.

    Versions are counted over the distinct (id, updated_at) pairs, which a
    partial aggregate forms before the shuffle.
    """
    per_version = df.groupBy(key, "updated_at").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bool_or(F.col("arrest")).alias("_any_true"),
        F.bool_or(~F.col("arrest")).alias("_any_false"),
    )
    per_id = per_version.groupBy(key).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count("updated_at").alias("n_versions"),
        F.min("updated_at").alias("first_updated"),
        F.max("updated_at").alias("last_updated"),
        F.coalesce(F.bool_or("_any_true") & F.bool_or("_any_false"), F.lit(False)).alias("arrest_changed"),
    )
    return per_id


def version_changes(df: DataFrame, key: str = "id", time: str = "updated_at", shown: tuple[str, ...] = ()) -> DataFrame:
    """Each version of a report that has an earlier one, with the names of the columns that changed.

    Rows equal in ``key`` and ``time`` are copies and form one version.  Null equals null
    and differs from every value.  ``shown`` columns come with both values.
    """
    compared = [c for c in df.columns if c not in (key, time)]
    versions = df.groupBy(key, time).agg(F.min(F.struct(*compared)).alias("now"))
    with_previous = versions.withColumn(
        "before", F.lag(F.struct(time, "now")).over(Window.partitionBy(key).orderBy(time))
    ).where("before IS NOT NULL")
    changes = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.now.{c}")), F.lit(c)) for c in compared]
    both = [
        column.alias(f"{c}_{when}")
        for c in shown
        for when, column in (("before", F.col(f"before.now.{c}")), ("after", F.col(f"now.{c}")))
    ]
    return with_previous.select(
        key,
        F.col(f"before.{time}").alias(f"previous_{time}"),
        time,
        F.array_compact(F.array(*changes)).alias("changed_columns"),
        *both,
    )


def shared_groups(df: DataFrame, group: str, member: str) -> DataFrame:
    """Groups (non-null ``group``) held by at least two distinct ``member`` values, with those members sorted.

    Distinct (group, member) pairs are formed first, so repeats of one member
    combine before the shuffle; only groups that collide keep their list.
    """
    pairs = df.where(F.col(group).isNotNull()).select(group, member).distinct()
    agg = pairs.groupBy(group).agg(
        F.count(member).alias("n_ids"), F.array_sort(F.collect_list(member)).alias("ids")
    )
    return agg.where(F.col("n_ids") >= 2)


# ---------------------------------------------------------------------------
# Current-state table: a snapshot and the merges since, each a numbered folder.

_PART = re.compile(r"^(snapshot|delta)=(\d+)$")
SNAPSHOT, DELTA = "snapshot", "delta"


def _parts(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """(number, kind) of the newest complete snapshot and all complete deltas after it, in order.

    A folder is complete once it has its ``_SUCCESS`` marker.
    """
    found = [m for m in map(_PART.match, fs.list_names(spark, target)) if m]
    whole = sorted((int(m[2]), m[1]) for m in found if fs.exists(spark, f"{target}/{m[0]}/_SUCCESS"))
    first = max((number for number, kind in whole if kind == SNAPSHOT), default=0)
    return [part for part in whole if part[0] >= first]


def _part_path(target: str, part: tuple[int, str]) -> str:
    return f"{target}/{part[1]}={part[0]:08d}"


def read_current(
    spark: SparkSession, target: str, key: str = "id", order: list[str] | None = None
) -> DataFrame | None:
    """The latest row per key of a current-state table, or None when nothing was merged yet.

    ``key`` and ``order`` are those of :func:`merge_latest`.
    """
    parts = _parts(spark, target)
    if not parts:
        return None
    rows = spark.read.parquet(_part_path(target, parts[0]))
    for part in parts[1:]:
        rows = rows.unionByName(spark.read.parquet(_part_path(target, part)))
    return latest_per_key(rows, key, order) if len(parts) > 1 else rows


def merge_latest(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    key: str = "id",
    order: list[str] | None = None,
    most_deltas: int = 8,
) -> DataFrame:
    """Merge ``batch`` into the current-state table at ``target``, keeping the latest row per key.

    A merge writes the rows of its own batch, as a delta that readers resolve.  The first
    one, and each one that finds ``most_deltas`` deltas, writes a new snapshot of the whole
    table instead.  A half-written folder has no ``_SUCCESS`` marker and is ignored, so a
    failed merge leaves the table as it was.  Older folders stay for time travel until a
    retention job removes them.  The winner per key is the greatest ``order`` tuple over all
    columns, so merging batches in any order, or the same batch twice, gives the same table.
    Returns the table after the merge.
    """
    parts = _parts(spark, target)
    number = parts[-1][0] + 1 if parts else 0
    if parts and len(parts) <= most_deltas:
        rows, kind = batch, DELTA
    else:
        current = read_current(spark, target, key, order)
        rows, kind = batch if current is None else current.unionByName(batch.select(*current.columns)), SNAPSHOT
    latest_per_key(rows, key, order).write.mode("overwrite").parquet(_part_path(target, (number, kind)))
    return read_current(spark, target, key, order)
