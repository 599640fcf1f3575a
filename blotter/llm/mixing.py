"""Mix sources of a corpus to target weights.

Every source gets a share of the mix by its weight, but no source is repeated more
than ``max_epochs`` times: a source whose share exceeds that is clamped, and what it
leaves goes to the others by their weights, until no share is above its limit.

A source then gives its target as whole and fractional repetitions.  Every document
is taken the whole number of times.  For the rest, documents are put in a seeded
random order and taken once more until the target is near, and one of a fitting size
fills the gap.  Only a threshold per source is needed for that, found by aggregation, so a source with a third of
all rows is never sorted or gathered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import unused_name

BIN_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0))


def capped_targets(
    sizes: dict[str | None, int], weights: dict[str | None, float], total: float, max_epochs: float
) -> dict[str | None, float]:
    """Share ``total`` over the sources by weight, none above ``max_epochs`` times its size.

    Excess is reshared over the sources below their limit; what no source can take
    is left out.
    """
    targets: dict[str | None, float] = {}
    open_sources = set(sizes)
    left = float(total)
    while open_sources:
        weight = math.fsum(weights[s] for s in open_sources)
        share = {s: left * weights[s] / weight if weight else 0.0 for s in open_sources}
        full = {s for s in open_sources if share[s] >= max_epochs * sizes[s]}
        if not full:
            targets.update(share)
            break
        for s in full:
            targets[s] = float(max_epochs * sizes[s])
        left = total - math.fsum(targets.values())
        open_sources -= full
    return targets


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (1, 2, 3)) -> dict:
    """Weights of ``cycle`` in turn over the sources by code point, null last."""
    ordered = sorted((s for s in sources if s is not None)) + [None] * (None in sources)
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def with_repetitions(
    df: DataFrame,
    key: str,
    size: str,
    source: str = "source",
    weights: dict[str | None, float] | None = None,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 17,
    into: str = "mix",
) -> DataFrame:
    """Append struct ``into``: source_size, target and how many times the mix takes the row.

    ``key`` names the column that identifies a row: the order is drawn from it and
    ``seed``, so a rerun takes the same rows.  ``size`` is the row's size, null meaning 0.  Without
    ``weights`` the sources weigh 1, 2, 3, repeating.  Null is a source of its own.
    Rows with equal keys share their place in the order and are taken alike.

    One row per source comes to the driver, as many as there are weights to set.
    """
    spark = df.sparkSession
    draw = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    narrow = df.select(
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
        draw.alias("draw"),
    )
    # A bin is a range of the order; a source's bins add up to its size.
    bins = narrow.groupBy("source", F.shiftright("draw", 64 - BIN_BITS).alias("bin")).agg(
        F.sum("size").alias("size")
    )
    counted = bins.groupBy("source").agg(
        F.sum("size").alias("size"), F.array_sort(F.collect_list(F.struct("bin", "size"))).alias("bins")
    )
    rows = counted.collect()
    sizes = {r["source"]: r["size"] for r in rows}
    weights = cycled_weights(list(sizes)) if weights is None else weights
    targets = capped_targets(sizes, weights, total_share * sum(sizes.values()), max_epochs)

    plans = []
    for r in rows:
        whole = int(targets[r["source"]] // r["size"]) if r["size"] else 0
        rest = targets[r["source"]] - whole * r["size"]
        last = -(1 << (BIN_BITS - 1))
        for b in r["bins"]:
            last = b["bin"]
            if b["size"] >= rest:
                break
            rest -= b["size"]
        plans.append((r["source"], r["size"], targets[r["source"]], whole, last, rest))
    plan = spark.createDataFrame(
        plans, "source string, source_size long, target double, whole int, last_bin long, rest double"
    )

    # Within the one bin that the target falls into, order the rows themselves.
    in_order = Window.partitionBy("source").orderBy("draw")
    narrow = narrow.withColumnRenamed("source", "of")
    in_source = F.col("of").eqNullSafe(F.col("source"))
    edges = (
        narrow.join(F.broadcast(plan), in_source)
        .filter(F.shiftright("draw", 64 - BIN_BITS) == F.col("last_bin"))
        .groupBy("source", "rest", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(in_order))
        .filter(F.col("upto") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max(F.struct("draw", "upto")).alias("last"))
        .collect()
    )
    last = {r["source"]: r["last"] for r in edges}
    plans = [
        (*p[:5], last[p[0]]["draw"], p[5] - last[p[0]]["upto"]) if p[0] in last else (*p[:5], None, p[5])
        for p in plans
    ]
    fields = "source string, source_size long, target double, whole int, last_bin long, last_draw long"
    plan = spark.createDataFrame(plans, f"{fields}, missing double")

    # One more row of each source, the one of the best size, fills what is missing.
    place = F.shiftright("draw", 64 - BIN_BITS)
    later = (place > F.col("last_bin")) | (
        (place == F.col("last_bin")) & (F.col("draw") > F.coalesce("last_draw", F.lit(-(1 << 63))))
    )
    gap = F.abs(F.col("size") - F.col("missing"))
    fills = (
        narrow.join(F.broadcast(plan), in_source)
        .filter(later & (gap < F.col("missing")))
        .groupBy("source")
        .agg(F.min(F.struct(gap.alias("gap"), "draw")).alias("fill"))
        .collect()
    )
    fill = {r["source"]: r["fill"]["draw"] for r in fills}
    plan = spark.createDataFrame(
        [((*p[:6], fill.get(p[0])),) for p in plans],
        "plan struct<of: string, source_size: long, target: double, whole: int, "
        "last_bin: long, last_draw: long, fill_draw: long>",
    )

    # The plan joins as one struct under a name that the rows do not use.
    name = unused_name(df, "plan")
    part = lambda field: F.col(f"{name}.{field}")
    place = F.shiftright(draw, 64 - BIN_BITS)
    again = (
        (place < part("last_bin"))
        | ((place == part("last_bin")) & F.coalesce(draw <= part("last_draw"), F.lit(False)))
        | F.coalesce(draw == part("fill_draw"), F.lit(False))
    )
    return (
        df.join(
            F.broadcast(plan.withColumnRenamed("plan", name)),
            F.col(source).eqNullSafe(part("of")),
        )
        .withColumn(
            into,
            F.struct(
                part("source_size").alias("source_size"),
                part("target").alias("target"),
                (part("whole") + again.cast("int")).alias("times"),
            ),
        )
        .drop(name)
    )


def mixed(df: DataFrame, into: str = "mix") -> DataFrame:
    """The mix itself: each row as often as ``into`` says, without that column."""
    copy = unused_name(df, "copy")
    times = F.col(f"{into}.times")
    return (
        df.filter(times > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), times)))
        .drop(copy, into)
    )
