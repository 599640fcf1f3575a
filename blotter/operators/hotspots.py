"""Where and when incidents follow one another: near repeats and significant cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_km
from blotter.functions.grid import Grid
from blotter.operators.joins import join_codes
from blotter.operators.relational import checkpoint_table
from blotter.operators.revisions import latest_per_key
from blotter.operators.spatial import located


def near_repeats(incidents: DataFrame, km: float = 0.4, days: int = 14) -> DataFrame:
    """Per offence code: reports, and those that another one of the code soon follows close by.

    A report counts once, in its latest version, if it has a code and a position.  It is
    followed when another report of the same code has a later ``occurred_at``, by at most
    ``days`` times 24 hours, within ``km``.  Coordinates must be valid degrees.

    Positions fall into cells so small that all points of one are close to each other, and
    times into periods of ``days``.  So within a cell and period, the last moment follows all
    earlier ones.  Only reports of that moment are compared with other places, each of which
    needs just its first and last time per period.  So the work stays in proportion even where
    most reports of a code come from one address.  The comparison uses larger cells, as each
    report is sent to every cell in its reach.
    """
    near, wide = Grid(km), Grid(km, size=4)
    day = F.datediff(F.to_date("occurred_at"), F.lit("2000-01-01").cast("date"))
    position = [F.col("latitude"), F.col("longitude")]
    latest = latest_per_key(incidents.select("id", "updated_at", "iucr", "occurred_at", "latitude", "longitude"))
    reports = located(latest.where("iucr IS NOT NULL")).select(
        "iucr",
        "occurred_at",
        *position,
        near.cell(*position).alias("cell"),
        F.floor(day / days).cast("int").alias("period"),
    )
    group = ["iucr", "cell", "period"]
    is_last = F.col("occurred_at") == F.max("occurred_at").over(Window.partitionBy(*group))
    spots = reports.withColumn("is_last", is_last).groupBy(*group, *position).agg(
        F.min("occurred_at").alias("first"),
        F.max("occurred_at").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_last").alias("n_last"),
    )
    spots = checkpoint_table(spots.drop("cell"))

    left = spots.where("n_last > 0").select(
        "iucr", "last", *position, "n_last", "period", F.explode(wide.cells_in_reach(*position)).alias("cell")
    )
    left = left.withColumn("period", F.explode(F.array("period", F.col("period") + 1))).alias("l")
    later = spots.select("iucr", "period", "first", "last", *position, wide.cell(*position).alias("cell")).alias("r")
    close = haversine_km("r.latitude", "r.longitude", "l.latitude", "l.longitude") <= km
    until = F.col("l.last") + F.expr(f"INTERVAL '{days}' DAY")
    # The first test decides within a period, the second for the next one.
    soon = (F.col("r.last") > F.col("l.last")) & (F.col("r.first") <= until)
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in group]
    across = left.join(later, [*same, soon, close], "left_semi").select("iucr", "last", *position, "n_last").distinct()

    counted = spots.select("iucr", "n", (F.col("n") - F.col("n_last")).alias("followed")).union(
        across.select("iucr", F.lit(0), "n_last")
    )
    totals = counted.groupBy("iucr").agg(F.sum("n").alias("n_reports"), F.sum("followed").alias("n_followed"))
    return totals.withColumn("followed_share", F.col("n_followed") / F.col("n_reports"))


def significant_cells(incidents: DataFrame, codes: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Getis-Ord Gi* score of every grid cell that holds an indexed incident.

    A cell's score compares the incidents in it and its eight neighbours with what the mean
    over all occupied cells would give, in standard deviations: high scores are hot spots.
    Empty cells take no part.  The score is null where all cells are neighbours or all hold
    equally many incidents.

    Every cell sends its count to its neighbours, so cells are summed, never paired; after the
    first aggregate there is one row per occupied cell.
    """
    indexed = codes.where("is_index").select("code")
    rows = join_codes(located(incidents).select("iucr", "latitude", "longitude"), indexed)
    at = lambda name: F.floor(F.col(name) * F.lit(float(cells_per_degree))).cast("bigint")
    cells = rows.groupBy(at("latitude").alias("lat_cell"), at("longitude").alias("lng_cell")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = checkpoint_table(cells)

    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    sent = cells.withColumn("up", F.explode(steps)).withColumn("side", F.explode(steps))
    near = sent.groupBy(
        (F.col("lat_cell") + F.col("up")).alias("lat_cell"), (F.col("lng_cell") + F.col("side")).alias("lng_cell")
    ).agg(F.count(F.lit(1)).alias("w"), F.sum("n").alias("t"))

    # Whole numbers of any size, so that equal counts give a variance of exactly zero.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    totals = cells.agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("s"), F.sum(whole("n") * whole("n")).cast("decimal(38,0)").alias("q")
    )
    k, s, w, t = (whole(c) for c in ("k", "s", "w", "t"))
    above = (k * t - s * w).cast("double")
    spread = (k * F.col("q") - s * s).cast("double") * F.col("w") * (F.col("k") - F.col("w"))
    z = F.when(spread > 0, above / F.sqrt(spread / (F.col("k") - 1)))
    return (
        cells.join(near, ["lat_cell", "lng_cell"])
        .crossJoin(F.broadcast(totals))
        .select("lat_cell", "lng_cell", "n", z.alias("z"))
    )
