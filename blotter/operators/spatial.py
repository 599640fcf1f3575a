"""Spatial summaries: centroid, distances, rings and radial density.

The centroid is a one-row aggregate used as a scalar subquery: Spark runs it
once and inlines its value into the distance expression, so the main plan has
no join for it.  Densities count rows per ring with a partial aggregate before
the shuffle, so only one small row per ring and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km, is_located, ring_area, ring_of
from blotter.operators.joins import join_codes

# Prefix of the map-search link reported with a centroid.
MAP_SEARCH_URL = "https://www.google.com/maps/search/"


def located(df: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Rows with both coordinates present and finite; no range check."""
    return df.where(is_located(lat, lng))


def centroid(
    df: DataFrame, lat: str = "latitude", lng: str = "longitude", group_by: list[str] | None = None
) -> DataFrame:
    """Mean latitude and longitude of the located rows, and their number ``n``.

    Without ``group_by`` the result has exactly one row; with no located rows
    the means are null and ``n`` is 0.
    """
    rows = located(df, lat, lng)
    aggs = [F.avg(lat).alias("latitude"), F.avg(lng).alias("longitude"), F.count(F.lit(1)).alias("n")]
    if group_by:
        return rows.groupBy(*group_by).agg(*aggs)
    return rows.agg(*aggs)


def format_fixed6(x: Column) -> Column:
    """Fixed-point text with exactly 6 decimals, rounded half away from zero."""
    return F.round(x.cast("decimal(38,18)"), 6).cast("decimal(38,6)").cast("string")


def map_url(lat: Column, lng: Column) -> Column:
    """Map-search link ``<prefix><lat>,<lng>`` with 6 decimals each; null when a coordinate is null."""
    return F.when(
        lat.isNotNull() & lng.isNotNull(),
        F.concat(F.lit(MAP_SEARCH_URL), format_fixed6(lat), F.lit(","), format_fixed6(lng)),
    )


def centroid_report(df: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """One row: mean position of all located rows, their count and a map-search link."""
    c = centroid(df, lat, lng)
    return c.select("latitude", "longitude", "n", map_url(F.col("latitude"), F.col("longitude")).alias("map_url"))


def center_columns(df: DataFrame, lat: str = "latitude", lng: str = "longitude") -> tuple[Column, Column]:
    """Mean latitude and longitude of the located rows of ``df`` as scalar-subquery columns.

    Catalyst merges the two subqueries into one aggregate over one scan.
    """
    rows = located(df, lat, lng)
    return rows.select(F.avg(lat)).scalar(), rows.select(F.avg(lng)).scalar()


def with_distance(
    df: DataFrame,
    center: tuple[Column, Column],
    lat: str = "latitude",
    lng: str = "longitude",
    name: str = "km",
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Add the haversine distance in km from ``center`` (a pair of columns or values).

    The centre is first attached as two columns, so a scalar-subquery centre is
    referenced once per coordinate rather than once per use in the formula.
    """
    lat0, lng0 = (c if isinstance(c, Column) else F.lit(c) for c in center)
    staged = df.select("*", lat0.alias("_lat0"), lng0.alias("_lng0"))
    out = staged.withColumn(name, haversine_km(lat, lng, "_lat0", "_lng0", radius_km))
    return out.drop("_lat0", "_lng0")


def distances(
    incidents: DataFrame,
    keep: list[str] | None = None,
    lat: str = "latitude",
    lng: str = "longitude",
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Distance of each located row from the centroid of all located rows.

    Returns ``keep`` (default id, updated_at), the coordinates and ``km``.
    """
    keep = keep if keep is not None else ["id", "updated_at"]
    rows = located(incidents, lat, lng).select(*keep, lat, lng)
    return with_distance(rows, center_columns(incidents, lat, lng), lat, lng, "km", radius_km)


def rings(
    incidents: DataFrame,
    keep: list[str] | None = None,
    lat: str = "latitude",
    lng: str = "longitude",
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Each located row's 1-km ring around the centroid and its weight, the ring's inverse area."""
    keep = keep if keep is not None else ["id", "updated_at"]
    d = distances(incidents, keep, lat, lng, radius_km)
    ring = ring_of("km")
    return d.select(*keep, ring.alias("ring"), (F.lit(1.0) / ring_area(ring)).alias("weight"))


def counted_rows(
    incidents: DataFrame,
    codes: DataFrame,
    *,
    keep: list[str] | None = None,
    lat: str = "latitude",
    lng: str = "longitude",
    strategy: str = "auto",
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Located incidents paired with each matching indexed code row, with ``km`` from the centroid.

    The centre is the mean of all located incidents, whatever their code.
    ``keep`` names incident columns to carry; code columns other than the key
    are carried too (``primary_desc`` and so on), prefixed by nothing.
    """
    keep = keep or []
    center = center_columns(incidents, lat, lng)
    facts = located(incidents, lat, lng).select(*dict.fromkeys([*keep, "iucr", lat, lng]))
    indexed = codes.where(F.col("is_index")).drop("is_index")
    joined = join_codes(facts, indexed, "inner", strategy=strategy)
    return with_distance(joined, center, lat, lng, "km", radius_km)


def density_by_ring(counted: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Rows per (groups, ring) and their density n / (π·(2·ring + 1)), ordered by groups and ring."""
    group_by = group_by or []
    binned = counted.select(*group_by, ring_of("km").alias("ring"))
    agg = binned.groupBy(*group_by, "ring").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(*group_by, "ring", "n", (F.col("n") / ring_area("ring")).alias("density")).orderBy(
        *group_by, "ring"
    )


def radial_density(
    incidents: DataFrame,
    codes: DataFrame,
    *,
    group_by: list[str] | None = None,
    strategy: str = "auto",
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Indexed incidents per km² in 1-km rings around the centroid of all located incidents.

    ``codes`` is the typed code dimension; ``group_by`` names incident or code
    columns to split the rings by (year, category).  Empty rings are absent.
    """
    group_by = group_by or []
    keep = [g for g in group_by if g in incidents.columns]
    counted = counted_rows(incidents, codes, keep=keep, strategy=strategy, radius_km=radius_km)
    return density_by_ring(counted, group_by)


def cumulative_share(density: DataFrame) -> DataFrame:
    """Running count and share of rows over rings in ascending order.

    Rings are few (one per km), so the unpartitioned running window sees one
    small row per ring.
    """
    w = Window.orderBy("ring").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    cum = F.sum("n").over(w)
    return density.select(
        "ring",
        "n",
        cum.alias("cum_n"),
        (cum / F.sum("n").over(total)).alias("cum_share"),
    ).orderBy("ring")
