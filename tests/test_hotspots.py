"""Near repeats and significant cells on small incident tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_km
from blotter.functions.grid import Grid
from blotter.operators import hotspots
from blotter.plans import spatial
from tests.conftest import data_root
from tests.helpers import assert_same, duck

START = dt.datetime(2010, 3, 1)
SCHEMA = "id string, updated_at timestamp_ntz, iucr string, occurred_at timestamp_ntz, latitude double, longitude double"


def _km(a, b):
    lat, lng, lat0, lng0 = map(math.radians, (*a, *b))
    h = math.sin((lat - lat0) / 2) ** 2 + math.cos(lat) * math.cos(lat0) * math.sin((lng - lng0) / 2) ** 2
    return 2 * 6368.607 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(max(1 - h, 0)))


def _by_hand(rows):
    reports, followed = defaultdict(int), defaultdict(int)
    for id_, _, code, at, *place in rows:
        reports[code] += 1
        followed[code] += any(
            other != id_ and code == c and dt.timedelta(0) < t - at <= dt.timedelta(days=14) and _km(place, p) <= 0.4
            for other, _, c, t, *p in rows
        )
    return {code: (n, followed[code]) for code, n in reports.items()}


@pytest.mark.parametrize("centre", [(41.8, -87.6), (0.0, 0.0), (-33.9, 179.999), (89.998, 10.0)])
def test_near_repeats_equal_brute_force(spark, centre):
    rng = random.Random(str(centre))
    rows = []
    for i in range(500):
        # Points on a lattice meet cell edges; whole days meet the edges of periods.
        lat = min(90.0, centre[0] + rng.choice([rng.uniform(-0.01, 0.01), rng.randrange(-4, 5) * 0.0025]))
        lng = centre[1] + rng.choice([rng.uniform(-0.01, 0.01), rng.randrange(-4, 5) * 0.0025])
        lng = lng - 360 if lng > 180 else lng
        at = START + dt.timedelta(days=rng.randrange(200), seconds=rng.choice([0, 0, rng.randrange(86400)]))
        rows.append((str(i), START, rng.choice("ab"), at, lat, lng))
    found = hotspots.near_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["iucr"]: (r["n_reports"], r["n_followed"]) for r in found} == _by_hand(rows)
    assert all(r["followed_share"] == r["n_followed"] / r["n_reports"] for r in found)


def test_larger_cells_hold_all_in_reach_with_fewer_copies(spark):
    rng = random.Random(3)
    rows = [(rng.uniform(41.6, 42.0), rng.uniform(-87.9, -87.5), rng.uniform(0, 2 * math.pi)) for _ in range(2000)]
    points = spark.createDataFrame(rows, "lat double, lng double, way double")
    # Another point just within 400 m, in any direction.
    up = F.col("lat") + F.cos("way") * 0.3999 / 111.153
    side = F.col("lng") + F.sin("way") * 0.3999 / 111.153 / F.cos(F.radians(F.greatest("lat", up)))
    side = F.when(haversine_km("lat", "lng", up, side) <= 0.4, side).otherwise(F.col("lng"))
    grid = Grid(0.4, size=4)
    cells = grid.cells_in_reach(F.col("lat"), F.col("lng"))
    found = points.select(F.array_contains(cells, grid.cell(up, side)).alias("held"), F.size(cells).alias("n"))
    assert found.agg(F.every("held"), F.avg("n") < 4).first() == (True, True)


def test_only_latest_located_versions_with_a_code_count(spark):
    place, later = (41.8, -87.6), START + dt.timedelta(days=14)
    rows = [
        ("1", START, "a", START, *place),
        ("1", START + dt.timedelta(1), "b", START, *place),  # the report moved to another code
        ("2", START, "a", START, *place),
        ("3", START, "a", later, *place),
        ("3", START, "a", later, *place),
        ("4", START, "b", later + dt.timedelta(microseconds=1), *place),
        ("5", START, None, later, *place),
        ("6", START, "b", later, None, 1.0),
        ("7", START, "b", later, float("nan"), 1.0),
    ]
    found = hotspots.near_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == {("a", 2, 1, 0.5), ("b", 2, 0, 0.0)}
    assert hotspots.near_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_busy_address_is_not_paired_with_itself(spark):
    """200,000 reports of one code at one address within four weeks would make 10**10 pairs."""
    n = 200_000
    rows = spark.range(n).select(
        F.col("id").cast("string").alias("id"),
        F.lit(START).cast("timestamp_ntz").alias("updated_at"),
        F.lit("a").alias("iucr"),
        (F.lit(START) + F.make_dt_interval(secs=F.col("id") * 12)).cast("timestamp_ntz").alias("occurred_at"),
        F.lit(41.8).alias("latitude"),
        F.lit(-87.6).alias("longitude"),
    )
    start = time.monotonic()
    assert [tuple(r)[:3] for r in hotspots.near_repeats(rows).collect()] == [("a", n, n - 1)]
    assert time.monotonic() - start < 120


def _cells(spark, cells):
    rows = [("x", lat / 100 + 0.005, lng / 100 + 0.005) for (lat, lng), n in cells.items() for _ in range(n)]
    incidents = spark.createDataFrame([*rows, ("y", 5.0, 5.0), ("x", None, 1.0)], "iucr string, latitude double, longitude double")
    codes = spark.createDataFrame([("x", True), ("y", False)], "code string, is_index boolean")
    return {(r["lat_cell"], r["lng_cell"]): (r["n"], r["z"]) for r in hotspots.significant_cells(incidents, codes).collect()}


def test_cell_scores_match_hand_computed_ones(spark):
    found = _cells(spark, {(0, 0): 4, (0, 1): 1, (-1, -1): 3})
    # K = 3, S = 8, Q = 26: K Q - S^2 = 14.
    assert found[(0, 0)] == (4, None)  # all three cells are neighbours of this one
    assert found[(0, 1)][1] == pytest.approx((3 * 5 - 8 * 2) / math.sqrt(14 * 2 * 1 / 2))
    assert found[(-1, -1)][1] == pytest.approx((3 * 7 - 8 * 2) / math.sqrt(14 * 2 * 1 / 2))


def test_cells_without_a_score(spark):
    assert _cells(spark, {(3, 3): 5}) == {(3, 3): (5, None)}
    assert set(_cells(spark, {(3, 3): 5, (9, 9): 5}).values()) == {(5, None)}
    assert _cells(spark, {}) == {}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["near_repeat_rate", "significant_hot_cells"])
def test_matches_result_sql(spark, name, which):
    folder = os.path.join(data_root(), which)
    assert_same(getattr(spatial, name)(spark, folder), duck(folder), getattr(spatial, f"{name.upper()}_SQL"))
