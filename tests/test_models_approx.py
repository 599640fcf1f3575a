"""K-means convergence, code suggestions on held-out rows, and sketch error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from blotter.functions.geo import is_located
from blotter.operators import joins, spatial, suggest
from blotter.plans import approx, models
from blotter.plans.common import codes, incidents


def test_kmeans_is_a_converged_state(spark, sf_mid):
    clusters = models.hotspot_kmeans(spark, sf_mid).collect()
    pts = np.array(
        incidents(spark, sf_mid).where(is_located("latitude", "longitude")).select("latitude", "longitude").collect(),
        dtype=float,
    )
    centres = np.array([(r["latitude"], r["longitude"]) for r in clusters])
    assert len(clusters) == 8 and sorted(r["cluster"] for r in clusters) == list(range(8))
    assert sum(r["n"] for r in clusters) == len(pts) and all(r["n"] > 0 for r in clusters)
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    label = d.argmin(axis=1)
    ids = np.array([r["cluster"] for r in clusters])
    for i, r in enumerate(clusters):
        members = pts[label == i]
        assert len(members) == r["n"], "every point must belong to a nearest centre"
        assert np.abs(members.mean(axis=0) - centres[i]).max() <= 1e-6
    assert set(ids) == set(range(8))


def test_code_suggestions_beat_the_majority_code_on_held_out_rows(spark, sf_mid):
    inc = incidents(spark, sf_mid).select("id", "updated_at", "iucr", "primary_type", "description")
    dim = codes(spark, sf_mid)
    matched = joins.join_codes(inc, dim.select("code"), "inner")
    held_out = F.pmod(F.xxhash64("id", "updated_at"), F.lit(5)) == 0
    train, test = matched.where(~held_out), matched.where(held_out)
    # Held-out rows are scored by the text rules only: their codes are hidden.
    blind = test.withColumn("iucr", F.lit("?"))
    got = suggest.suggest(blind, dim, train.select("primary_type", "description", "code"))
    assert got.count() == test.count()
    # Exact repeats share (id, updated_at), texts and code, so one row per key is scored.
    truth = test.select("id", "updated_at", F.col("code").alias("truth")).dropDuplicates(["id", "updated_at"])
    scored = got.dropDuplicates(["id", "updated_at"]).join(truth, ["id", "updated_at"])
    accuracy = scored.where(F.col("suggested_code") == F.col("truth")).count() / scored.count()
    majority = test.groupBy("code").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority


def test_unpadded_orphans_get_their_padded_code(spark, sf_mid):
    got = models.orphan_code_suggestion(spark, sf_mid)
    orphans = joins.orphans(incidents(spark, sf_mid), codes(spark, sf_mid))
    assert got.count() == orphans.count()
    padded = got.where(F.col("basis") == "padded_code")
    assert padded.where(F.lpad("iucr", 4, "0") != F.col("suggested_code")).count() == 0


def _rank_ok(values, q, estimate, n):
    values = np.sort(values)
    lo = np.searchsorted(values, estimate, side="left")
    hi = np.searchsorted(values, estimate, side="right")
    target = q * n
    return estimate in values and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_distance_quantiles_within_rank_error(spark, sf_mid):
    [row] = approx.approx_distance_quantiles(spark, sf_mid).collect()
    km = np.array([r[0] for r in spatial.counted_rows(incidents(spark, sf_mid), codes(spark, sf_mid)).select("km").collect()])
    assert row["n"] == len(km)
    for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        assert _rank_ok(km, q, row[col], len(km))


def test_update_lag_quantiles_within_rank_error(spark, sf_mid):
    rows = approx.update_lag_quantiles_approx(spark, sf_mid).collect()
    inc = incidents(spark, sf_mid).select(
        "incident_year", ((F.unix_micros(F.col("updated_at").cast("timestamp")) - F.unix_micros(F.col("occurred_at").cast("timestamp"))) / 86_400_000_000.0).alias("lag")
    ).collect()
    by_year: dict = {}
    for r in inc:
        by_year.setdefault(r["incident_year"], []).append(r["lag"])
    for row in rows:
        lags = np.array(by_year[row["incident_year"]])
        assert row["n"] == len(lags)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(lags, q, row[col], len(lags))


def test_distinct_blocks_within_five_percent(spark, sf_mid):
    got = {r["district"]: r["approx_blocks"] for r in approx.approx_distinct_blocks_by_district(spark, sf_mid).collect()}
    exact = {
        r["district"]: r["n"]
        for r in incidents(spark, sf_mid)
        .where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.count_distinct("block").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters(spark, sf_mid):
    got = {r["iucr"]: r["n_est"] for r in approx.heavy_hitter_codes_approx(spark, sf_mid).collect()}
    coded = incidents(spark, sf_mid).where(F.col("iucr").isNotNull())
    total = coded.count()
    exact = {r["iucr"]: r["count"] for r in coded.groupBy("iucr").count().collect()}
    for code, n in exact.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.005 * total:
            assert code not in got
    assert all(abs(got[c] - exact[c]) <= 0.001 * total for c in got)
