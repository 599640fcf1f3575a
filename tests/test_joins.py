"""Join strategies agree; salts are deterministic and spread the hot code."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators import joins
from blotter.plans.common import codes, incidents
from blotter.sources.codes import type_codes

STRATEGIES = ["auto", "salted"]


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tiny(spark):
    # Made-up rows: null keys, an unpadded code, a code listed twice, a code nobody uses.
    facts = spark.createDataFrame(
        [("1", "0110"), ("2", "0110"), ("3", None), ("4", "110"), ("5", "031A"), ("6", "9999"), ("6", "9999")],
        "id string, iucr string",
    )
    raw = spark.createDataFrame(
        [("110", "A", "x", "I"), ("110", "A", "y", "I"), ("31A", "B", "z", "N"), ("486", "C", "w", "I")],
        "code string, primary_desc string, secondary_desc string, index_flag string",
    )
    return facts, type_codes(raw)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_strategies_agree_on_odd_rows(tiny, how):
    facts, dim = tiny
    results = [_multiset(joins.join_codes(facts, dim, how, strategy=s)) for s in STRATEGIES]
    assert results[0] == results[1]


def test_odd_row_semantics(tiny):
    facts, dim = tiny
    inner = _multiset(joins.join_codes(facts, dim, "inner", strategy="salted").select("id", "code"))
    assert inner == [("1", "0110"), ("1", "0110"), ("2", "0110"), ("2", "0110"), ("5", "031A")]
    anti = _multiset(joins.join_codes(facts, dim, "left_anti", strategy="salted"))
    assert anti == sorted([("3", None), ("4", "110"), ("6", "9999"), ("6", "9999")], key=str)


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_strategies_agree_on_tables(spark, sf_small, how):
    facts, dim = incidents(spark, sf_small), codes(spark, sf_small)
    counts = {s: joins.join_codes(facts, dim, how, strategy=s).count() for s in STRATEGIES}
    assert len(set(counts.values())) == 1


def test_salted_plan_shuffles_on_the_salt(spark, sf_small):
    df = joins.join_codes(incidents(spark, sf_small), codes(spark, sf_small), "inner", strategy="salted")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "_salt" in plan and "BroadcastHashJoin" not in plan


def test_salts_are_deterministic_and_spread_the_hot_code(spark, sf_mid):
    inc = incidents(spark, sf_mid)
    a = joins.salt_rows(inc).select("id", "updated_at", "salt")
    b = joins.salt_rows(inc.repartition(7)).select("id", "updated_at", "salt")
    assert a.exceptAll(b).count() == 0
    salted = joins.salt_rows(inc)
    assert salted.where((F.col("salt") < 0) | (F.col("salt") > 9)).count() == 0
    assert salted.count() == inc.count()
    hot = inc.groupBy("iucr").count().orderBy(F.col("count").desc()).first()["iucr"]
    per_salt = salted.where(F.col("iucr") == hot).groupBy("salt").count().collect()
    total = sum(r["count"] for r in per_salt)
    assert len(per_salt) == 10 and max(r["count"] for r in per_salt) <= total / 5


def test_replicated_dimension_has_ten_copies(spark, sf_small):
    dim = codes(spark, sf_small)
    rep = joins.replicate_rows(dim)
    assert rep.count() == 10 * dim.count()
    assert sorted(r[0] for r in rep.select("salt").distinct().collect()) == list(range(10))
