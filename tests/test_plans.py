"""Physical plans of the core analyses: what runs where."""

from __future__ import annotations

import pytest

from blotter.plans import codes as pc
from blotter.plans import spatial as ps

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        ps.radial_density,
        ps.incident_centroid,
        ps.incident_distances,
        pc.dataset_profile,
        pc.join_coverage,
        pc.missing_code_audit,
        pc.missing_code_candidates,
        pc.code_frequencies,
        pc.indexed_incidents,
    ],
)
def test_core_analyses_stay_in_the_jvm(spark, sf_small, fn):
    plan = _plan(fn(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_broadcasts_codes_and_pushes_filters(spark, sf_small):
    plan = _plan(ps.radial_density(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), IsNotNull(iucr)]" in plan
    assert "ReadSchema: struct<iucr:string,latitude:double,longitude:double>" in plan
    assert "Subquery" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ring_counts_aggregate_before_the_shuffle(spark, sf_small):
    plan = _plan(ps.radial_density(spark, sf_small))
    assert "partial_count" in plan
